import os
import random

import numpy as np
import sentencepiece

from framelab.llm import pieces


def test_ids_are_those_of_the_library_and_decode_exactly():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    library, codec = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceCodec(path, 100)
    draw = random.Random(4)
    letters = ["the", "ing", "tion", "a", "e", "r", "s", " ", " ", "  ", "\n", "\t", ".", "é", "語", "😀", "x", "▁", "0", "un", "ß"]
    texts = ["", " ", "Hello  world ", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 30, " " * 77, "thetheingtion" * 200]
    texts += ["".join(draw.choices(letters, k=draw.randint(1, 40))) for _ in range(3000)]
    for text in texts:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<i4").tolist() == library.encode(text), repr(text)
        assert codec.decode(ids) == text.replace("▁", " ")


def test_table_round_trip(spark):
    texts = [None, "", "plain words", "  odd \n spacing", "é😀" * 20, "plain words"]
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    encoded = pieces.with_piece_ids(docs)
    assert all(r.decodes for r in encoded.collect())
    assert {r.doc_id: r.text for r in pieces.with_texts(encoded).collect()} == dict(enumerate(texts))
    assert pieces.with_piece_ids(docs.limit(0)).count() == 0
