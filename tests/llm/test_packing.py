import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from framelab.llm import packing, token_ids

TEXTS = [None, "", " ", "a", "  two  spaces\n\n and  more ", "<|endoftext|> x <|endoftext|>", "é" * 50, "it's 'll",
         "word " * 1500, *[f"text {i} " * (i % 90) for i in range(200)], *["same copy"] * 60]


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


def test_cut_text_has_the_ids_of_the_whole_text():
    encode, plain = token_ids.TextEncoder(token_ids.tokenizer_path(packing.TOKENIZER), 50), tokenizer()
    letters = [" ", " ", "\n", "\t", " ", " ", "a", "B", "'s", "7", "!", "é", "語", "word"]
    draw = random.Random(5)
    for text in [t for t in TEXTS if t] + ["".join(draw.choices(letters, k=30)) for _ in range(2000)]:
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids



def test_new_words_are_encoded_in_one_call():
    encode, plain = token_ids.TextEncoder(token_ids.tokenizer_path(packing.TOKENIZER)), tokenizer()
    words = ["plain", "zero\0byte", "two\nlines", "\ttab", "Ġ", "日本", "it's"]
    encode._learn([*words, "", "open\n"])
    assert {w: np.frombuffer(ids, "<u4").tolist() for w, ids in encode._pieces.items()} == {
        w: plain.encode(" " + w, add_special_tokens=False).ids for w in words}


def test_plan_places_every_piece_once_without_overlap():
    draw = random.Random(3)
    for capacity in (10, 32, 1024):
        for _ in range(60):
            counts = Counter(draw.randint(1, capacity) for _ in range(draw.choice((1, 5, 300))))
            spans, seen = defaultdict(list), Counter()
            for length, first, last, each, sequence, offset in packing.packing_plan(counts, capacity):
                assert first == seen[length]
                seen[length] = last
                for k in range(last - first):
                    spans[sequence + k // each].append((offset + k % each * length, length))
            assert seen == counts
            for own in spans.values():
                own.sort()
                assert [a for a, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
                assert sum(n for _, n in own) <= capacity
                assert sum(3 * n > capacity for _, n in own) <= 2
            assert len(spans) <= 1.3 * -(-sum(n * c for n, c in counts.items()) // capacity) + 1 or any(
                3 * n > capacity for n in counts)


def test_documents_come_back_whole(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    rows = packing.pack_documents(docs).collect()
    plain = tokenizer()
    by_doc, spans = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        spans[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids) and all(r.length == 1024 for r in own[1:])
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    for own in spans.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 1024
    assert packing.pack_documents(docs.limit(0)).count() == 0
