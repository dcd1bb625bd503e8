"""SentencePiece encoding and decoding as a streaming Viterbi search.

A BPE encoding is the one path through the text on which every two neighbouring pieces stay apart
when they are encoded alone.  So each position has one last piece, which points back to where it
begins.  A later piece can begin only within the length of the longest piece, and the search keeps
no more than that: as soon as the paths from all positions of this window meet in one boundary, the
pieces before it are final and leave memory.

Between two characters that are neighbours in no piece, such as a letter and the space after it, all
paths meet at once.  Texts are cut at these places, and the ids of frequent parts are kept.

The ids are those of the SentencePiece library for BPE models with identity normalization.  A null
text has null ids; an empty one has none.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelab.llm.texts import read_documents
from framelab.llm.token_ids import tokenizer_path
from framelab.llm.word_ids import batch_ids, gathered, kept_in_worker, slices

MODEL = "piece_bpe_32k.model"
SPACE = "▁"


class PieceCodec:
    """Encode and decode texts with one model; ids are little-endian 32-bit integers."""

    def __init__(self, model_file: str, most_kept: int = 700_000):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in ids]
        self._ids = {model.id_to_piece(i): i for i in ids if not special[i]}
        self._scores = {piece: model.get_score(i) for piece, i in self._ids.items()}
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._texts = [b"" if special[i] else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for b, i in enumerate(self._bytes):
            self._texts[i] = bytes([b])
        self._longest = max(map(len, self._ids))
        self._apart: dict[tuple[str, str], bool] = {}
        self._kept: dict[str, bytes] = {}
        self._most_kept = most_kept
        # Neighbouring characters of any piece: between all others, the paths meet.
        self._joined = {piece[i:i + 2] for piece in self._ids for i in range(len(piece) - 1)}
        self._joins_spaces = any(pair[1] == SPACE != pair[0] for pair in self._joined)

    def _merged(self, text: str) -> list[str]:
        """Plain BPE of a short string: merge the neighbours that make the best piece until none do."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self._scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at:2 - at] = ["".join(parts[-at:2 - at])]
        return parts

    def _stay_apart(self, a: str, b: str) -> bool:
        found = self._apart.get((a, b))
        if found is None:
            if len(self._apart) >= 1_000_000:
                self._apart.clear()
            found = self._apart[a, b] = self._merged(a + b) == ([a, b] if a else [b])
        return found

    def segments(self, text: str) -> Iterator[str]:
        """The pieces of ``text`` in order; characters outside the vocabulary come alone."""
        last = {0: ""}  # by position: the last piece of the path that ends there
        final = 0
        for end in range(1, len(text) + 1):
            for start in range(max(final, end - self._longest), end):
                piece = text[start:end]
                if (piece in self._ids or end - start == 1) and self._stay_apart(last[start], piece):
                    last[end] = piece
                    break
            if end - final >= 4 * self._longest and end < len(text):
                window = range(end - self._longest + 1, end + 1)
                meeting = max(set.intersection(*[{final, *self._path(last, at, final)} for at in window]))
                yield from (last[at] for at in self._path(last, meeting, final))
                final = meeting
                last = {at: piece for at, piece in last.items() if at >= final}
        yield from (last[at] for at in self._path(last, len(text), final))

    @staticmethod
    def _path(last: dict[int, str], at: int, final: int) -> list[int]:
        """Ends of the pieces that lead from ``final`` to ``at``."""
        ends = []
        while at > final:
            ends.append(at)
            at -= len(last[at])
        return ends[::-1]

    def _part(self, part: str) -> bytes:
        found = self._kept.get(part)
        if found is None:
            ids: list[int] = []
            for piece in self.segments(part):
                known = self._ids.get(piece)
                ids += [known] if known is not None else [self._bytes[b] for b in piece.encode()]
            found = array("i", ids).tobytes()
            if len(part) < 40:
                if len(self._kept) >= self._most_kept:
                    self._kept.clear()
                self._kept[part] = found
        return found

    def _word(self, word: str) -> bytes:
        """Ids of a word with the space before it."""
        text, begin, found = SPACE + word, 0, []
        for at in range(1, len(text)):
            if text[at - 1:at + 1] not in self._joined:
                found.append(self._part(text[begin:at]))
                begin = at
        ids = b"".join([*found, self._part(text[begin:])])
        if found and len(text) < 16:
            if len(self._kept) >= self._most_kept:
                self._kept.clear()
            self._kept[text] = ids
        return ids

    def _later(self, word: str) -> bytes:
        return self._kept.get(SPACE + word) or self._word(word)

    def _needs_whole(self, text: str) -> bool:
        """Whether spaces may join with each other or with what is before them, so that words depend on both."""
        return self._joins_spaces or "  " in text or SPACE in text or text[0] == " " or text[-1] == " "

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if self._needs_whole(text):
            return self._word(text.replace(" ", SPACE))
        return b"".join(map(self._later, text.split(" ")))

    def batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): the ids of all texts in one array, those of text i from bounds[i] to bounds[i + 1]."""
        return batch_ids(texts, self._later, self._later, lambda text: self.encode(text) if self._needs_whole(text) else None)

    def decoded(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The UTF-8 texts of a batch, without the space that encoding puts before each."""
        data, at = gathered(self._texts, ids.astype(np.int64), np.uint8)
        data = data.tobytes()
        return [data[a + 1:b] for a, b in zip(at[bounds[:-1]], at[bounds[1:]])]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self._texts.__getitem__, np.frombuffer(ids, "<i4").tolist())).decode("utf-8", "replace")[1:]


def codec_for(model_file: str) -> PieceCodec:
    """One codec per Python worker, kept between tasks."""
    path = tokenizer_path(model_file)
    return kept_in_worker(("codec", path), lambda: PieceCodec(path))


def with_piece_ids(docs: DataFrame, model_file: str = MODEL) -> DataFrame:
    """(doc_id, ids, decodes): piece ids of whole texts, and whether they decode to the same text."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decodes", pa.bool_())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(model_file)
        for batch in batches:
            for small in slices(batch):
                texts = small.column(1)
                ids, bounds = codec.batch(texts)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view("<i4")),
                                                 mask=texts.is_null())
                same = [t is None or t.encode("utf-8", "replace") == d
                        for t, d in zip(texts.to_pylist(), codec.decoded(ids, bounds))]
                yield pa.record_batch([small.column(0), lists, pa.array(same, pa.bool_())], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, decodes boolean")


def with_texts(encoded: DataFrame, model_file: str = MODEL) -> DataFrame:
    """(doc_id, text) from rows of (doc_id, ids)."""
    @F.pandas_udf("string")
    def decode(ids):
        codec = codec_for(model_file)
        return ids.map(lambda x: None if x is None else codec.decode(np.asarray(x, "<i4").tobytes()))

    return encoded.select("doc_id", decode("ids").alias("text"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document of the corpus, checked by decoding them."""
    return with_piece_ids(read_documents(spark, tables_dir))
