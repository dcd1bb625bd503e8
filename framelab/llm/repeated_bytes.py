"""Removal of byte strings that occur more than once in a corpus, by prefix doubling.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts anywhere else, in the same
document or in another.  Every position gets a name for the string that starts there; equal strings
have equal names.  The names of long strings are pairs of names at a growing offset, Spark brings equal
names together, and positions whose name is unique leave:

1. Half the length.  All strings of full length that hold the same smallest half-length name share one
   position, so one name in about fifty positions is sent.  If it is unique, so are all those strings.
2. The full length, for the positions left.  The pair (name here, name half a length on) is the name.
   Texts travel in chunks; each sends its names sorted, by range, and gets back one bit for each.

Null texts are empty.  Texts below the length stay whole.  Repeated rows count as copies, and a text
that occurs twice goes altogether if it is long enough.  An empty table gives an empty result.  Other
columns of the caller are kept aside in ``row``, so their names cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelab.llm import hashing
from framelab.llm.stored import stored
from framelab.llm.texts import packed, read_documents

LENGTH = 200
#: Bytes of text that travel as one row.
CHUNK_BYTES = 1 << 20
#: Names compared in one group, at most about so many bytes of them.
RANGE_BYTES = 32 << 20
#: Bits of the filter that spares texts without repeats a shuffle; its size never depends on the data.
FILTER_BITS = 1 << 27
_BITMAP = 32768


def half_names(data: bytes, length: int) -> np.ndarray:
    """Names of the strings of half the length (rounded up) that start at each byte."""
    return hashing.windows(hashing.byte_codes(data), -(-length // 2))


def doubled(halves: np.ndarray, length: int) -> np.ndarray:
    """Names of the strings of full length: the pair of half names at the offset between them."""
    offset = length // 2
    return hashing.mix(halves[:len(halves) - offset] * np.uint64(0x9FB21C651E98DF25) + halves[offset:])


def smallest_halves(halves: np.ndarray, length: int) -> np.ndarray:
    """For each string of full length, the smallest half name inside it."""
    least, span, need = halves, 1, length // 2 + 1
    while 2 * span <= need:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    return np.minimum(least[:len(least) - (need - span)], least[need - span:]) if need > span else least


def _shared_positions(data: bytes, shared: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose smallest half name occurs again, and their full names."""
    halves = half_names(data, length)
    at = np.flatnonzero(np.isin(smallest_halves(halves, length).view(np.int64), shared))
    return at, doubled(halves, length)[at]


def _chunk_names(row, length: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """(positions per text, sorted distinct names, index of each position's name, which occur twice here)."""
    found = [_shared_positions(t, s, length) for t, s in zip(row.texts, row.shared)]
    every = np.concatenate([names for _, names in found])
    names, places, counts = np.unique(every, return_inverse=True, return_counts=True)
    copied = np.repeat(np.asarray(row.copies) > 1, [len(at) for at, _ in found])
    twice = counts > 1
    twice[places[copied]] = True
    return [at for at, _ in found], names, places, twice


def _range_edges(names: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal parts of the hash space starts in sorted names; ranges is a power of two."""
    firsts = np.arange(1, ranges, dtype=np.uint64) * np.uint64(2 ** 64 // ranges)
    return np.concatenate([[0], np.searchsorted(names, firsts), [len(names)]])


def _in_filter(keys: DataFrame, column: str = "text_key") -> DataFrame:
    """A bitmap of hashed keys as (part, bits): at most ``FILTER_BITS`` bits, whatever the number of keys."""
    bit = F.pmod(F.col(column), F.lit(FILTER_BITS))
    return (keys.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / _BITMAP).alias("part"))
            .agg(F.bitmap_construct_agg(F.col("bit") % _BITMAP).alias("bits")))


def _maybe(rows: DataFrame, bitmap: DataFrame, column: str = "text_key") -> DataFrame:
    """``rows`` with ``maybe``: false only where the key is certainly not in the bitmap."""
    bit = F.pmod(F.col(column), F.lit(FILTER_BITS))
    position = bit % _BITMAP
    byte = F.conv(F.hex(F.substring(F.col("bits"), (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    hit = byte.bitwiseAND(F.pow(F.lit(2), position % 8).cast("int")) != 0
    return (rows.withColumn("part", F.floor(bit / _BITMAP)).join(F.broadcast(bitmap), "part", "left")
            .withColumn("maybe", F.coalesce(hit, F.lit(False))).drop("part", "bits"))


def _texts_with_shared_halves(texts: DataFrame, length: int) -> DataFrame:
    """(text_key, shared, copies, row_key) of texts that hold a half name which occurs again.

    ``texts`` has text_key, row_key and data.  ``row_key`` is the smallest of the text's copies.
    """
    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, found, counts = [], [], []
            for key, data in zip(batch["text_key"], batch["data"]):
                halves = half_names(data, length)
                chosen = np.unique(smallest_halves(halves, length))
                halves.sort()
                counts.append(np.searchsorted(halves, chosen, "right") - np.searchsorted(halves, chosen) > 1)
                found.append(chosen.view(np.int64))
                keys.append(np.full(len(chosen), key))
            if keys:
                yield pd.DataFrame({"name": np.concatenate(found), "text_key": np.concatenate(keys),
                                    "twice": np.concatenate(counts)})

    copies = texts.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"), F.min("row_key").alias("row_key"))
    places = texts.select("text_key", "data").mapInPandas(names, "name long, text_key long, twice boolean")
    again = (places.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice"))
             .where("n > 1 OR twice").select("name"))
    likely = _maybe(places.select("name", "text_key"), stored(_in_filter(again, "name"), "filter"), "name").where("maybe")
    return (likely.join(again, "name").groupBy("text_key").agg(F.collect_set("name").alias("shared"))
            .join(copies, "text_key"))


def _chunks(picked: DataFrame) -> DataFrame:
    """Texts gathered into rows of about ``CHUNK_BYTES``; a chunk is named by its first text."""
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                rows.append(row)
                size += len(row.data) + 8 * len(row.shared)
                if size >= CHUNK_BYTES:
                    yield chunk(rows)
                    rows, size = [], 0
        if rows:
            yield chunk(rows)

    def chunk(rows: list) -> pd.DataFrame:
        return pd.DataFrame({"chunk": [rows[0].text_key], "bytes": [sum(len(r.data) for r in rows)],
                             "keys": [[r.text_key for r in rows]], "copies": [[r.copies for r in rows]],
                             "texts": [[r.data for r in rows]], "shared": [[r.shared for r in rows]]})

    return picked.mapInPandas(gather, "chunk long, bytes long, keys array<long>, copies array<long>, "
                                      "texts array<binary>, shared array<array<long>>")


def _repeated_names(chunks: DataFrame, length: int) -> tuple[DataFrame, int]:
    """(chunk, found), with one bit per range for each of the chunk's names that occurs again, and the number of ranges."""
    total = chunks.agg(F.sum("bytes")).first()[0] or 0
    ranges = 64
    while ranges * RANGE_BYTES < 8 * total:
        ranges *= 2

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                _, names, _, twice = _chunk_names(row, length)
                edges = _range_edges(names, ranges)
                spans = [(r, a, b) for r, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
                # Bytes of equal weight lie together: the leading ones of sorted names compress well.
                yield pd.DataFrame({"range": [r for r, _, _ in spans], "chunk": row.chunk,
                                    "names": [names[a:b].view(np.uint8).reshape(-1, 8).T.tobytes() for _, a, b in spans],
                                    "twice": [np.packbits(twice[a:b]).tobytes() for _, a, b in spans]})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        names = [np.frombuffer(b, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for b in group["names"]]
        own = [np.unpackbits(np.frombuffer(t, np.uint8), count=len(n)).astype(bool) for t, n in zip(group["twice"], names)]
        every = np.sort(np.concatenate(names))
        again = np.unique(every[1:][every[1:] == every[:-1]])

        def listed(n: np.ndarray) -> np.ndarray:
            at = np.searchsorted(again, n)
            return again[np.minimum(at, len(again) - 1)] == n if len(again) else np.zeros(len(n), bool)

        # A name that occurs twice in one chunk but in no other needs no partner elsewhere.
        return pd.DataFrame({"chunk": group["chunk"], "range": group["range"],
                             "bits": [np.packbits(listed(n) | o).tobytes() for n, o in zip(names, own)]})

    sent = chunks.drop("keys", "bytes").mapInPandas(send, "range int, chunk long, names binary, twice binary")
    bits = sent.groupBy("range").applyInPandas(compare, "chunk long, range int, bits binary")
    return bits.groupBy("chunk").agg(F.collect_list(F.struct("range", "bits")).alias("found")), ranges


def removed_spans(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of each maximal run covered by strings of ``length`` at sorted ``starts``."""
    breaks = np.flatnonzero(np.diff(starts) > length)
    return starts[np.concatenate([[0], breaks + 1])], starts[np.concatenate([breaks, [len(starts) - 1]])] + length


def _cut(chunks: DataFrame, found: DataFrame, ranges: int, length: int) -> DataFrame:
    """(text_key, kept, n_removed, n_spans) of the chunks' texts that lose bytes."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                positions, names, places, _ = _chunk_names(row, length)
                edges, again = _range_edges(names, ranges), np.zeros(len(names), bool)
                for part in row.found:
                    a, b = edges[part["range"]], edges[part["range"] + 1]
                    again[a:b] = np.unpackbits(np.frombuffer(part["bits"], np.uint8), count=b - a)
                hits = np.split(again[places], np.cumsum([len(p) for p in positions])[:-1])
                out = []
                for key, copies, data, at, hit in zip(row.keys, row.copies, row.texts, positions, hits):
                    if copies == 1 and hit.any():
                        first, end = removed_spans(at[hit], length)
                        kept = [data[a:b] for a, b in zip([0, *end], [*first, len(data)])]
                        out.append((key, b"".join(kept), int((end - first).sum()), len(first)))
                yield pd.DataFrame(out, columns=["text_key", "kept", "n_removed", "n_spans"])

    return (chunks.withColumnRenamed("keys", "keys_").join(found, "chunk")
            .withColumnRenamed("keys_", "keys").select("chunk", "keys", "copies", "texts", "shared", "found")
            .mapInPandas(cut, "text_key long, kept binary, n_removed long, n_spans long"))


def without_repeated_bytes(docs: DataFrame, length: int = LENGTH, text: Column | None = None) -> DataFrame:
    """``row`` (the caller's columns), ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` per document."""
    data = F.encode(F.coalesce(F.col("text") if text is None else text, F.lit("")), "UTF-8")
    key = F.xxhash64(data)
    rows = packed(docs, key.alias("text_key"), data.alias("data"))
    texts = (docs.select(key.alias("text_key"), F.xxhash64("doc_id").alias("row_key"), data.alias("data"))
             .where(F.octet_length("data") >= length))
    flagged = stored(_texts_with_shared_halves(texts, length), "shared-halves")
    bitmap = stored(_in_filter(flagged), "filter")
    first = flagged.withColumnRenamed("row_key", "first_key")
    picked = (_maybe(texts, bitmap).where("maybe").join(first, "text_key").where("row_key = first_key")
              .dropDuplicates(["text_key"]).select("text_key", "data", "copies", "shared"))
    chunks = stored(_chunks(picked), "chunks")
    found, ranges = _repeated_names(chunks, length)
    less = _cut(chunks, found, ranges, length).unionByName(flagged.where("copies > 1").select(
        "text_key", F.encode(F.lit(""), "UTF-8").alias("kept"), F.lit(None).cast("long").alias("n_removed"),
        F.lit(1).cast("long").alias("n_spans")))

    size = F.octet_length("data").cast("long")
    looked_up = _maybe(rows, bitmap)
    whole = looked_up.where("NOT maybe").select("row", F.col("data").alias("kept"), size.alias("n_bytes"),
                                                F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    touched = looked_up.where("maybe").join(less, "text_key", "left").select(
        "row", F.coalesce("kept", "data").alias("kept"), size.alias("n_bytes"),
        F.when(F.col("n_spans").isNull(), 0).otherwise(F.coalesce("n_removed", size)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"))
    return whole.unionByName(touched)


def bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once strings of 200 repeated bytes are gone."""
    return without_repeated_bytes(read_documents(spark, tables_dir)).select(
        F.col("row.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
