"""Token-id files with keyed access.

A file set is a Parquet folder whose rows are shards: runs of documents in ascending key order.
A shard holds the raw ids of its documents one after another and a minimal perfect hash index, so
a key's ids are found in constant time without reading the other documents:

* ``payload``: ids as little-endian unsigned integers of ``width`` bytes.
* ``keys`` and ``bounds``: each document's key, and the places in ``payload`` where documents begin.
* ``levels``: bit tables of the hash.  A key's level is the first table with its bit set, and the
  number of set bits before it is its slot.
* ``prints`` and ``places``: by slot, a 32-bit fingerprint that turns away unknown keys, and the
  document's place in the shard.

Rows with equal keys are all stored; the index leads to the first of them.  Rows without a key come
first and can only be read in sequence.  A null or empty text has the end token alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelab.llm.packing import END_ID, TOKENIZER
from framelab.llm.stored import new_folder
from framelab.llm.texts import read_documents
from framelab.llm.token_ids import encoder_for
from framelab.llm.word_ids import slices

#: A shard is closed when its payload reaches this size.
SHARD_BYTES = 8 << 20
SHARD_SCHEMA = ("shard long, n_tokens long, first_key long, width int, keys array<long>, bounds binary, "
                "levels array<binary>, prints binary, places binary, payload binary")
_ARROW_SHARD = pa.schema([
    ("shard", pa.int64()), ("n_tokens", pa.int64()), ("first_key", pa.int64()), ("width", pa.int32()),
    ("keys", pa.list_(pa.int64())), ("bounds", pa.binary()), ("levels", pa.list_(pa.binary())),
    ("prints", pa.binary()), ("places", pa.binary()), ("payload", pa.binary())])


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key (the finalizer of SplitMix64 over key and seed)."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_levels(keys: np.ndarray) -> list[np.ndarray]:
    """Bit tables, as booleans, that send distinct keys to distinct set bits.

    Each table is twice as long as the keys left for it.  Keys that meet there go on to the next.
    """
    levels = []
    while len(keys):
        at = mixed(keys, len(levels)) % np.uint64(2 * len(keys))
        alone = np.bincount(at.astype(np.int64), minlength=2 * len(keys)) == 1
        levels.append(alone)
        keys = keys[~alone[at.astype(np.int64)]]
    return levels


def hash_slots(keys: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of each key, or -1 where no table has its bit set."""
    slots, base = np.full(len(keys), -1, np.int64), 0
    for depth, level in enumerate(levels):
        open_keys = np.flatnonzero(slots < 0)
        at = (mixed(keys[open_keys], depth) % np.uint64(len(level))).astype(np.int64)
        hit = level[at]
        slots[open_keys[hit]] = base + np.cumsum(level)[at[hit]] - 1
        base += int(level.sum())
    return slots


def _shard(number: int, keys: list, documents: list[bytes], width: int) -> dict:
    bounds = np.cumsum([0, *(len(d) // 4 for d in documents)], dtype="<u8")
    known = np.array([k for k in keys if k is not None], np.int64)
    unique, first = np.unique(known, return_index=True)
    levels = hash_levels(unique)
    slots = hash_slots(unique, levels)
    prints, places = np.empty(len(unique), "<u4"), np.empty(len(unique), "<u4")
    prints[slots] = mixed(unique, -2) >> np.uint64(32)
    places[slots] = first + (len(keys) - len(known))
    ids = np.frombuffer(b"".join(documents), "<u4")
    return {"shard": number, "n_tokens": int(bounds[-1]), "first_key": keys[0], "width": width, "keys": keys,
            "bounds": bounds.tobytes(), "levels": [np.packbits(x).tobytes() + (-len(x) % 8).to_bytes(1, "little")
                                                   for x in levels],
            "prints": prints.tobytes(), "places": places.tobytes(), "payload": ids.astype(f"<u{width}").tobytes()}


def write_id_files(docs: DataFrame, path: str, tokenizer_file: str = TOKENIZER, end_id: int = END_ID,
                   width: int = 2, shard_bytes: int = SHARD_BYTES) -> None:
    """Encode whole texts and write them in ascending ``doc_id`` order; ``path`` must not exist.

    ``width`` is 2 bytes an id for vocabularies of up to 65,536 ids, else 4; an id that does not fit is an error.
    """
    end = end_id.to_bytes(4, "little")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = encoder_for(tokenizer_file), TaskContext.get().partitionId() << 32
        keys, documents, size = [], [], 0
        for batch in (part for whole in batches for part in slices(whole)):
            all_ids, bounds = encode.batch(batch.column(1))
            if width == 2 and all_ids.max(initial=end_id) > 65535:
                raise ValueError("the vocabulary has ids above 65,535: write them with width=4")
            for key, first, last in zip(batch.column(0).to_pylist(), bounds, bounds[1:]):
                if size >= shard_bytes and key != keys[-1]:
                    yield pa.RecordBatch.from_pylist([_shard(number, keys, documents, width)], schema=_ARROW_SHARD)
                    number, keys, documents, size = number + 1, [], [], 0
                ids = all_ids[first:last].tobytes() + end
                keys.append(key)
                documents.append(ids)
                size += len(ids) // 4 * width
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(number, keys, documents, width)], schema=_ARROW_SHARD)

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(shards, SHARD_SCHEMA).write.parquet(path))


def find_places(shard: dict, keys: np.ndarray) -> np.ndarray:
    """The place of each key's document in one shard row, through its index; -1 for keys it doesn't hold."""
    levels = [np.unpackbits(np.frombuffer(x[:-1], np.uint8))[:(len(x) - 1) * 8 - x[-1]].astype(bool)
              for x in shard["levels"]]
    slots = hash_slots(keys, levels)
    prints, places = np.frombuffer(shard["prints"], "<u4"), np.frombuffer(shard["places"], "<u4")
    found = np.flatnonzero(slots >= 0)
    found = found[prints[slots[found]] == mixed(keys[found], -2) >> np.uint64(32)]
    at = np.full(len(keys), -1, np.int64)
    at[found] = places[slots[found]]
    return at


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document; ``start`` counts the ids before it.

    Documents are found by key through the index, and those it doesn't lead to (without a key, or with
    that of an earlier one) by their place.  A key that the index doesn't hold is an error.
    """
    files = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bounds, width = np.frombuffer(row["bounds"], "<u8").astype(np.int64), row["width"]
                payload = memoryview(row["payload"])
                known = np.array([k for k in row["keys"] if k is not None], np.int64)
                unique, first = np.unique(known, return_index=True)
                at, found = np.arange(len(row["keys"])), find_places(row, unique)
                if (found < 0).any():
                    raise ValueError(f"the index of shard {row['shard']} lacks key {unique[found < 0][0]}")
                at[first + len(at) - len(known)] = found
                starts, ends = bounds[at], bounds[at + 1]
                yield pa.record_batch([
                    pa.array(row["keys"], pa.int64()), pa.array([row["shard"]] * len(row["keys"]), pa.int64()),
                    pa.array(starts), pa.array(ends - starts),
                    pa.array([zlib.crc32(np.frombuffer(payload[a * width:b * width], f"<u{width}").astype("<u4"))
                              for a, b in zip(starts, ends)], pa.int64())],
                    names=["doc_id", "shard", "place", "n_tokens", "ids_crc32"])

    # One row per shard of several megabytes: the only window without a partition key.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    return (files.select("shard", "keys", "width", "bounds", "levels", "prints", "places", "payload")
            .mapInArrow(documents, "doc_id long, shard long, place long, n_tokens long, ids_crc32 long")
            .join(starts, "shard")
            .select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"))


def find_ids(shard: dict, keys: np.ndarray) -> list[np.ndarray | None]:
    """The ids of each key in one shard row, through its index; None for keys it doesn't hold."""
    bounds = np.frombuffer(shard["bounds"], "<u8").astype(np.int64)
    ids = np.frombuffer(shard["payload"], f"<u{shard['width']}")
    return [ids[bounds[at]:bounds[at + 1]] if at >= 0 else None for at in find_places(shard, keys)]


def fetch(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    """(doc_id, ids) for the requested keys that the files hold.

    The first key of each shard, a few bytes for megabytes of ids, is sent to the executors to find
    the shard of a key; only shards that are asked for are joined with their requests.
    """
    files = spark.read.schema(SHARD_SCHEMA).parquet(path)
    heads = files.select("first_key", "shard").orderBy("shard").toPandas()
    numbers = heads["shard"].to_numpy()
    firsts = heads["first_key"].fillna(np.iinfo(np.int64).min).to_numpy(np.int64)

    def locate(batches):
        for batch in batches:
            keys = batch["doc_id"].to_numpy(np.int64)
            at = np.searchsorted(firsts, keys, "right") - 1
            yield batch.assign(shard=numbers[np.maximum(at, 0)]) if len(numbers) else batch.assign(shard=0).head(0)

    def look_up(batches):
        for batch in batches:
            for row in batch.to_pylist():
                asked = np.array(row["asked"], np.int64)
                found = [(int(k), x.tolist()) for k, x in zip(asked, find_ids(row, asked)) if x is not None]
                yield pa.record_batch([pa.array([k for k, _ in found], pa.int64()),
                                       pa.array([x for _, x in found], pa.list_(pa.int64()))], names=["doc_id", "ids"])

    asked = (requests.select(F.col("doc_id").cast("long")).where("doc_id IS NOT NULL").distinct()
             .mapInPandas(locate, "doc_id long, shard long")
             .groupBy("shard").agg(F.collect_list("doc_id").alias("asked")))
    return files.join(asked, "shard").mapInArrow(look_up, "doc_id long, ids array<long>")


def written_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token-id files and report every document as read back from them."""
    path = new_folder(spark, "ids")
    write_id_files(read_documents(spark, tables_dir), path)
    return read_id_files(spark, path)
