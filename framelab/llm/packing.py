"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Only documents longer than a sequence are cut; every piece but the first is then a full sequence.
The packing plan works on counts per piece length, of which there are at most ``capacity``, so it
is computed on the driver at any corpus size:

* Large pieces, above a third of the capacity, go at most two to a sequence.  Starting from the
  longest, each is matched with the longest large piece that still fits beside it.
* Smaller pieces, longest first, go where the remaining gap is tightest, and open a new sequence
  only when no gap is wide enough.

A plan step covers a run of equal pieces and equal sequences.  Pieces are numbered within their
length on the executors and look up their step, so no document passes through the driver.

A null or empty text is a document with the end token alone.  Repeated rows are packed one by one.
An empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelab.llm.stored import stored
from framelab.llm.texts import read_documents
from framelab.llm.token_ids import encoder_for
from framelab.llm.word_ids import slices

CAPACITY = 1024
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces of one length are numbered in groups of about this many rows.
RANKED_TOGETHER = 1_000_000


def cut_points(n_tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Bounds of a document's pieces: a shorter first piece, then full ones."""
    return [0, *range(n_tokens % capacity or capacity, n_tokens + 1, capacity)]


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer_file: str = TOKENIZER,
                 end_id: int = END_ID) -> DataFrame:
    """Tokenize whole texts and list the pieces of every document."""
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder_for(tokenizer_file)
        for batch in (part for whole in batches for part in slices(whole)):
            rows = []
            all_ids, bounds = encode.batch(batch.column(1))
            for doc_id, first, last in zip(batch.column(0).to_pylist(), bounds, bounds[1:]):
                ids = memoryview(all_ids[first:last].tobytes() + end)
                cuts = cut_points(len(ids) // 4, capacity)
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = zip(*rows) if rows else [[] for _ in schema]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE_SCHEMA)


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Steps (length, first, last, each, sequence, offset) for ``counts`` pieces per length.

    Pieces ``first`` to ``last`` (exclusive) of that length fill sequences from number
    ``sequence`` on, ``each`` to a sequence, starting at place ``offset`` in each.
    """
    left = {n: c for n, c in sorted(counts.items()) if c}
    placed = dict.fromkeys(left, 0)
    steps: list[tuple[int, ...]] = []
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, number of sequences), by gap
    sequences = 0

    def put(length: int, pieces: int, each: int, sequence: int, offset: int) -> None:
        steps.append((length, placed[length], placed[length] + pieces, each, sequence, offset))
        placed[length] += pieces
        left[length] -= pieces
        if not left[length]:
            del left[length]

    large = [n for n in left if 3 * n > capacity]
    while large:
        length = large[-1]
        partner = next((n for n in reversed(large) if n <= capacity - length), None)
        if partner is None:
            bins, width = left[length], length
            put(length, bins, 1, sequences, 0)
        elif partner == length:
            bins, width = left[length] // 2, 2 * length
            if bins:
                put(length, 2 * bins, 2, sequences, 0)
            else:  # a single piece: its partner, if any, is shorter
                partner = next((n for n in reversed(large[:-1]) if n <= capacity - length), None)
                bins, width = 1, length + (partner or 0)
                put(length, 1, 1, sequences, 0)
                if partner:
                    put(partner, 1, 1, sequences, length)
        else:
            bins, width = min(left[length], left[partner]), length + partner
            put(length, bins, 1, sequences, 0)
            put(partner, bins, 1, sequences, length)
        if width < capacity:
            insort(gaps, (capacity - width, sequences, bins))
        sequences += bins
        large = [n for n in large if n in left]

    for length in sorted(left, reverse=True):
        while length in left:
            at = bisect_left(gaps, (length, -1, -1))
            if at == len(gaps):
                bins = -(-left[length] // (capacity // length))
                gaps.append((capacity, sequences, bins))
                sequences += bins
            gap, sequence, bins = gaps.pop(at)
            each = gap // length
            full = min(bins, left[length] // each)
            if full:
                put(length, full * each, each, sequence, capacity - gap)
                if gap > each * length:
                    insort(gaps, (gap - each * length, sequence, full))
            if full < bins:
                rest = left.get(length, 0)
                if rest:  # fewer than one more sequence takes
                    put(length, rest, rest, sequence + full, capacity - gap)
                    if gap > rest * length:
                        insort(gaps, (gap - rest * length, sequence + full, 1))
                    full += 1
                if full < bins:
                    insort(gaps, (gap, sequence + full, bins - full))
    return steps


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every row of ``pieces`` (doc_id, piece, length, ...) a sequence_id and an offset.

    ``pieces`` is read three times: pass a stored table, not a computation.
    """
    spark = pieces.sparkSession
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    groups = max(16, -(-max(counts.values(), default=0) // RANKED_TOGETHER))
    steps = spark.createDataFrame(
        packing_plan(counts, capacity),
        "length long, first long, last long, each long, sequence long, place long")

    order = [c for c in ("doc_id", "piece", "start", "ids_crc32") if c in pieces.columns]
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (dealt.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
             .select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("length", "_group").orderBy(*order)
    ranked = (dealt.withColumn("_rank", F.row_number().over(within) - 1)
              .join(sizes, ["length", "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    # The plan has a bounded number of steps per length, whatever the corpus size.
    found = ranked.join(F.broadcast(steps.withColumnRenamed("length", "_length")),
                        (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first"))
                        & (F.col("_rank") < F.col("last")))
    step = F.col("_rank") - F.col("first")
    return found.select(*pieces.columns,
                        (F.col("sequence") + F.floor(step / F.col("each"))).cast("long").alias("sequence_id"),
                        (F.col("place") + step % F.col("each") * F.col("length")).cast("long").alias("offset"))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer_file: str = TOKENIZER) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece."""
    return pack(stored(token_pieces(docs, capacity, tokenizer_file), "pieces"), capacity)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document of the corpus in sequences of 1,024 tokens."""
    return pack_documents(read_documents(spark, tables_dir))
