"""Gap-free row numbers and seeded pseudo-random ranks, without a single-task window.

``number_rows`` follows the classic zip-with-index recipe on DataFrames: range
partition and sort by the order keys, tag each row with its partition and position
(``monotonically_increasing_id``), cut the lineage with a reliable checkpoint so the
tags cannot change on recomputation, count rows per partition, and add the running
offset of the partitions before it (a table with one row per partition, so its size
is bounded by the partition count and broadcasting it is safe).

``hash_rank`` gives every key a rank 1..n in the order of a seeded 64-bit hash.  Rows
are bucketed by the top 16 bits of the hash: a ``row_number`` inside each bucket plus
the running count of the buckets before it is the global rank.  A hash spreads keys
evenly, so no bucket can be hot, and the offsets table has at most 65,536 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelab.session import checkpoint_dir

_POSITION_BITS = 33
_HASH_BUCKET_BITS = 16


def number_rows(df: DataFrame, order_by: Sequence[str | Column], id_col: str = "row_id",
                start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows start, start+1, ... without gaps in ``order_by`` order.

    Rows equal in every order key get consecutive numbers in an unspecified order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    keys = [F.col(k) if isinstance(k, str) else k for k in order_by]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_tag", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_tag"), _POSITION_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (tagged.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (F.col("_offset") + position + F.lit(start)).cast("bigint"))
            .drop("_part", "_offset", "_tag"))


def seeded_hash(seed: int, key: str | Column) -> Column:
    """A 64-bit hash of (seed, key); the same seed and key always give the same value."""
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(int(seed)), k)


def hash_rank(df: DataFrame, key: str, seed: int, rank_col: str = "rank") -> DataFrame:
    """Return (key, rank_col): ranks 1..n of the distinct-valued ``key`` in seeded hash order."""
    h = seeded_hash(seed, key)
    ids = df.select(F.col(key), h.alias("_h")).withColumn(
        "_bucket", F.shiftright(F.col("_h"), 64 - _HASH_BUCKET_BITS))
    counts = ids.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy("_h", key)
    return (ids.withColumn("_rn", F.row_number().over(within))
            .join(F.broadcast(offsets), "_bucket")
            .select(F.col(key), (F.col("_offset") + F.col("_rn")).cast("bigint").alias(rank_col)))
