"""Balanced label propagation: spread documents over shards of equal size, linked ones together.

Documents that share a group are linked.  Every document starts on a shard given by its hash.  In
each round a linked document asks to move to the shard that holds most of its neighbours' bytes,
and a quota per shard, the room below an equal share, decides how many of these moves happen.
Groups move as a whole; a group too large for that moves document by document, so that one group
may fill several shards.  Documents without links then fill the shards up to equal sizes, large
ones first, which leaves the sizes apart by no more than a small document.

The driver sees one row per shard and round.  Null texts count as empty, repeated rows are placed
one by one, and an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelab.llm.stored import stored
from framelab.llm.texts import read_documents

SHARDS = 8
ROUNDS = 8
#: A group above this part of a shard moves document by document.
LARGE_GROUP = 0.01
#: Rows that one task ranks at a time, roughly.
RANKED_TOGETHER = 1_000_000


def _share(key: Column) -> Column:
    """A hash of ``key`` between 0 and 1."""
    return F.pmod(F.xxhash64(key, F.lit("share")), F.lit(1 << 30)) / float(1 << 30)


def _sizes(rows: DataFrame, shards: int) -> list[int]:
    found = dict(rows.groupBy("shard").agg(F.sum("size")).collect())
    return [found.get(s) or 0 for s in range(shards)]


def with_running(rows: DataFrame, by: list[str], value: Column, name: str, groups: int) -> DataFrame:
    """Add the sum of ``value`` over the rows before each row, within ``by``.

    Rows are dealt into hash groups; a group's sum starts where the groups before it end.
    """
    dealt = rows.withColumn("_value", value).withColumn("_group", F.pmod(F.xxhash64("node", F.lit(7)), F.lit(groups)))
    before = Window.partitionBy(*by).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*by, "_group").agg(F.sum("_value").alias("_sum"))
              .select(*by, "_group", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(*by, "_group").orderBy("node", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn(name, F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .join(starts, [*by, "_group"]).withColumn(name, F.col(name) + F.col("_start"))
            .drop("_value", "_group", "_start"))


def propagate(linked: DataFrame, total: int, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Labels (node, shard) of linked documents, given as (node, group, size).

    A document may be in several groups.  Each round joins the groups' bytes per shard with their
    members and sums them per document.
    """
    room = total / shards
    weight = [f"on_{s}" for s in range(shards)]
    groups = linked.groupBy("group").agg(F.sum("size").alias("bytes"))
    moves_alone = F.col("bytes") > LARGE_GROUP * room
    state = stored(linked.join(groups, "group")
                   .withColumn("mover", F.when(moves_alone, F.col("node")).otherwise(F.col("group")))
                   .select("node", "group", "size", "mover", F.pmod("node", F.lit(shards)).cast("int").alias("shard")),
                   "labels")
    documents = state.groupBy("node").agg(F.first("shard").alias("shard"), F.sum("size").alias("size"))
    loads = _sizes(documents, shards)
    for turn in range(rounds):
        sums = state.groupBy("group").agg(*[F.sum(F.when(F.col("shard") == s, F.col("size")).otherwise(0)).alias(w)
                                            for s, w in enumerate(weight)])
        near = (state.join(sums, "group").groupBy("node")
                .agg(F.first("shard").alias("shard"), F.first("size").alias("size"), F.min("mover").alias("mover"),
                     *[F.sum(w).alias(w) for w in weight]))
        free = [max(0.0, room - load) for load in loads]
        # Of shards with equal bytes, all members of a group prefer the same one.
        pulls = F.array(*[F.struct(F.col(w).alias("bytes"), F.pmod(F.col("mover") + s, F.lit(shards)).alias("turn"),
                                   F.lit(s).alias("shard")) for s, w in enumerate(weight)])
        is_open = F.array(*[F.lit(room_left > 0) for room_left in free])
        asks = near.withColumn("to", F.array_max(F.filter(pulls, lambda pull: F.get(is_open, pull.shard)
                                                          | (pull.shard == F.col("shard")))).shard)
        wanted = dict(asks.where("to <> shard").groupBy("to").agg(F.sum("size")).collect())
        if not wanted:
            break
        quota = F.get(F.array(*[F.lit(min(1.0, free[s] / wanted[s]) if wanted.get(s) else 0.0) for s in range(shards)]),
                      F.col("to"))
        moved = asks.select("node", F.when(_share(F.col("mover") + turn) < quota, F.col("to"))
                            .otherwise(F.col("shard")).alias("shard"))
        state = stored(state.drop("shard").join(moved, "node"), "labels")
        loads = _sizes(state.groupBy("node").agg(F.first("shard").alias("shard"), F.first("size").alias("size")), shards)
    # What quotas let through beyond an equal share goes back to the documents without a label.
    keep = F.get(F.array(*[F.lit(min(1.0, room / load) if load else 1.0) for load in loads]), F.col("shard"))
    return (state.groupBy("node").agg(F.first("shard").alias("shard"))
            .where(_share(F.col("node")) < keep))


def fill_up(rows: DataFrame, total: int, count: int, shards: int = SHARDS) -> DataFrame:
    """Give a shard to rows without one so that all shards reach the same size.

    Sizes are settled class by class, from documents above the mean to those far below it: the rows
    of a class are laid end to end and cut where each shard has its part of what is still missing.
    """
    groups = max(16, -(-count // RANKED_TOGETHER))
    mean = total / max(1, count)
    done, left = rows.where("shard IS NOT NULL"), rows.where("shard IS NULL")
    loads = _sizes(done, shards)
    for low, high in ((mean, None), (mean / 8, mean), (0, mean / 8)):
        part = left.where((F.col("size") > low) & (F.lit(True) if high is None else F.col("size") <= high))
        part = with_running(part, ["law"], F.col("size"), "_at", groups)
        size = part.agg(F.sum("size")).first()[0] or 0
        missing = [max(0.0, total / shards - load) for load in loads]
        scale, cuts = size / (sum(missing) or 1), []
        for gap in missing[:-1]:
            cuts.append((cuts[-1] if cuts else 0.0) + gap * scale)
        middle = F.col("_at") + F.col("size") / 2
        part = part.withColumn("shard", sum(F.when(middle >= cut, 1).otherwise(0) for cut in cuts).cast("int")).drop("_at")
        part = stored(part, "placed")
        loads = [a + b for a, b in zip(loads, _sizes(part, shards))]
        done = done.unionByName(part)
    return done


def shard_documents(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot): equal texts are linked, shards are equal in bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
                              F.xxhash64(text).alias("group"))
                  .withColumn("node", F.xxhash64("doc_id", "group")), "sizes")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    shared = rows.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("group")
    linked = rows.join(shared, "group", "left_semi").groupBy("node", "group").agg(F.sum("size").alias("size"))
    labels = propagate(linked, total, shards, rounds)
    placed = fill_up(rows.join(labels, "node", "left"), total, count, shards)
    groups = max(16, -(-count // RANKED_TOGETHER))
    return (with_running(placed, ["shard"], F.lit(1).cast("long"), "slot", groups)
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards 0 to 7 of equal bytes for the corpus, with copies of a text kept together."""
    return shard_documents(read_documents(spark, tables_dir)).withColumn("grown_shard", F.lit(None).cast("int"))
