"""Chosen-path similarity join of documents on word shingles.

Texts become sets of shingles (runs of ``SHINGLE`` words).  A set follows a path of tokens: at each
step it picks every token whose hash, seeded by the path so far, is below 1 / (similarity * size).
Similar sets share most tokens and so tend to follow a common path, others soon part.  All sets on one
path form a bucket.

First, all sets take one step in each of ``REPEATS`` independent runs, and buckets of up to ``BUCKET``
sets are compared in full.  The sets of larger ones then take paths of up to ``DEPTH`` steps: large
buckets are split by the next step, and what is still large after the last is compared block against
block.  A common path can end on the way, so these sets get more runs (``long_runs``).  Either way a pair
of similarity 0.8 is missed with a probability of at most exp(-REPEATS), even if one set contains the
other.  Every comparison uses the whole sets, so no pair below the threshold is ever linked.

Equal sets are joined as one.  A pair that meets in several buckets counts in the first of them only.
A text of fewer words than a shingle has one token for all its words, and texts without words are
equal.  An empty table gives no rows; repeated rows are links of each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelab.llm.components import components
from framelab.llm.hashing import Words, mix, windows
from framelab.llm.stored import stored
from framelab.llm.texts import packed, read_documents

SHINGLE = 5
SIMILARITY = 0.8
REPEATS = 10
DEPTH = 4
BUCKET = 500


def shingles(text: str | None, length: int = SHINGLE) -> np.ndarray:
    """The sorted distinct 32-bit shingle hashes of a whole text."""
    words = Words((text or "").encode("utf-8", "replace")).hashes()
    if len(words) < length:
        return np.array([int(windows(words, len(words))[0]) >> 32 if len(words) else 0], np.uint32)
    return np.unique((windows(words, length) >> np.uint64(32)).astype(np.uint32))


def set_key(tokens: np.ndarray) -> int:
    """A 63-bit hash of a whole set."""
    return int(windows(tokens.astype(np.uint64) + np.uint64(1), len(tokens))[0]) >> 1


def long_runs(repeats: int = REPEATS, depth: int = DEPTH) -> int:
    """Runs of ``depth`` steps that miss a pair no more often than ``repeats`` runs of one step.

    At the threshold, a set and one it contains pick one common token a step on average (Poisson).
    """
    lost = 0.0
    for _ in range(depth):
        lost = math.exp(lost - 1)
    return math.ceil(-repeats / math.log(lost))


def chosen_paths(tokens: np.ndarray, similarity: float = SIMILARITY, repeats: int = REPEATS,
                 depth: int = DEPTH, first: int = 1) -> np.ndarray:
    """All paths of a set in the runs from number ``first``, one row each with the key of every step.

    Keys are -1 after the path has ended.
    """
    limit = np.uint64(min(1.0, 1 / (similarity * len(tokens))) * (2**64 - 2**11))
    wide = tokens.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    keys = mix(np.arange(first, first + repeats, dtype=np.uint64))
    done, steps = [], np.empty((repeats, 0), np.uint64)
    for step in range(depth):
        hashes = mix(keys[:, None] ^ wide)
        at, token = np.nonzero(hashes <= limit)
        ended = np.setdiff1d(np.arange(len(keys)), at)
        if step:
            done.append(np.pad(steps[ended], ((0, 0), (0, depth - step)), constant_values=2**64 - 1))
        keys = mix(hashes[at, token] + np.uint64(step + 1))
        steps = np.column_stack([steps[at], keys])
    return np.vstack([*done, steps]).view(np.int64)


def bucket_sizes(nodes: DataFrame) -> DataFrame:
    """(bucket, n, members) of all buckets of several sets; ``members`` is a hash of their keys."""
    return stored(nodes.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("key")).alias("members")).where("n > 1"), "buckets")


def bucket_sets(nodes: DataFrame, sizes: DataFrame) -> DataFrame:
    """(bucket, key, n) of the sets in the buckets of ``sizes``; of buckets with the same members, one is enough."""
    chosen = sizes.groupBy("n", "members").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    return nodes.select("bucket", "key").join(chosen, "bucket")


def first_buckets(steps: DataFrame, most: int = BUCKET) -> tuple[DataFrame, DataFrame]:
    """(bucket, key, n) for buckets of up to ``most`` sets (key, steps), and the keys of all sets in larger ones."""
    nodes = steps.select("key", F.explode(F.array_distinct("steps")).alias("bucket"))
    sizes = bucket_sizes(nodes)
    large = nodes.join(sizes.where(F.col("n") > most).select("bucket"), "bucket").select("key").distinct()
    return bucket_sets(nodes, sizes.where(F.col("n") <= most)), large


def buckets(paths: DataFrame, most: int = BUCKET, depth: int = DEPTH) -> DataFrame:
    """(bucket, key, n) of sets (key, paths), one row each, that share a path with others, split while too large."""
    rows, found = paths.select("key", "paths"), None
    for step in range(depth):
        # A set's paths stay together as long as they share a bucket, so no (bucket, key) comes twice.
        node = partial(F.get, index=F.lit(step))
        nodes = (rows.withColumn("bucket", F.explode(F.array_distinct(F.transform("paths", lambda path: node(path)))))
                 .where("bucket <> -1")
                 .withColumn("paths", F.filter("paths", lambda path: node(path) == F.col("bucket"))))
        sizes = bucket_sizes(nodes)
        level = bucket_sets(nodes, sizes.where(F.col("n") <= most) if step < depth - 1 else sizes)
        found = level if found is None else found.unionByName(level)
        large = sizes.where(F.col("n") > most).select("bucket")
        if step == depth - 1 or large.isEmpty():
            break
        rows = stored(nodes.join(large, "bucket").select("key", "paths"), "paths")
    return found


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share; the diagonal has no meaning."""
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    token = np.unique(np.concatenate(sets), return_inverse=True)[1]
    shared = np.bincount(token) > 1
    order = np.cumsum(shared) - 1
    token, row = order[token[shared[token]]], row[shared[token]]
    both = np.zeros((len(sets), len(sets)))
    width = max(1, 8_000_000 // len(sets))  # columns at a time, 32 MB
    at = np.argsort(token, kind="stable")
    token, row = token[at], row[at]
    for first in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(token, (first, first + width))
        part = np.zeros((len(sets), min(width, int(shared.sum()) - first)), np.float32)
        part[row[a:b], token[a:b] - first] = 1
        both += part @ part.T
    return both


def similar_pairs(tokens: list[np.ndarray], side: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs at or above ``similarity``.

    ``side`` is 0 throughout to compare all sets, or 1 and 2 to compare those of one side with the other's.
    """
    sizes = np.array([len(t) for t in tokens])
    if len(tokens) == 2 and not side[0]:
        both = len(np.intersect1d(tokens[0], tokens[1], assume_unique=True))
        hit = both >= similarity * (sizes.sum() - both) - 1e-9
        return (np.array([0]), np.array([1])) if hit else (np.empty(0, int), np.empty(0, int))
    both = common_counts(tokens)
    hit = np.triu(both >= similarity * (sizes[:, None] + sizes - both) - 1e-9, 1)
    if side[0]:
        hit &= side[:, None] != side
    return np.nonzero(hit)


def comparisons(found: DataFrame, most: int = BUCKET) -> DataFrame:
    """Rows (task, side, bucket, key): a bucket is one task, or one for each two of its blocks."""
    blocks = F.ceil(F.col("n") / most).cast("int")
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    return (found.withColumn("blocks", blocks).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
                    F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
                    "bucket", "key"))


def linked_sets(members: DataFrame, similarity: float) -> DataFrame:
    """(a, b, n) from the sets of every comparison: copies ``n`` that set a = b links to, and edges.

    The edges join all sets of a task that links connect, with one row per set at most.  Rows come
    sorted by ``task``; a task that spans two batches is put together again.
    """
    def compare(group: pd.DataFrame) -> list[tuple[int, int, int]]:
        group = group.drop_duplicates(["key", "side"])
        if len(group) < 2 or (group["side"].max() and group["side"].nunique() == 1):
            return []
        keys, copies, side = (group[c].to_numpy() for c in ("key", "copies", "side"))
        a, b = similar_pairs([np.frombuffer(t, np.uint32) for t in group["tokens"]], side, similarity)
        if not len(a):
            return []
        bucket = group["bucket"].iat[0]
        first = common_counts([x[x < bucket] for x in group["buckets"]])[a, b] == 0
        a1, b1 = a[first], b[first]
        n = np.bincount(a1, copies[b1], len(keys)) + np.bincount(b1, copies[a1], len(keys))
        root = np.arange(len(keys))
        while True:  # the smallest index reached over the links
            low = root.copy()
            np.minimum.at(low, a, root[b])
            np.minimum.at(low, b, root[a])
            low = low[low]
            if (low == root).all():
                break
            root = low
        return [(keys[i], keys[i], int(n[i])) for i in np.flatnonzero(n)] + [
            (keys[i], keys[root[i]], 0) for i in np.flatnonzero(root != np.arange(len(keys)))]

    def by_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame()
        for batch in batches:
            rest = pd.concat([rest, batch], ignore_index=True)
            starts = np.flatnonzero(rest["task"].ne(rest["task"].shift()))
            found = [x for i, j in zip(starts, starts[1:]) for x in compare(rest.iloc[i:j])]
            rest = rest.iloc[starts[-1]:]
            yield pd.DataFrame(found, columns=["a", "b", "n"])
        if len(rest):
            yield pd.DataFrame(compare(rest), columns=["a", "b", "n"])

    return members.mapInPandas(by_task, "a long, b long, n long")


def similarity_classes(docs: DataFrame, similarity: float = SIMILARITY, repeats: int = REPEATS,
                       most: int = BUCKET) -> DataFrame:
    """(node, doc_id, class_id, n_links) for every row of ``docs`` (doc_id, text).

    Links connect the documents of a class, whose id is its smallest doc_id.  ``n_links`` counts the
    other documents at least ``similarity`` like this one, copies included.  ``node`` is the hash of
    id and text.
    """
    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame({"node": batch["node"], "doc_id": batch["doc_id"],
                                "key": [set_key(t) for t in tokens],
                                "steps": [chosen_paths(t, similarity, repeats, 1)[:, 0] for t in tokens]})

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["key"]].assign(paths=[
                list(chosen_paths(shingles(t), similarity, long_runs(repeats), first=repeats + 1)) for t in batch["text"]])

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["key", "copies"]].assign(tokens=[shingles(t).tobytes() for t in batch["text"]])

    texts = docs.select(document_node().alias("node"), F.col("doc_id").cast("long"), "text")
    rows = stored(texts.mapInPandas(prepare, "node long, doc_id long, key long, steps array<long>"), "steps")
    sets = stored(rows.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"),
                                          F.min("node").alias("node"), F.any_value("steps").alias("steps")), "sets")
    found, large = first_buckets(sets, most)
    large = stored(large.join(sets, "key").select("node", "key"), "large")
    if not large.isEmpty():
        paths = texts.select("node", "text").join(large, "node").dropDuplicates(["node"]).mapInPandas(
            follow, "key long, paths array<array<long>>")
        found = found.unionByName(buckets(stored(paths, "paths"), most))
    found = stored(found, "buckets")
    own = found.groupBy("key").agg(F.collect_list("bucket").alias("buckets"))
    wanted = own.join(sets, "key").select("node", "key", "copies")
    tokens = stored(texts.select("node", "text").join(wanted, "node")
                    .mapInPandas(tokenize, "key long, copies long, tokens binary"), "tokens")
    members = (comparisons(found, most).join(own, "key").join(tokens, "key")
               .repartition("task").sortWithinPartitions("task"))
    linked = stored(linked_sets(members, similarity), "links")
    roots = components(linked.where("a <> b").select("a", "b")).withColumnRenamed("node", "key")
    partners = linked.where("a = b").groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("partners"))
    joined = (sets.drop("steps").join(roots, "key", "left").join(partners, "key", "left")
              .select("key", "first_id", F.coalesce("root", "key").alias("root"),
                      (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links")))
    classes = joined.groupBy("root").agg(F.min("first_id").alias("class_id"))
    return (rows.select("node", "doc_id", "key").join(joined.join(classes, "root"), "key")
            .select("node", "doc_id", "class_id", "n_links"))


def document_node() -> Column:
    """Identifies a document by id and text, also where one of them is null."""
    return F.xxhash64("doc_id", "text")


def one_per_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The document with the smallest id of every class, with the caller's columns unchanged."""
    first = similarity_classes(docs, similarity).where("doc_id <=> class_id").select(F.col("node").alias("_node")).distinct()
    rows = packed(docs, document_node().alias("_node"))
    return rows.join(first, "_node").dropDuplicates(["_node"]).select("row.*")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document, at a similarity of 0.8 on five-word shingles."""
    return similarity_classes(read_documents(spark, tables_dir)).select("doc_id", "class_id", "n_links")
