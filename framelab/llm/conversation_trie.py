"""The trie of conversation openings: which first turns conversations share, and what sharing saves.

A node is a distinct sequence of first turns.  Most conversations differ after a few turns, so most of
their openings belong to them alone.  These never leave their row:

1. A count-min sketch counts the digests of all openings.  It never counts too low, so an estimate of
   one proves that the opening, and every longer one, belongs to a single conversation.
2. Those nodes are written out from the conversation itself.  Only openings that may be shared are
   shuffled and grouped exactly; wrong guesses of the sketch cost a row there, not a wrong result.

Input is one row per conversation: ``conv_id`` (unique) and ``turns``, an array of (role, text); other
columns are ignored.  Null roles and texts count as empty, null turns as none.  A conversation without
turns ends at the root.  An empty table gives no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framelab.llm.stored import stored

#: Counters in each of the sketch's rows; each takes two bits, whatever the number of conversations.
CELLS = 1 << 23
ROWS = 2
_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")


def opening_digests(openings: DataFrame) -> DataFrame:
    """(conv_id, digests, words): for each depth from 0, a digest of that many turns, and its last text's words."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digests, words = [], []
            for turns in batch["turns"]:
                state = hashlib.blake2b(digest_size=16)
                chain, sizes = [state.digest()], [0]
                for turn in turns if turns is not None else ():
                    role, text = ((turn[k] or "").encode("utf-8", "replace") for k in ("role", "text"))
                    state.update(b"%d,%d:" % (len(role), len(text)) + role + text)
                    chain.append(state.digest())
                    sizes.append(len(text.split()))
                digests.append(chain)
                words.append(sizes)
            yield pd.DataFrame({"conv_id": batch["conv_id"], "digests": digests, "words": words})

    return openings.select("conv_id", "turns").mapInPandas(digest, "conv_id long, digests array<binary>, words array<long>")


def _cells(digests: list[bytes], cells: int) -> np.ndarray:
    """The counter of each digest in every row of the sketch."""
    halves = np.frombuffer(b"".join(digests), "<u8").reshape(-1, ROWS)
    return (halves % np.uint64(cells)).astype(np.int64).T


def shared_cells(chains: DataFrame, cells: int = CELLS) -> np.ndarray:
    """For each row of the sketch, a bitmap of the counters that reached two.

    Counters stop at two, so two bitmaps ("one or more", "two or more") hold a sketch and merge by bits.
    """
    def count(rows) -> Iterator[np.ndarray]:
        counts = np.zeros((ROWS, cells), np.uint8)
        for row in rows:
            for own, at in zip(counts, _cells(row.digests, cells)):
                at, times = np.unique(at, return_counts=True)
                own[at] = np.minimum(own[at] + times, 2)
        yield np.packbits([counts > 0, counts > 1], axis=-1)

    def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.stack([a[0] | b[0], a[1] | b[1] | (a[0] & b[0])])

    partial = chains.select("digests").rdd.mapPartitions(count)
    if partial.getNumPartitions() == 0:
        return np.zeros((ROWS, cells // 8), np.uint8)
    return partial.treeReduce(merge, depth=2)[1]


def opening_nodes(openings: DataFrame, cells: int = CELLS) -> DataFrame:
    """One row per node of the trie, named by its smallest member and its depth.

    ``n_convs`` counts its members, ``n_children`` the next turns seen, ``n_leaves`` the childless nodes
    in its subtree.  ``saved_tokens`` are the words of the subtree that need no second encoding.
    ``ends_sha256`` is the digest of the ids, in order, of the conversations that end here.
    """
    chains = stored(opening_digests(openings), "opening-digests")
    bits = chains.sparkSession.sparkContext.broadcast(shared_cells(chains, cells))

    def alone_from(digests: list[bytes]) -> int:
        """The first depth at which the sketch proves the conversation to be alone."""
        at = _cells(digests, cells)
        twice = np.all([(b[a >> 3] >> (7 - (a & 7)).astype(np.uint8)) & 1 for b, a in zip(bits.value, at)], axis=0)
        single = np.flatnonzero(~twice)
        return int(single[0]) if len(single) else len(digests)

    none = hashlib.sha256(b"").hexdigest()

    def tails(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Nodes that follow a conversation's first node of its own; that one still needs its parent's name."""
        for batch in batches:
            rows = []
            for c, digests in zip(batch["conv_id"], batch["digests"]):
                last = len(digests) - 1
                for depth in range(alone_from(digests) + 1, last + 1):
                    ends = hashlib.sha256(str(c).encode()).hexdigest() if depth == last else none
                    rows.append((c, depth, c, 1, int(depth < last), 1, 0, ends))
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in _NODE.split(", ")])

    def maybe_shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row per opening up to a conversation's first own node; ``tail``: longer nodes follow it."""
        for batch in batches:
            rows = []
            for c, digests, words in zip(batch["conv_id"], batch["digests"], batch["words"]):
                last, alone = len(digests) - 1, alone_from(digests)
                for depth in range(min(alone, last) + 1):
                    rows.append((c, depth, digests[depth], digests[depth - 1] if depth else None, words[depth],
                                 depth == last, depth == alone and depth < last, alone < last))
            yield pd.DataFrame(rows, columns=["conv_id", "depth", "node", "parent", "words", "ends", "tail", "tailed"])

    steps = stored(chains.mapInPandas(maybe_shared, "conv_id long, depth long, node binary, parent binary, words long, "
                                                    "ends boolean, tail boolean, tailed boolean"), "openings")
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("first"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"), F.first("words").alias("words"), F.count_if("tail").alias("tails"),
        F.count_if("ends").alias("n_ends"), F.count_if("tailed").alias("tailed"))
    nodes = stored(nodes, "opening-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("inner"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("inner", F.lit(0)) + F.col("tails"))

    # A node's smallest member carries its worth to all nodes above it: first summed along the
    # conversation, then over the conversations of each node.
    worth = nodes.select("node", "first", (F.col("n_children") == 0).cast("long").alias("leaf"),
                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved")).where("leaf > 0 OR saved > 0")
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    carried = (steps.select("conv_id", "depth", "node").join(
        worth.withColumnRenamed("first", "conv_id"), ["node", "conv_id"], "left")
        .select("node", F.sum(F.coalesce("leaf", F.lit(0))).over(below).alias("leaf"),
                F.sum(F.coalesce("saved", F.lit(0))).over(below).alias("saved")).where("leaf > 0 OR saved > 0")
        .groupBy("node").agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("first").alias("parent_conv_id"))
    ends = _digests_of_ends(steps.where("ends").select("node", "conv_id"))
    inner = (nodes.join(parents, "parent", "left").join(carried, "node", "left").join(ends, "node", "left").select(
        F.col("first").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children",
        (F.coalesce("leaves", F.lit(0)) + F.col("tailed")).alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256")))
    return inner.unionByName(chains.mapInPandas(tails, _NODE))


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): ids joined by commas in ascending order.

    Ids are sorted over all tasks and joined to pieces first, so a node where very many conversations
    end costs one task a few long strings, read one at a time.
    """
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch.groupby("node", sort=False)["conv_id"]
            yield pd.DataFrame([(node, ids.iloc[0], ",".join(map(str, ids))) for node, ids in found],
                               columns=["node", "first", "ids"])

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node = state = None
        for batch in batches:
            done = []
            for key, ids in zip(batch["node"], batch["ids"]):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    pieces = (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInPandas(join, "node binary, first long, ids string"))
    return (pieces.repartition("node").sortWithinPartitions("node", "first")
            .mapInPandas(digest, "node binary, ends_sha256 string"))


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns) of a table with one row per turn; turns without a number come first, ties by role and text."""
    turn = F.struct(F.col("turn").isNotNull(), "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))
