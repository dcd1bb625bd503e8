"""Hard negatives for training embedding models: rows of another label that score almost like a positive.

For each anchor and positive (a near row of the anchor's label) the best rows of other labels are wanted
whose score lies in a window below the positive's.  The search is a threshold join in the manner of L2AP:

* Rows lie in blocks.  A block's index holds the leading dimensions; of the others it keeps only the norm.
* An anchor adds up partial scores over the leading dimensions.  Partial score plus the product of the
  remaining norms bounds the score, and rows below the threshold are never finished.
* The threshold starts high and is lowered until every window is full or reaches its lower end.

Vectors are integers (``floor(scale * x)``), so scores are exact and ties break by the smaller id.  Every
block of anchors meets every block of rows; each task keeps only the best rows per window.

Rows with a null label, a null vector, or a null or non-finite component take no part.  Repeated rows
count as often as they occur, but a row is never its own positive.  Anchors without a positive, and
positives without a negative in their window, give no row; an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelab.llm.stored import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative's score in hundredths of the positive's: at least, at most.
WINDOW = (50, 95)
#: Rows per block.
ANCHOR_BLOCK = 2048
ROW_BLOCK = 8192
#: Share of the dimensions that the index holds.
INDEXED = 0.5


class BlockIndex:
    """Rows of one block: partial scores from leading dimensions, bounds from the norms of the others."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lead = max(1, int(vectors.shape[1] * INDEXED))
        self.rest = np.linalg.norm(vectors[:, self.lead:], axis=1)

    def best(self, anchor: np.ndarray, partial: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]],
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of the ``k`` best allowed rows within each (low, high) window, best first.

        ``partial`` holds the anchor's scores over the leading dimensions.
        """
        spread = self.rest * np.linalg.norm(anchor[self.lead:]) * (1 + 1e-9) + 1e-6
        most = np.where(allowed, partial + spread, -np.inf)
        floor = min(low for low, _ in windows)
        top = min(max(high for _, high in windows), most.max(initial=-np.inf))
        step = max(1.0, abs(top) / 8)
        threshold = top - step
        while True:
            threshold = max(threshold, floor)
            near = np.flatnonzero(most >= threshold)
            scores = self.vectors[near] @ anchor
            sure = scores >= threshold
            near, scores = near[sure], scores[sure]
            found = [(scores >= low) & (scores <= high) for low, high in windows]
            if threshold <= floor or len(near) == allowed.sum() or all(
                    f.sum() >= k or low >= threshold for f, (low, _) in zip(found, windows)):
                break
            step *= 2
            threshold -= step
        order = np.lexsort((self.ids[near], -scores))
        near, scores = near[order], scores[order]
        picked = [np.flatnonzero(f[order])[:k] for f in found]
        return [(self.ids[near[p]], scores[p]) for p in picked]


def _blocks(rows: DataFrame, count: int, prefix: str, columns: list[str]) -> DataFrame:
    """Rows gathered into ``count`` numbered blocks: one array per column, the vectors as one binary matrix."""
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [batch for batch in batches if len(batch)]
        if not parts:
            return
        part = pd.concat(parts)
        # Scores need vectors of one length; others meet only their like.
        for width, same in part.groupby(part["vector"].map(len)):
            yield pd.DataFrame({f"{prefix}_block": same["block"].iloc[:1].to_numpy(), "width": [width],
                                f"{prefix}_vectors": [np.stack(same["vector"].to_numpy()).tobytes()],
                                **{f"{prefix}_{c}": [same[c].to_numpy()] for c in columns}})

    types = {"id": "array<long>", "label": "array<long>", "scores": "array<array<long>>"}
    return (rows.repartition(count).select("vector", F.spark_partition_id().alias("block"), *columns)
            .mapInPandas(gather, f"{prefix}_block int, width int, {prefix}_vectors binary, "
                                 + ", ".join(f"{prefix}_{c} {types[c]}" for c in columns)))


def _best(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int, windows_of: Callable) -> DataFrame:
    """(anchor_id, window, id, score, rank): the best ``k`` rows per anchor and window, over all blocks.

    ``windows_of`` gives the windows of an anchor from its ``scores``, which is None if there is no such column.
    """
    n_anchors, n_rows = (max(1, -(-t.count() // size)) for t, size in ((anchors, ANCHOR_BLOCK), (rows, ROW_BLOCK)))
    scored = [c for c in ("scores",) if c in anchors.columns]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                wanted, vectors = (np.frombuffer(v).reshape(-1, row.width) for v in (row.a_vectors, row.r_vectors))
                index, labels = BlockIndex(row.r_id, vectors), row.r_label
                partial = wanted[:, :index.lead] @ vectors[:, :index.lead].T
                out = []
                for i, (anchor, label) in enumerate(zip(row.a_id, row.a_label)):
                    allowed = (labels == label) & (index.ids != anchor) if same_label else labels != label
                    windows = windows_of(row.a_scores[i] if scored else None)
                    if allowed.any():
                        for w, (ids, scores) in enumerate(index.best(wanted[i], partial[i], allowed, windows, k)):
                            out += [(anchor, w, r, int(s)) for r, s in zip(ids, scores)]
                yield pd.DataFrame(out, columns=["anchor_id", "window", "id", "score"])

    # Each pair of blocks has its own key, so the work spreads evenly however rows are labelled.
    left = _blocks(rows, n_rows, "r", ["id", "label"]).withColumn("a_block", F.explode(F.sequence(F.lit(0), F.lit(n_anchors - 1))))
    right = (_blocks(anchors, n_anchors, "a", ["id", "label", *scored])
             .withColumn("r_block", F.explode(F.sequence(F.lit(0), F.lit(n_rows - 1)))))
    # Spark's estimate leaves out the copies of each block, so without the hint it may broadcast all of them.
    found = left.join(right.hint("merge"), ["a_block", "r_block", "width"]).mapInPandas(
        search, "anchor_id long, window int, id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, scale: float = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from (vec_id, label, embedding).

    Scores are exact below 2^53.  Vectors of different lengths are never compared.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(embeddings.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & good).select(
        F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"), is_anchor.alias("is_anchor"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")), "vectors")
    anchors = rows.where("is_anchor")
    near = stored(_best(anchors, rows, True, positives, lambda _: [(-np.inf, np.inf)]).select(
        "anchor_id", F.col("rank").alias("nth"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
        "positives")
    scores = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("nth", "positive_score")))["positive_score"].alias("scores"))
    low, high = window

    def below(scores) -> list[tuple[int, int]]:
        return [(-(-int(s) * low // 100), int(s) * high // 100) for s in scores]

    far = _best(anchors.join(scores.hint("merge"), "id"), rows, False, negatives, below)
    return (far.withColumn("nth", F.col("window") + 1).join(near.hint("merge"), ["anchor_id", "nth"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
