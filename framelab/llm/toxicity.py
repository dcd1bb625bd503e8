"""Toxicity scores from non-negative positive-unlabelled learning.

Only confirmed toxic documents are labelled examples; all other text counts as unlabelled, toxic
documents among it included.  With the share p of toxic documents known, the loss on clean text is
the loss on unlabelled text less p times the loss on toxic text.  Where that difference would turn
negative, which is where such a model starts to overfit, the step is taken the other way.

The classifier is linear in the set of a text's words and word beginnings, which catches inflected
forms.  It is trained with NumPy on a bounded sample (``TOXIC_SAMPLE`` toxic and ``PLAIN_SAMPLE``
unlabelled documents) and then scores every whole text on the executors.

A null or empty text, or one without letters, has no features and gets the score of the intercept.
Without any confirmed toxic document every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelab.llm.hashing import Words
from framelab.llm.texts import packed, read_documents

SLOTS = 1 << 20
TOXIC_SAMPLE = 3_000
PLAIN_SAMPLE = 6_000
BEGINNINGS = (4, 6, 8)
REPEATED = (2, 3)
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def features(text: str | None) -> np.ndarray:
    """Sorted slots of a text's words and word beginnings, and again of those found several times."""
    words = Words((text or "").lower().encode("utf-8", "replace").translate(_LETTERS_ONLY))
    found = np.concatenate([words.hashes()] + [words.hashes(n) + np.uint64(n) for n in BEGINNINGS])
    slots, times = np.unique(found % np.uint64(SLOTS), return_counts=True)
    again = [(slots[times >= n] * np.uint64(2654435761) + np.uint64(n)) % np.uint64(SLOTS) for n in REPEATED]
    return np.unique(np.concatenate([slots, *again])).astype(np.int32)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    intercept: float

    def score(self, slots: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[slots].sum() + self.intercept, -30, 30))))


def _documents_with(rows: list[np.ndarray]) -> np.ndarray:
    """In how many of the documents each slot occurs."""
    found = np.zeros(SLOTS)
    for slots in rows:
        found[slots] += 1
    return found


def train(toxic: list[np.ndarray], plain: list[np.ndarray], prior: float, steps: int = 400,
          rate: float = 0.3, decay: float = 1e-5, evidence: float = 5.0) -> ToxicityModel:
    """Fit the linear model by full-batch steps on the non-negative risk with logistic loss."""
    if not toxic or not plain:
        return ToxicityModel(np.zeros(SLOTS, np.float32), -30.0)
    # Evidence of toxicity: in more toxic documents than chance explains, given all other text.
    by_chance = _documents_with(plain) * len(toxic) / len(plain)
    keep = _documents_with(toxic) > by_chance + evidence * np.sqrt(by_chance + 0.5)
    place = np.cumsum(keep) - 1
    rows = [place[r[keep[r]]] for r in toxic + plain]
    slots, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    is_toxic, used = np.arange(len(rows)) < len(toxic), np.flatnonzero(keep)
    weights, intercept = np.zeros(len(used)), 0.0
    speed, speed0 = np.zeros(len(used)), 0.0
    share = np.where(is_toxic, prior / len(toxic), 1 / len(plain))
    for _ in range(steps):
        z = np.bincount(row, weights[slots], len(rows)) + intercept
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z) * share
        clean_risk = as_clean[~is_toxic].sum() - as_clean[is_toxic].sum()
        clean_slope = np.where(is_toxic, -p, p) * share
        slope = clean_slope + np.where(is_toxic, (p - 1) * share, 0) if clean_risk >= 0 else -clean_slope
        speed = 0.9 * speed - rate * (np.bincount(slots, slope[row], len(used)) + decay * weights)
        speed0 = 0.9 * speed0 - rate * slope.sum()
        weights, intercept = weights + speed, intercept + speed0
    full = np.zeros(SLOTS, np.float32)
    full[used] = weights
    return ToxicityModel(full, float(intercept))


def sample_features(docs: DataFrame, toxic_ids: DataFrame, allowed: Column, n_docs: int, n_toxic: int) -> pd.DataFrame:
    """Features of a sample of the toxic documents and of all ``allowed`` ones, picked by hash of doc_id."""
    def part(wanted: int, of: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1 << 30)) < min(1.0, wanted / max(1, of)) * (1 << 30)

    # At most about TOXIC_SAMPLE ids are sent to the executors.
    picked = toxic_ids.where(part(TOXIC_SAMPLE, n_toxic, 1)).select("doc_id", F.lit(True).alias("toxic"))
    rows = (docs.select("doc_id", "text").where(allowed).join(F.broadcast(picked), "doc_id", "left")
            .select(F.col("toxic").isNotNull().alias("toxic"), part(PLAIN_SAMPLE, n_docs, 2).alias("plain"), "text")
            .where("toxic OR plain"))

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "plain": batch["plain"],
                                "slots": [features(t).tobytes() for t in batch["text"]]})

    return rows.mapInPandas(featured, "toxic boolean, plain boolean, slots binary").toPandas()


def learn_toxicity(docs: DataFrame, labels: DataFrame, allowed: Column | None = None) -> ToxicityModel:
    """Train on documents (doc_id, text) and ``labels`` (doc_id, toxic) for which ``allowed`` holds."""
    allowed = F.lit(True) if allowed is None else allowed
    known = labels.where(allowed & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    n_known, n_toxic = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    sample = sample_features(docs, known.where("toxic = 1"), allowed, docs.count(), n_toxic)
    slots = sample["slots"].map(lambda data: np.frombuffer(data, np.int32))
    return train(list(slots[sample["toxic"]]), list(slots[sample["plain"]]), n_toxic / max(1, n_known))


def with_scores(docs: DataFrame, model: ToxicityModel, *keep: Column) -> DataFrame:
    """``keep`` and the toxicity ``score`` of every text."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(features(t)) for t in texts], dtype="float64")

    return docs.select(*keep, score("text").alias("score"))


def keep_civil(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents scored below ``threshold``, with the caller's columns unchanged."""
    rows = packed(docs, F.col("text").alias("text"))
    return with_scores(rows, model, F.col("row")).where(F.col("score") < threshold).select("row.*")


def training_rows(divisor: int = 5) -> Column:
    """All documents but those held out: the ones whose hashed id is divisible by ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor != 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out fifth."""
    docs = read_documents(spark, tables_dir)
    model = learn_toxicity(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"), training_rows())
    return (with_scores(docs, model, F.col("doc_id"), (~training_rows()).alias("held_out"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
