"""Exact-size holdout splits, cross-validation folds and sample membership.

Both the split and the folds rank frames by a seeded hash (see ``hash_rank``), so the
result depends only on the seed and the frame ids, never on partitioning or on the
order rows arrive in.  The training size floor(f * n) is computed in binary floating
point, as the original analysis did (n = 90, f = 0.7 gives 62).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelab.functions.labels import model_key, normalize_model_name
from framelab.operators.frames import latest_versions
from framelab.operators.numbering import hash_rank, seeded_hash

HOLDOUT_FRACTION = 0.7
HOLDOUT_SEED = 584852
FOLD_COUNT = 10
FOLD_SEED = 12345


def holdout_split(frames: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = HOLDOUT_SEED,
                  key: str = "frame_id") -> DataFrame:
    """(key, split): exactly floor(fraction * n) rows 'train', the rest 'validation'.

    ``frames`` must hold one row per key; the caller chooses which rows take part.
    """
    ranked = hash_rank(frames.select(key), key, seed)
    n_train = frames.agg(F.floor(F.lit(float(fraction)) * F.count(F.lit(1)).cast("double"))).scalar()
    return ranked.select(key, F.when(F.col("rank") <= n_train, F.lit("train"))
                         .otherwise(F.lit("validation")).alias("split"))


def in_training_part(frames: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = HOLDOUT_SEED,
                     key: str = "frame_id") -> Column:
    """True for the rows that ``holdout_split`` puts into 'train', as an expression over ``frames``.

    Training rows come first in hash order, so the last of them tells all rows apart without a join.
    """
    train = holdout_split(frames, fraction, seed, key).where(F.col("split") == "train")
    place = F.struct(seeded_hash(seed, key).alias("hash"), F.col(key).alias("key"))
    last = train.agg(F.max(place).alias("last")).first()["last"]
    if last is None:
        return F.lit(False)
    kind = frames.schema[key].dataType
    return place <= F.struct(F.lit(last["hash"]).alias("hash"), F.lit(last["key"]).cast(kind).alias("key"))


def assign_folds(frames: DataFrame, k: int = FOLD_COUNT, seed: int = FOLD_SEED,
                 key: str = "frame_id") -> DataFrame:
    """(key, fold): folds 1..k dealt round-robin in seeded hash order, so sizes differ by at most 1."""
    ranked = hash_rank(frames.select(key), key, seed)
    return ranked.select(key, (((F.col("rank") - 1) % k) + 1).cast("int").alias("fold"))


def labelled_frame_ids(frames: DataFrame) -> DataFrame:
    """Current versions of labelled frames (non-null estado), narrow columns only."""
    latest = latest_versions(frames.select("frame_id", "ingested_at", "estado"))
    return latest.where(F.col("estado").isNotNull()).select("frame_id")


def model_rows(model_scores: DataFrame, model: str, splits: tuple[str, ...] | None = None) -> DataFrame:
    """Score rows of one model (name matched after trimming and case folding)."""
    rows = model_scores.where(model_key("model") == F.lit(normalize_model_name(model)))
    if splits is not None:
        rows = rows.where(F.col("split").isin(*splits))
    return rows


def rows_in_sample(cleaned: DataFrame, model_scores: DataFrame, model: str, split: str = "train") -> DataFrame:
    """Cleaned frames that the model scored in ``split`` (repeated score rows do not repeat frames)."""
    ids = model_rows(model_scores, model, (split,)).select("frame_id")
    return cleaned.join(ids, "frame_id", "left_semi")


def rows_not_in_sample(cleaned: DataFrame, model_scores: DataFrame, model: str, split: str = "train") -> DataFrame:
    """All other cleaned frames, including those the model never scored."""
    ids = model_rows(model_scores, model, (split,)).select("frame_id")
    return cleaned.join(ids, "frame_id", "left_anti")


def union_splits(model_scores: DataFrame, model: str) -> DataFrame:
    """A model's training rows followed by its validation rows, repeats kept."""
    rows = model_rows(model_scores, model).select("frame_id", "split", "prob")
    return rows.where(F.col("split") == "train").unionByName(rows.where(F.col("split") == "validation"))
