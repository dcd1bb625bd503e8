"""Jobs that train, evaluate and apply dense sigmoid networks on the labelled frames.

Data preparation is shared: cleaned training-ready frames, a seeded exact 70/30
holdout, feature arrays for a named feature set, and z-scores from training rows
only.  A fitted network can be saved with its input statistics and used by later sessions
(see ``saved_network``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelab.operators import frames as fr
from framelab.operators import network as nn
from framelab.operators import saved_network, stats
from framelab.operators.passes import RowBlocks, block_partitions
from framelab.operators.sampling import HOLDOUT_FRACTION, HOLDOUT_SEED, in_training_part
from framelab.session import new_folder, stored
from framelab.sources.tables import Tables

FEATURE_WIDTH = {"pixels": 1200, "pixels_hm": 1202, "pixels_time": 1203, "pixels_daylight": 1201}


@dataclass(frozen=True)
class InputSpec:
    """A model input column: a named feature set, z-scored with training statistics or raw."""
    name: str
    feature_set: str = "pixels_time"
    scaled: bool = True


DEFAULT_INPUTS = (InputSpec("features", "pixels_time", True),)


@dataclass
class NetworkData:
    data: RowBlocks
    widths: dict[str, int]
    stats: dict[str, DataFrame]
    inputs: tuple[InputSpec, ...]


def _frozen_stats(spark: SparkSession, st: DataFrame) -> DataFrame:
    """Statistics rows (one per feature position, so bounded by the width) pinned as a small table."""
    return spark.createDataFrame(st.collect(), st.schema)


def prepare(spark: SparkSession, tables_dir: str, inputs: tuple[InputSpec, ...] = DEFAULT_INPUTS,
            fraction: float = HOLDOUT_FRACTION, seed: int = HOLDOUT_SEED) -> NetworkData:
    """Training/validation rows with one array column per input spec, persisted for many passes."""
    frames = Tables(spark, tables_dir).frames
    # Finding the newest versions moves all pixels between tasks; the steps below read them from the stored result.
    usable = stored(fr.with_time_features(fr.training_frames(frames)).drop("camera_id", "ingested_at", "estado"), "frames")
    train = in_training_part(usable.select("frame_id"), fraction, seed)
    rows = usable.where(F.col("frame_id").isNotNull()).withColumn(
        "role", F.when(train, F.lit(nn.TRAIN)).otherwise(F.lit(nn.VALIDATION)))
    cols, stat_tables = [], {}
    for spec in inputs:
        rows = rows.withColumn(spec.name, fr.feature_array(spec.feature_set))
    for spec in inputs:
        if spec.scaled:
            train = rows.where(F.col("role") == nn.TRAIN).select("frame_id", F.col(spec.name).alias("pixels"))
            st = _frozen_stats(spark, stats.feature_stats(train))
            stat_tables[spec.name] = st
            rows = stats.standardize(rows, st, spec.name, spec.name, width=FEATURE_WIDTH[spec.feature_set])
        cols.append(spec.name)
    n = rows.count()
    parts = block_partitions(n, sum(FEATURE_WIDTH[s.feature_set] for s in inputs), spark.sparkContext.defaultParallelism)
    # Training runs in single precision, so the blocks hold the inputs that way.
    single = [F.col(c).cast("array<float>").alias(c) for c in cols]
    data = RowBlocks(rows.select(F.col("label").cast("double").alias("label"), "role", *single).repartition(parts),
                     ["label", "role", *cols])
    widths = {s.name: FEATURE_WIDTH[s.feature_set] for s in inputs}
    return NetworkData(data, widths, stat_tables, tuple(inputs))


def score_inputs(spark: SparkSession, tables_dir: str, prepared: NetworkData) -> DataFrame:
    """Frames to score with the same input columns, scaled by the training statistics."""
    sf = fr.with_time_features(Tables(spark, tables_dir).score_frames)
    for spec in prepared.inputs:
        sf = sf.withColumn(spec.name, fr.feature_array(spec.feature_set))
        if spec.name in prepared.stats:
            sf = stats.standardize(sf, prepared.stats[spec.name], spec.name, spec.name,
                                   width=FEATURE_WIDTH[spec.feature_set])
    return sf.select("frame_id", *[s.name for s in prepared.inputs])


def train(spark: SparkSession, tables_dir: str, specs: tuple[nn.NetworkSpec, ...], epochs: int,
          inputs: tuple[InputSpec, ...] = DEFAULT_INPUTS) -> tuple[NetworkData, nn.TrainedNetworks]:
    """Train the given networks together; the row blocks are released afterwards."""
    prepared = prepare(spark, tables_dir, inputs)
    try:
        return prepared, nn.train_networks(prepared.data, list(specs), prepared.widths, epochs)
    finally:
        prepared.data.release()


DEFAULT_NETWORK = nn.NetworkSpec(hidden=(100, 100), l2=1e-4, lr=0.1, init_range=0.5, seed=1)
DEFAULT_EPOCHS = 500


def fit_network(spark: SparkSession, tables_dir: str, spec: nn.NetworkSpec = DEFAULT_NETWORK,
                epochs: int = DEFAULT_EPOCHS, model_dir: str | None = None) -> DataFrame:
    """Final weights (layer, i, j, weight) of a network trained on the 70% holdout, as saved for scoring.

    Weights, input statistics and the per-epoch history are written below ``model_dir``, by default a fresh folder.
    """
    prepared, trained = train(spark, tables_dir, (spec,), epochs)
    path = model_dir or new_folder(spark, "network")
    saved_network.save_network(nn.weights_table(spark, trained, 0), prepared.stats[spec.input_col], path)
    nn.history_table(spark, trained).write.parquet(f"{path}/history")
    return spark.read.parquet(f"{path}/weights")


def training_history(spark: SparkSession, tables_dir: str, spec: nn.NetworkSpec = DEFAULT_NETWORK,
                     epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Per-epoch training and validation metrics of the network fit, as a long table."""
    _, trained = train(spark, tables_dir, (spec,), epochs)
    return nn.history_table(spark, trained).select("epoch", "metric", "data", "value")


def _final_metrics(trained: nn.TrainedNetworks, m: int, data: str = "validation") -> dict[str, float]:
    last = max(e for mm, e, _, d, _ in trained.history if mm == m and d == data)
    return {metric: v for mm, e, metric, d, v in trained.history if mm == m and e == last and d == data}


def evaluate_network(spark: SparkSession, tables_dir: str, spec: nn.NetworkSpec = DEFAULT_NETWORK,
                     epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Validation loss (with penalty), accuracy and cross-entropy of the trained network."""
    _, trained = train(spark, tables_dir, (spec,), epochs)
    m = _final_metrics(trained, 0)
    return spark.createDataFrame([(m["loss"], m["acc"], m["binary_crossentropy"])],
                                 "loss double, acc double, binary_crossentropy double")


def network_probabilities(spark: SparkSession, tables_dir: str, spec: nn.NetworkSpec = DEFAULT_NETWORK,
                          epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Probability that the door is not open for every frame to score (null when its input is incomplete)."""
    prepared, trained = train(spark, tables_dir, (spec,), epochs)
    return nn.predict(score_inputs(spark, tables_dir, prepared), trained, 0)


def network_classes(spark: SparkSession, tables_dir: str, spec: nn.NetworkSpec = DEFAULT_NETWORK,
                    epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Predicted class per frame to score: 1 when the probability exceeds one half."""
    probs = network_probabilities(spark, tables_dir, spec, epochs)
    return probs.select("frame_id", "prob", (F.col("prob") > 0.5).cast("int").alias("predicted"))


def run_trial(spark: SparkSession, tables_dir: str, l2: float = 1e-4, units: int = 100, lr: float = 0.1,
              init_range: float = 0.5, epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Validation metrics of one one-hidden-layer network with the given settings."""
    spec = nn.NetworkSpec(hidden=(units,), l2=l2, lr=lr, init_range=init_range, seed=1)
    _, trained = train(spark, tables_dir, (spec,), epochs)
    m = _final_metrics(trained, 0)
    return spark.createDataFrame([(m["binary_crossentropy"], m["loss"], m["acc"])],
                                 "binary_crossentropy double, loss double, acc double")


# The searched settings: L2 weight, hidden units, learning rate and initial weight range.
GRID_L2 = (1e-6, 1e-4, 1e-2)
GRID_UNITS = (25, 50, 100, 500)
GRID_LR = (0.01, 0.1, 0.5)
GRID_INIT = (0.5,)


def param_grid() -> list[tuple[int, float, int, float, float]]:
    """(run, l2, units, lr, init_range) for every combination, the first factor varying fastest."""
    runs = []
    for init in GRID_INIT:
        for lr in GRID_LR:
            for units in GRID_UNITS:
                for l2 in GRID_L2:
                    runs.append((len(runs) + 1, l2, units, lr, init))
    return runs


def grid_specs(input_col: str = "z_time") -> tuple[nn.NetworkSpec, ...]:
    return tuple(nn.NetworkSpec(hidden=(u,), l2=l2, lr=lr, init_range=r, seed=run, input_col=input_col)
                 for run, l2, u, lr, r in param_grid())


def train_specs(spark: SparkSession, tables_dir: str, specs: tuple[nn.NetworkSpec, ...], epochs: int = DEFAULT_EPOCHS):
    """Train the given presets or grid runs together, with only the inputs that they read."""
    used = {spec.input_col for spec in specs}
    return train(spark, tables_dir, specs, epochs, tuple(i for i in SWEEP_INPUTS if i.name in used))


def grid_search(spark: SparkSession, tables_dir: str, epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Every grid setting trained on one split; runs ranked by validation cross-entropy."""
    grid = param_grid()
    _, trained = train_specs(spark, tables_dir, grid_specs(), epochs)
    rows = []
    for m, (run, l2, units, lr, r) in enumerate(grid):
        met = _final_metrics(trained, m)
        rows.append((run, l2, units, lr, r, met.get("binary_crossentropy"), met.get("loss"), met.get("acc")))
    table = spark.createDataFrame(rows, "run int, l2 double, units int, lr double, init_range double, "
                                        "binary_crossentropy double, loss double, acc double")
    order = Window.orderBy(F.col("binary_crossentropy").asc_nulls_last(), "run")
    return table.select(F.row_number().over(order).cast("int").alias("rank"), *table.columns)


def rank_trials(spark: SparkSession, tables_dir: str, epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Grid runs sorted by validation cross-entropy: rank, run and the cross-entropy."""
    return grid_search(spark, tables_dir, epochs).select("rank", "run", "binary_crossentropy").orderBy("rank")


# Hand-picked presets: (number, hidden widths, L2 weight, learning rate, input).
SWEEP_PRESETS = (
    (1, (100, 100), 1e-4, 0.1, "z_time"),
    (2, (100, 100), 1e-4, 0.1, "raw_time"),
    (3, (100, 100), 1e-2, 0.1, "z_time"),
    (4, (100, 100), 1e-4, 0.001, "z_time"),
    (5, (100, 100), 1e-4, 0.5, "z_time"),
    (6, (100, 100), 1e-4, 1.0, "z_time"),
    (7, (500, 500), 1e-4, 0.5, "z_time"),
    (8, (50, 50), 1e-4, 0.5, "z_time"),
    (9, (10, 10), 1e-4, 0.5, "z_time"),
    (10, (50, 50), 1e-2, 0.5, "z_time"),
    (11, (50, 50), 1e-6, 0.5, "z_time"),
    (12, (50,), 1e-4, 0.5, "z_time"),
    (13, (25,), 1e-4, 0.5, "z_time"),
    (14, (100, 100), 1e-4, 0.1, "z_daylight"),
    (15, (250, 250), 1e-4, 0.1, "z_daylight"),
    (16, (100,), 1e-4, 0.1, "z_daylight"),
    (17, (250,), 1e-4, 0.1, "z_daylight"),
    (18, (100, 100), 1e-4, 0.01, "z_daylight"),
    (19, (250, 250), 1e-4, 0.01, "z_daylight"),
    (20, (100,), 1e-4, 0.01, "z_daylight"),
    (21, (250,), 1e-4, 0.01, "z_daylight"),
)
SWEEP_INPUTS = (InputSpec("z_time", "pixels_time", True), InputSpec("raw_time", "pixels_time", False),
                InputSpec("z_daylight", "pixels_daylight", True))


def sweep_specs(presets=SWEEP_PRESETS) -> tuple[nn.NetworkSpec, ...]:
    return tuple(nn.NetworkSpec(hidden=h, l2=l2, lr=lr, init_range=0.5, seed=num, input_col=col)
                 for num, h, l2, lr, col in presets)


def network_sweep(spark: SparkSession, tables_dir: str, epochs: int = DEFAULT_EPOCHS,
                  out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Train all hand-picked presets together; validation metrics and scored-frame counts per preset.

    With ``out_dir`` every preset's probabilities for the frames to score are written
    as an ``id,estado`` CSV folder named after the model.
    """
    prepared, trained = train_specs(spark, tables_dir, sweep_specs(), epochs)
    rows = []
    for m, (num, hidden, l2, lr, col) in enumerate(SWEEP_PRESETS):
        met = _final_metrics(trained, m)
        rows.append((f"net_{num}", "x".join(map(str, hidden)), l2, lr, col, met.get("loss"),
                     met.get("acc"), met.get("binary_crossentropy")))
    table = spark.createDataFrame(rows, "model string, hidden string, l2 double, lr double, input string, "
                                        "loss double, acc double, binary_crossentropy double")
    if out_dir is not None:
        from framelab.sources import sinks
        scoring_rows = score_inputs(spark, tables_dir, prepared)
        for m, (num, *_rest) in enumerate(SWEEP_PRESETS):
            probs = nn.predict(scoring_rows, trained, m).select(
                F.col("frame_id").alias("id"), F.coalesce("prob", F.lit(0.5)).alias("estado"))
            sinks.write_predictions(probs, f"{out_dir}/net_{num}", overwrite=overwrite)
    return table
