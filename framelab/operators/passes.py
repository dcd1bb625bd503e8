"""One distributed pass: the sum over all rows of a NumPy function of an Arrow batch.

Full-batch training needs, per iteration, sums of gradients and metrics over every
row.  A pass broadcasts the current parameter vector, evaluates the function on each
Arrow batch inside ``mapInArrow`` (one partial sum per partition), and adds the
partial sums either on the driver (few partitions) or chunk-wise on the executors first
(many partitions), so that no single task or the driver receives one full blob per
partition when there are thousands of partitions.  The broadcast is
released after the pass.  Rows never leave the executors; only parameter-sized
vectors move.

Iterative fits read the same rows hundreds of times.  For them the rows are first
encoded into ``RowBlocks``: Arrow IPC blocks of bounded size, persisted once on the
executors.  A pass over blocks is a plain job over the cached blocks whose
per-partition sums are combined with ``treeReduce``, so no query is planned per pass
(on small data planning costs several times the pass itself).  Lost blocks are
recomputed from the DataFrame's lineage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame


def batch_matrix(batch: pa.RecordBatch, col: str, width: int, dtype=np.float64) -> np.ndarray:
    """A list column of an Arrow batch as an (n, width) matrix."""
    values = batch.column(col).flatten().to_numpy(zero_copy_only=False)
    return np.asarray(values, dtype=dtype).reshape(batch.num_rows, width)


def batch_vector(batch: pa.RecordBatch, col: str) -> np.ndarray:
    return np.asarray(batch.column(col).to_numpy(zero_copy_only=False), dtype=np.float64)


DIRECT_COLLECT_PARTITIONS = 64
GROUP_BYTES = 256 << 20


#: Size of a block; tasks hold several copies of one while they work on it.
BLOCK_BYTES = 8 << 20


def _encode_blocks(batches):
    """Arrow batches -> one IPC stream per slice of at most about ``BLOCK_BYTES``."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        step = max(1, BLOCK_BYTES // max(1, batch.nbytes // batch.num_rows))
        for start in range(0, batch.num_rows, step):
            piece = batch.slice(start, step)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, piece.schema) as writer:
                writer.write_batch(piece)
            yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], type=pa.binary())],
                                             names=["block"])


def _add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.add(a, b, dtype=np.float64)


DRIVER_RESULT_BYTES = 256 << 20


def tree_depth(partitions: int, result_bytes: int) -> int:
    """Smallest ``treeReduce`` depth whose last fan-in to the driver stays within both
    ``DIRECT_COLLECT_PARTITIONS`` partial sums and ``DRIVER_RESULT_BYTES`` (well under
    Spark's default ``spark.driver.maxResultSize``)."""
    depth = 1
    while True:
        fan_in = math.ceil(partitions ** (1.0 / depth))
        if fan_in <= 2 or (fan_in <= DIRECT_COLLECT_PARTITIONS and fan_in * result_bytes <= DRIVER_RESULT_BYTES):
            return depth
        depth += 1


PARTITION_BYTES = 256 << 20


def block_partitions(rows: int, width: int, parallelism: int) -> int:
    """Partitions for ``rows`` of ``width`` 8-byte numbers: enough to keep each below ``PARTITION_BYTES``,
    and one per core as long as that leaves 128 rows in each."""
    return max(1, min(parallelism, rows // 128), math.ceil(8 * rows * width / PARTITION_BYTES))


class RowBlocks:
    """Chosen columns of a DataFrame, cached on the executors as Arrow blocks for repeated passes.

    The blocks keep the DataFrame's partitioning; ``release`` drops them.  Building the
    blocks runs the DataFrame's plan once (it is materialized right away).
    """

    def __init__(self, data: DataFrame, columns: Sequence[str]):
        self.columns = list(columns)
        self.session = data.sparkSession
        encoded = data.select(*self.columns).mapInArrow(_encode_blocks, "block binary")
        self.rdd = encoded.rdd.map(lambda row: row[0]).persist(StorageLevel.MEMORY_AND_DISK)
        self.partitions = self.rdd.getNumPartitions()
        self.blocks = self.rdd.count()

    def release(self) -> None:
        self.rdd.unpersist()

    def sum(self, params: np.ndarray, fn: Callable[[np.ndarray, pa.RecordBatch], np.ndarray], out_size: int,
            wire_dtype=np.float64) -> np.ndarray:
        """Sum of ``fn(params, batch)`` over all rows; partial sums travel in ``wire_dtype``."""
        shared = self.rdd.context.broadcast(np.ascontiguousarray(params, dtype=wire_dtype))

        def per_partition(blobs):
            w = shared.value
            acc = np.zeros(out_size, dtype=np.float64)
            for blob in blobs:
                for batch in pa.ipc.open_stream(blob):
                    if batch.num_rows:
                        acc += fn(w, batch)
            yield acc.astype(wire_dtype, copy=False)

        # Few, small partial sums go straight to the driver; otherwise they are first
        # added in a tree of executor tasks.
        depth = tree_depth(self.partitions, out_size * np.dtype(wire_dtype).itemsize)
        try:
            total = self.rdd.mapPartitions(per_partition).treeReduce(_add, depth=depth)
        finally:
            shared.destroy()
        return np.asarray(total, dtype=np.float64)


def sum_over_rows(data: DataFrame | RowBlocks, columns: Sequence[str], params: np.ndarray,
                  fn: Callable[[np.ndarray, pa.RecordBatch], np.ndarray], out_size: int,
                  wire_dtype=np.float64) -> np.ndarray:
    """Return sum over batches of ``fn(params, batch)`` (each a float64 vector of ``out_size``).

    ``data`` may be ``RowBlocks`` holding (at least) ``columns``; the pass then runs over
    the cached blocks.

    Each partition sums its own batches.  With at most ``DIRECT_COLLECT_PARTITIONS``
    partitions the partial sums are collected as Arrow and added on the driver;
    with more, they are cut into chunks that are summed per chunk on the executors
    first (``groupBy(chunk).applyInPandas``), sized so that one chunk group holds about
    ``GROUP_BYTES`` whatever the partition count.  ``wire_dtype`` is the type in which
    parameters are broadcast and partial sums shipped (partition sums are accumulated in
    float64 either way; the driver adds in float64).
    """
    if isinstance(data, RowBlocks):
        missing = set(columns) - set(data.columns)
        if missing:
            raise ValueError(f"row blocks lack columns {sorted(missing)}")
        return data.sum(params, fn, out_size, wire_dtype)
    sc = data.sparkSession.sparkContext
    shared = sc.broadcast(np.ascontiguousarray(params, dtype=wire_dtype))
    itemsize = np.dtype(wire_dtype).itemsize
    n_parts = data.rdd.getNumPartitions()
    direct = n_parts <= DIRECT_COLLECT_PARTITIONS
    chunk = out_size if direct else max(1024, min(out_size, GROUP_BYTES // (itemsize * n_parts)))

    def per_partition(batches):
        w = shared.value
        acc = np.zeros(out_size, dtype=np.float64)
        for batch in batches:
            if batch.num_rows:
                acc += fn(w, batch)
        starts = list(range(0, out_size, chunk))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(range(len(starts))), type=pa.int32()),
             pa.array([acc[i:i + chunk].astype(wire_dtype).tobytes() for i in starts], type=pa.binary())],
            names=["chunk", "sums"])

    def add_chunks(pdf):
        import pandas as pd
        total = np.sum([np.frombuffer(b, dtype=wire_dtype).astype(np.float64) for b in pdf["sums"]], axis=0)
        return pd.DataFrame({"chunk": [int(pdf["chunk"].iloc[0])], "sums": [total.astype(wire_dtype).tobytes()]})

    try:
        partial = data.select(*columns).mapInArrow(per_partition, "chunk int, sums binary")
        if not direct:
            partial = partial.groupBy("chunk").applyInPandas(add_chunks, "chunk int, sums binary")
        table = partial.toArrow()
    finally:
        shared.destroy()
    total = np.zeros(out_size, dtype=np.float64)
    chunks = table.column("chunk").to_pylist()
    blobs = table.column("sums").to_pylist()
    for c, blob in zip(chunks, blobs):
        start = c * chunk
        total[start:start + chunk] += np.frombuffer(blob, dtype=wire_dtype)
    return total


def sigmoid(z: np.ndarray) -> np.ndarray:
    """Numerically stable logistic function."""
    return 0.5 * (1.0 + np.tanh(0.5 * z))
