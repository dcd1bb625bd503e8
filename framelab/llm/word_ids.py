"""Ids of many texts at once: every distinct word of a batch is encoded once, then looked up by index.

Words are split and numbered by Arrow and ids put together by NumPy, so a word costs no Python call unless
it is new to the batch.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text encoded together.
SLICE_BYTES = 2 << 20


def kept_in_worker(key: tuple, make: Callable[[], object]) -> object:
    """``make()`` once per Python process.

    Functions reach the workers by value, so each task has its own copy of their globals; what is kept lives in
    a module of the process instead.
    """
    kept = sys.modules.setdefault("_framelab_kept", types.ModuleType("_framelab_kept")).__dict__
    if key not in kept:
        kept[key] = make()
    return kept[key]


def gathered(parts: list[bytes], at: np.ndarray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The items of ``parts[i]`` for every i in ``at``, in one array, and where those of each begin (and all end)."""
    items = np.frombuffer(b"".join(parts), dtype)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // np.dtype(dtype).itemsize
    starts = np.cumsum(sizes) - sizes
    taken = sizes[at]
    bounds = np.concatenate([[0], np.cumsum(taken)])
    return items[np.repeat(starts[at] - bounds[:-1], taken) + np.arange(bounds[-1])], bounds


def slices(batch: pa.RecordBatch, text_column: int = 1) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SLICE_BYTES`` of text each; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    edges = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]])
    for a, b in zip(edges[:-1], edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def batch_ids(texts: pa.Array, first: Callable[[str], bytes], later: Callable[[str], bytes],
              whole: Callable[[str], bytes | None], learn: Callable[[list[str]], None] | None = None,
              ) -> tuple[np.ndarray, np.ndarray]:
    """(ids, bounds) of texts split at single spaces; null texts are empty.

    ``first`` encodes the words that begin a text and ``later`` all others, as little-endian 32-bit ids.
    ``whole`` encodes texts that cannot be split like that, and gives None for the rest.  ``learn`` sees all
    distinct words before ``later`` is asked for them.
    """
    strings = texts.to_pylist()
    apart = [b"" if not t else whole(t) for t in strings]
    split = pc.split_pattern(pa.array(["" if a is not None else t for t, a in zip(strings, apart)], pa.string()), " ")
    offsets = np.asarray(split.offsets)
    numbered = split.flatten().dictionary_encode()
    words, at = numbered.dictionary.to_numpy(zero_copy_only=False).tolist(), np.array(numbered.indices)
    if learn:
        learn(words)
    begins = offsets[:-1]
    opening = [a if a is not None else first(words[i]) for a, i in zip(apart, at[begins])]
    # The word that begins a text has its own entry behind those of the distinct words.
    at[begins] = np.arange(len(words), len(words) + len(opening))
    ids, bounds = gathered([*map(later, words), *opening], at, "<u4")
    return ids, bounds[offsets]
