"""Whole-text encoding with a byte-level BPE tokenizer file, with a bounded cache of words.

Byte-level BPE never merges across the boundary between a character that is not white space and
the space after it.  A text can therefore be cut at such spaces, and each piece encoded on its
own; natural text repeats most of its pieces, so most come from the cache.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa

from framelab.llm.word_ids import batch_ids, kept_in_worker

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S) ")


class _Pieces(dict):
    """Little-endian 32-bit ids of " " + piece; starts afresh when ``most`` pieces are kept."""

    def __init__(self, encode, most: int):
        super().__init__()
        self._encode, self._most = encode, most

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self._most:
            self.clear()
        ids = self[piece] = self._encode(" " + piece)
        return ids


class TextEncoder:
    """``encoder(text)`` gives the ids of the whole text as little-endian 32-bit integers."""

    def __init__(self, tokenizer_file: str, cached_pieces: int = 400_000):
        # Spark runs a task per core, so the library's own threads would only compete with each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._pieces = _Pieces(self._encode, cached_pieces)
        self._most = cached_pieces
        # Words hold no spaces, so of the tokens of " " + word only the first begins with one.
        space = self._tokenizer.encode(" ", add_special_tokens=False).tokens
        vocabulary = self._tokenizer.get_vocab()
        self._opens = np.zeros(max(vocabulary.values()) + 1, bool)
        if len(space) == 1:
            self._opens[[i for token, i in vocabulary.items() if token.startswith(space[0])]] = True

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        first, *rest = _CUT.split(text) if _SPACE_AFTER_SPACE.search(text) else text.split(" ")
        return self._encode(first) + b"".join(map(self._pieces.__getitem__, rest))

    def _learn(self, words: list[str]) -> None:
        """Encode the words that are not known yet, many in one call."""
        if len(self._pieces) + len(words) > self._most:
            self._pieces.clear()
        new = [w for w in words if w not in self._pieces and w and not w[-1].isspace()]
        groups = [new[at:at + 500] for at in range(0, len(new), 500)]
        encoded = self._tokenizer.encode_batch_fast([" " + " ".join(g) for g in groups], add_special_tokens=False)
        for group, found in zip(groups, encoded):
            ids = np.array(found.ids, "<u4")
            begins = (4 * np.flatnonzero(self._opens[ids])).tolist()
            if len(begins) == len(group):
                data = ids.tobytes()
                self._pieces.update(zip(group, [data[a:b] for a, b in zip(begins, [*begins[1:], len(data)])]))

    def batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): the ids of all texts in one array, those of text i from bounds[i] to bounds[i + 1]."""
        return batch_ids(texts, self._encode, self._pieces.__getitem__,
                         lambda text: self(text) if _SPACE_AFTER_SPACE.search(text) else None, self._learn)


def tokenizer_path(tokenizer_file: str) -> str:
    """A bare file name is looked up in the folder that TOKENIZER_DIR names on this machine."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)


def encoder_for(tokenizer_file: str) -> TextEncoder:
    """One encoder per Python worker, kept between tasks."""
    path = tokenizer_path(tokenizer_file)
    return kept_in_worker(("encoder", path), lambda: TextEncoder(path))
