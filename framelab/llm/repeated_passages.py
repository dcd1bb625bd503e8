"""Removal of passages that occur more than once in a corpus.

A word is removed when it lies in a run of ``WINDOW`` consecutive words that also starts anywhere
else, in the same document or in another.  The search is exact and narrows down in three steps, so
that most windows never leave their document:

1. Every window names an anchor, the smallest hash among its runs of ``GRAM`` words.  Equal windows
   have equal anchors, and some fifteen windows share one.
2. Only windows whose anchor occurs again are compared, by their own hash.
3. Each text gets the starts of its repeated windows, and the words they cover are cut out.

Equal texts become one before they are shuffled: a text that occurs twice and fills a window goes
altogether.

Null, empty and short texts have no window and stay as they are; repeated rows count as copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelab.llm.hashing import Words, windows
from framelab.llm.texts import read_documents

WINDOW = 35
GRAM = 8


def window_anchors(words: np.ndarray, window: int = WINDOW, gram: int = GRAM) -> np.ndarray:
    """For each window, the smallest hash among its grams, by minima over doubling spans."""
    least, span, need = windows(words, gram), 1, window - gram + 1
    while 2 * span <= need:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    return np.minimum(least[:len(least) - (need - span)], least[need - span:]) if need > span else least


def _word_hashes(text: str | None) -> np.ndarray:
    return Words((text or "").encode("utf-8", "replace")).hashes()


def repeated_windows(texts: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """(text_key, starts) of the distinct texts (text_key, copies, text) that repeat a window.

    ``starts`` are the word positions of windows that occur again in different texts or within one.
    """
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [_word_hashes(t) for t in batch["text"]]
            yield pd.DataFrame({"text_key": batch["text_key"], "anchors": [
                np.unique(window_anchors(w, window, gram)).view(np.int64) if len(w) >= window else None for w in words],
                "within": [_own_repeats(w, window) for w in words]})

    def starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, at, hashes = [], [], []
            for key, text, shared in zip(batch["text_key"], batch["text"], batch["shared"]):
                words = _word_hashes(text)
                found = np.flatnonzero(np.isin(window_anchors(words, window, gram).view(np.int64), shared))
                keys.append(np.full(len(found), key))
                at.append(found)
                hashes.append(windows(words, window)[found].view(np.int64))
            yield pd.DataFrame({"text_key": np.concatenate(keys), "start": np.concatenate(at).astype(np.int32),
                                "window": np.concatenate(hashes)}) if keys else pd.DataFrame(
                                    {"text_key": [], "start": [], "window": []})

    places = (texts.mapInPandas(anchors, "text_key long, anchors array<long>, within boolean")
              .select("text_key", "within", F.explode("anchors").alias("anchor")))
    again = (places.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("within").alias("within"))
             .where("n > 1 OR within").select("anchor"))
    shared = places.join(again, "anchor").groupBy("text_key").agg(F.collect_list("anchor").alias("shared"))
    # All uses of ``texts`` read all its columns, so that Spark shuffles the texts once.
    found = (texts.join(shared, "text_key")
             .mapInPandas(starts, "text_key long, start int, window long"))
    twice = found.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    return found.join(twice, "window").groupBy("text_key").agg(F.collect_list("start").alias("starts"))


def _own_repeats(words: np.ndarray, window: int) -> bool:
    own = windows(words, window)
    return len(np.unique(own)) < len(own)


def cut(text: str | None, copies: int, starts: np.ndarray | None, window: int = WINDOW) -> tuple[str | None, int, int]:
    """The text without the words that repeated windows cover, its words, and how many of them went."""
    if text is None:
        return None, 0, 0
    data = text.encode("utf-8", "replace")
    words = Words(data)
    n = len(words.starts)
    if copies > 1 and n >= window:
        return "", n, n
    if starts is None or not len(starts):
        return text, n, 0
    edges = np.bincount(starts, minlength=n + window) - np.bincount(starts + window, minlength=n + window)[:n + window]
    gone = np.cumsum(edges)[:n] > 0
    turns = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    bounds = np.append(words.starts, len(data))
    kept, at = [], 0
    for first, last in zip(bounds[turns[::2]], bounds[turns[1::2]]):
        kept.append(data[at:first])
        at = last
    return b"".join([*kept, data[at:]]).decode(), n, int(gone.sum())


def without_repeats(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``row`` (the caller's columns but the text), ``kept_text``, ``n_words`` and ``n_removed`` for every document."""
    key = F.xxhash64("text").alias("text_key")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), key)
    texts = docs.select(key, "text").groupBy("text_key").agg(
        F.count(F.lit(1)).alias("copies"), F.first("text").alias("text"))

    @F.pandas_udf("kept_text string, n_words long, n_removed long")
    def cut_out(texts: pd.Series, copies: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut(t, c, s, window) for t, c, s in zip(texts, copies, starts)],
                            columns=["kept_text", "n_words", "n_removed"])

    kept = (texts.join(repeated_windows(texts, window, gram), "text_key", "left")
            .select("text_key", cut_out("text", "copies", "starts").alias("cut")))
    return rows.join(kept, "text_key").select("row", "cut.*")


def deduplicated(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of their text; those left without words go."""
    columns = [F.col("kept_text").alias("text") if c == "text" else
               F.char_length("kept_text").cast("long").alias(c) if c == "n_chars" else F.col(f"row.`{c}`").alias(c)
               for c in docs.columns]
    return without_repeats(docs).where("n_removed < n_words OR n_words = 0").select(*columns)


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 35 repeated words are gone."""
    words = F.btrim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), "[ \\t-\\r]+", " "))
    return without_repeats(read_documents(spark, tables_dir)).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
