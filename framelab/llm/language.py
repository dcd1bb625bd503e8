"""Language identification by nearest centroid.

A text becomes a vector of TF-IDF weighted letter trigrams of unit length.  Each language has several
centroids, found by clustering its training texts, because prose, lists and short notes of one
language differ.  A text gets the language of the centroid with the largest cosine.  It is also marked
as rejected when that cosine lies below almost all that the language's own training texts reached.

Document frequencies come from all training texts.  The centroids are fitted with NumPy on a sample
of about ``SAMPLE`` texts, shared equally between the languages.

Texts without letters, null and empty ones included, are ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelab.llm.texts import read_documents

SLOTS = 4096
SAMPLE = 3_000
CENTROIDS = 4
UNKNOWN = "und"
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigrams(text: str | None) -> np.ndarray:
    """Counts of the hashed byte trigrams of the whole text, in lower case and without other signs."""
    data = b" " + (text or "").lower().encode("utf-8", "replace").translate(_LETTERS_ONLY) + b" "
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    return np.bincount(((b[:-2] * 961 + b[1:-1]) * 31 + b[2:]) * np.uint32(2654435761) >> 20, minlength=SLOTS)


@dataclass
class LanguageModel:
    languages: list[str]        # one per centroid
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray           # cosine below which a centroid's match is rejected

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.idf
        return weighted / np.maximum(np.linalg.norm(weighted, axis=-1, keepdims=True), 1e-9)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cosines = self.vectors(counts) @ self.centroids.T
        return cosines.argmax(1), np.clip(cosines.max(1), 0, 1)


def cluster(vectors: np.ndarray, k: int, turns: int = 10) -> np.ndarray:
    """Unit centroids by k-means on cosines; each start is the vector farthest from those before it."""
    centroids = vectors.mean(0, keepdims=True)
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(1).argmin()]])
    for _ in range(turns):
        own = (vectors @ centroids.T).argmax(1)
        centroids = np.array([vectors[own == c].sum(0) if (own == c).any() else centroids[c] for c in range(len(centroids))])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each trigram slot occurs: one small vector per task, added up by slot."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += trigrams(text) > 0
        yield pd.DataFrame({"slot": np.arange(SLOTS), "n": total})

    found = docs.select("text").mapInPandas(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    return np.bincount(found["slot"], found["n"], SLOTS)


def learn_languages(docs: DataFrame, centroids: int = CENTROIDS) -> LanguageModel | None:
    """Fit on labelled documents (doc_id, text, lang); None if there are none."""
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return None
    frequencies = document_frequencies(docs)
    parts = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE / len(sizes) / n))])
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) < F.element_at(parts, F.col("lang")))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"],
                                "counts": [np.minimum(trigrams(t), 65535).astype(np.uint16).tobytes() for t in batch["text"]]})

    sample = picked.mapInPandas(counted, "lang string, counts binary").toPandas()
    model = LanguageModel([], np.empty((0, SLOTS)), np.log((1 + sum(sizes.values())) / (1 + frequencies)) + 0.1, np.empty(0))
    for lang, rows in sample.groupby("lang"):
        vectors = model.vectors(np.array([np.frombuffer(c, np.uint16) for c in rows["counts"]]))
        own = cluster(vectors, centroids)
        model.languages += [lang] * len(own)
        model.centroids = np.vstack([model.centroids, own])
        model.least = np.append(model.least, [np.quantile((vectors @ own.T).max(1), 0.01)] * len(own))
    return model


def with_language(docs: DataFrame, model: LanguageModel | None, *keep: Column) -> DataFrame:
    """``keep``, ``lang_pred``, ``score`` (the cosine) and ``rejected`` for every text."""
    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for text in texts:
                if model is None or not text or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0, True))
                    continue
                at, cosine = model.nearest(trigrams(text)[None])
                found.append((model.languages[at[0]], float(cosine[0]), bool(cosine[0] < model.least[at[0]])))
            yield pd.DataFrame(found, columns=["lang_pred", "score", "rejected"])

    return docs.select(*keep, predict("text").alias("found")).select(*[f"`{i}`" for i in docs.select(*keep).columns], "found.*")


def held_out(divisor: int = 4, remainder: int = 2) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % divisor == remainder


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained without the held-out quarter."""
    docs = read_documents(spark, tables_dir)
    return with_language(docs, learn_languages(docs.where(~held_out())), F.col("doc_id"), held_out().alias("held_out"))
