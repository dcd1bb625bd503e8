import collections
import hashlib
import random

from pyspark.sql import functions as F

from framelab.llm import repeated_bytes as r


def brute_force(texts, length):
    data = {k: (t or "").encode() for k, t in texts}
    counts = collections.Counter(d[i:i + length] for d in data.values() for i in range(len(d) - length + 1))
    out = {}
    for k, d in data.items():
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[k] = (len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest())
    return out


def corpus():
    draw = random.Random(3)
    text = lambda n: "".join(draw.choice("abcdefgh é\nß") for _ in range(n))
    passages = [text(n) for n in (120, 170, 185, 200, 260, 700)]
    texts = [None, "", "x" * 199, "y" * 200, "z" * 201, "ab" * 150, text(199), text(1500)]
    for _ in range(120):
        parts = [text(draw.randint(0, 250))]
        for p in draw.sample(passages, draw.choice((0, 0, 1, 2))):
            at = draw.randint(0, 20)
            parts += [p[at:], text(draw.randint(0, 120))]
        texts.append("".join(parts))
    near = texts[-1] + text(900)
    texts += [near[:i] + "#" + near[i + 1:] for i in (5, 300, 301, 640)] + texts[-9:] + [passages[-1]]
    return list(enumerate(texts))


def removed(docs, length=r.LENGTH):
    return r.without_repeated_bytes(docs, length).select("row.doc_id", "n_bytes", "n_removed", "n_spans",
                                                         F.sha2("kept", 256))


def test_bytes_removed_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(r, "CHUNK_BYTES", 20_000)
    texts = corpus()
    docs = spark.createDataFrame([(k, t, b"1", 2) for k, t in texts],
                                 "doc_id long, text string, kept binary, text_key int").repartition(6)
    for length in (r.LENGTH, 151):
        assert {x[0]: tuple(x)[1:] for x in removed(docs, length).collect()} == brute_force(texts, length)


def test_repeated_rows_and_an_empty_table(spark):
    long = "some words that are repeated " * 9 + "until the end"
    docs = spark.createDataFrame([(1, long), (1, long), (None, "q"), (2, None)], "doc_id long, text string")
    rows = sorted(map(tuple, removed(docs).drop("sha2(kept, 256)").collect()), key=str)
    assert rows == [(1, len(long), len(long), 1), (1, len(long), len(long), 1), (2, 0, 0, 0), (None, 1, 0, 0)]
    assert removed(docs.limit(0)).count() == 0
