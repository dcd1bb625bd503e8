import collections
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from framelab.llm import hashing
from framelab.llm import repeated_passages as r


def brute_force(texts, window):
    words = {k: (t or "").encode().split() for k, t in texts}
    runs = [(tuple(w[i:i + window]), k, i) for k, w in words.items() for i in range(len(w) - window + 1)]
    counts = collections.Counter(run for run, _, _ in runs)
    gone = collections.defaultdict(set)
    for run, k, i in runs:
        if counts[run] > 1:
            gone[k].update(range(i, i + window))
    return {k: (len(w), len(gone[k]), hashlib.sha256(b" ".join(x for i, x in enumerate(w) if i not in gone[k])).hexdigest())
            for k, w in words.items()}


def corpus():
    draw = random.Random(6)
    word = lambda: draw.choice("abcdefghijklmnop") + draw.choice(["", "é", "x", ".", "1"])
    passages = [[word() for _ in range(n)] for n in (34, 35, 36, 60, 90)]
    texts = [None, "", " \n", "same " * 34, "same " * 35, "same " * 36, "one two"]
    for _ in range(150):
        parts = [word() for _ in range(draw.randint(0, 60))]
        for p in draw.sample(passages, draw.choice((0, 0, 1, 2))):
            parts[draw.randint(0, len(parts)):0] = p[draw.randint(0, 3):]
        texts.append("".join(w + draw.choice([" ", " ", "\n", "\t ", "\x0b"]) for w in parts))
    texts += texts[-20:] + ["one two"]
    return list(enumerate(texts))


def test_words_removed_match_brute_force(spark):
    texts = corpus()
    docs = spark.createDataFrame([(k, t, 5) for k, t in texts], "doc_id long, text string, n_words int").repartition(6)
    words = F.btrim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), "[ \\t-\\r]+", " "))
    rows = r.without_repeats(docs).select("row.doc_id", "n_words", "n_removed", F.sha2(words, 256)).collect()
    assert {x[0]: tuple(x)[1:] for x in rows} == brute_force(texts, r.WINDOW)
    kept = r.deduplicated(docs)
    assert kept.columns == docs.columns and kept.count() < docs.count()
    assert r.without_repeats(docs.limit(0)).count() == 0


def test_anchor_is_the_smallest_gram_of_its_window():
    words = np.random.default_rng(0).integers(0, 2**63, 300, dtype=np.uint64)
    grams = hashing.windows(words, 8)
    assert r.window_anchors(words).tolist() == [grams[i:i + 28].min() for i in range(300 - 34)]
