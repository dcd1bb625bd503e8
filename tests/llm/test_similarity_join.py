import random
from itertools import combinations

from framelab.llm import similarity_join as j
from framelab.llm.components import components


def corpus():
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randint(2, 6)))
    line = [word() for _ in range(12)]
    texts = [None, "", " ", "one two", "one  two", "a b c d e", "a b c d f"]
    for _ in range(60):
        base = [word() for _ in range(draw.randint(30, 150))]
        texts.append(" ".join(base + line))
        for _ in range(draw.choice((0, 1, 3))):
            edited = list(base)
            for _ in range(draw.randint(0, 4)):
                edited[draw.randrange(len(edited))] = word()
            texts.append(" ".join(edited + line))
    hot = [word() for _ in range(120)]
    for _ in range(120):
        edited = list(hot)
        edited[draw.randrange(len(edited))] = word()
        texts.append(" ".join(edited))
    return texts + texts[10:30] + [texts[-1]] * 30


def brute_force(texts):
    sets = []
    for t in texts:
        w = (t or "").encode().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)})
    n, root = [0] * len(texts), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both >= .8 * (len(sets[a]) + len(sets[b]) - both) - 1e-9:
            n[a], n[b] = n[a] + 1, n[b] + 1
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return n, root


def test_classes_and_links_match_brute_force(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, key int").repartition(4)
    n, root = brute_force(texts)
    for most in (500, 40):
        rows = {r.doc_id: r for r in j.similarity_classes(docs, most=most).collect()}
        assert len(rows) == len(texts)
        assert [rows[i].class_id for i in range(len(texts))] == root
        found = sum(r.n_links for r in rows.values())
        assert all(rows[i].n_links <= n[i] for i in rows) and found >= .99 * sum(n)
    kept = j.one_per_class(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(root))
    assert j.similarity_classes(docs.limit(0)).count() == 0


def test_large_group_of_near_copies_stays_linked(spark):
    """For this text, the paths of 10 runs all end before the last step."""
    draw = random.Random(561)
    words = [str(draw.randrange(10**6)) for _ in range(120)]
    assert (j.chosen_paths(j.shingles(" ".join(words)), repeats=10)[:, -1] == -1).all()
    n = j.BUCKET + 100
    texts = [" ".join([*words[:i % 120], f"edit{i}", *words[i % 120 + 1:]]) for i in range(n)]
    rows = j.similarity_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == n and {r.class_id for r in rows} == {0}
    assert sum(r.n_links for r in rows) >= .99 * n * (n - 1)


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(9)] + [(50, 30), (30, 50)]
    rows = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert rows == {**{i: 0 for i in range(21)}, **{100 + i: 100 for i in range(9)}, 30: 30, 50: 30}
