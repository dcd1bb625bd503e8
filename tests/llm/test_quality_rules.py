import collections
import re

from framelab.llm import quality_rules as q

TEXTS = [None, "", "  \n\t ", "a b c", "x y z x y z", "a a a a a", "one\none\n\n \none \n& two <b>",
         " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i % 7}" for i in range(80)),
         "dé jà vu\x0bdéjà|vu " * 30, "# * " + " ".join(f"k{i}" for i in range(70)),
         " ".join(f"n{i % 5000}" for i in range(5100))]


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measurements_match_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, words string")
    got = {r.doc_id: tuple(r)[1:6] for r in q.rule_ledger(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(TEXTS)}


def test_policies_ablations_and_kept_rows(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, failures string")
    kept = q.keep_passing(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {7, 10, 11}
    found = {r.rule: (r.n_failed, r.n_only) for r in q.ablations(q.rule_ledger(docs), "v1").collect()}
    assert found["few_words"][0] == 7 and found["repeated_phrases"][1] >= 1
    assert q.keep_passing(docs.limit(0)).count() == 0
