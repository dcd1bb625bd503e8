import random
import zlib
from collections import Counter, defaultdict

from framelab.llm.sharding import shard_documents


def test_shards_are_even_and_keep_copies_together(spark):
    draw = random.Random(2)
    texts = [None, "", "é"] + ["x" * int(draw.lognormvariate(6, 1)) + str(i) for i in range(2500)]
    texts += [t for t in texts[3:150] for _ in range(draw.randint(1, 4))]
    texts += ["a hot text " * 40] * 1500
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(7, texts[7], "x")] * 2,
                                 "doc_id long, text string, node string")
    rows = shard_documents(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(len(texts)), 7, 7])
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(Counter)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id]][r.shard] += 1
    assert set(sizes) == set(range(8))
    assert max(sizes.values()) - min(sizes.values()) <= .01 * sum(sizes.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = [c for t, c in homes.items() if sum(c.values()) > 1 and t != texts[-1]]
    assert sum(len(c) == 1 for c in groups) >= .9 * len(groups)
    assert sum(n for _, n in homes[texts[-1]].most_common(3)) > .8 * 1500


def test_tables_without_links_or_rows(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = shard_documents(spark.createDataFrame([(i, str(i)) for i in range(64)], "doc_id long, text string")).collect()
    assert max(Counter(r.shard for r in rows).values()) <= 9
