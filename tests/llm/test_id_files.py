import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from framelab.llm import id_files
from framelab.llm.stored import new_folder


def test_hash_is_minimal_and_perfect():
    for n in (0, 1, 2, 5000):
        keys = np.random.default_rng(1).choice(10**12, n, replace=False)
        assert sorted(id_files.hash_slots(keys, id_files.hash_levels(keys))) == list(range(n))


def test_files_hold_every_document_in_order_and_by_key(spark):
    texts = {7 * i - 40: (None if i == 3 else "" if i == 4 else f"text {i} " * (i % 50)) for i in range(400)}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()] + [(9, "again", 0), (9, "again", 0), (None, "no key", 0)],
                                 "doc_id long, text string, shard int")
    path = new_folder(spark, "ids")
    id_files.write_id_files(docs.repartition(5), path, shard_bytes=2000)
    assert spark.read.parquet(path).count() > 10
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], id_files.TOKENIZER))
    ids = {k: plain.encode(t or "", add_special_tokens=False).ids + [2] for k, t in texts.items()}
    rows = sorted(id_files.read_id_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    assert [r.doc_id for r in rows] == [None, *sorted([*texts, 9, 9])]
    for r in rows:
        if r.doc_id in texts and r.doc_id != 9:
            assert (r.n_tokens, r.ids_crc32) == (len(ids[r.doc_id]), zlib.crc32(np.array(ids[r.doc_id], "<u4").tobytes()))
    asked = spark.createDataFrame([(k,) for k in [-41, *list(texts)[::3], 10**9, None]], "doc_id long")
    assert {r.doc_id: r.ids for r in id_files.fetch(spark, path, asked).collect()} == {k: ids[k] for k in list(texts)[::3]}


def test_reading_notices_a_broken_index(spark):
    path, broken = new_folder(spark, "ids"), new_folder(spark, "ids")
    id_files.write_id_files(spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string"), path)
    # The index is damaged on purpose for this test.
    spark.read.parquet(path).withColumn("prints", F.expr("cast(repeat('x', length(prints)) AS binary)")).write.parquet(broken)
    assert id_files.read_id_files(spark, path).count() == 50
    with pytest.raises(Exception, match="lacks key"):
        id_files.read_id_files(spark, broken).collect()


def test_empty_table(spark):
    path = new_folder(spark, "ids")
    id_files.write_id_files(spark.createDataFrame([], "doc_id long, text string"), path)
    assert id_files.read_id_files(spark, path).count() == 0
