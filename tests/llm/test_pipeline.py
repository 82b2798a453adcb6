"""The corpus pipeline from end to end."""

import random
from functools import reduce
from operator import or_

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, sentence


def test_pipeline_keeps_clean_documents_and_their_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    result = corpus_pipeline.run(spark, odd)
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert result.select("text").distinct().join(docs, "text", "left_semi").count() == result.select("text").distinct().count()
    assert result.select("source").distinct().count() == docs.select("source").distinct().count()


def test_quality_stage_keeps_good_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = corpus_pipeline.keep_good_texts(spark, docs, sf001)
    good = spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1").join(docs, "doc_id").where("n_chars > 300")
    lost = good.join(kept, "doc_id", "left_anti").count()
    assert good.count() > 100 and lost <= 0.02 * good.count()


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    rng = random.Random(1)
    one, two, three = (sentence(rng, 40) for _ in range(3))
    rows = [(i, text, "s", "xx", None) for i, text in [(0, one), (0, two), (1, one), (2, two), (2, three), (3, two), (0, one)]]
    kept = corpus_pipeline.keep_one_of_each(spark, documents(spark, rows), "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(0, one), (0, two), (2, three)])


def test_texts_without_id_are_compared_like_all_others(spark):
    rng = random.Random(2)
    one, two, three = (sentence(rng, 40) for _ in range(3))
    rows = [(i, text, "s", "xx", None) for i, text in
            [(None, one), (5, one), (None, two), (None, two), (None, two + " end"), (None, three), (6, three + " end")]]
    kept = corpus_pipeline.keep_one_of_each(spark, documents(spark, rows), "").collect()
    assert {(r.doc_id, r.text) for r in kept if r.doc_id} == {(5, one), (6, three + " end")}
    assert len(kept) == 3 and [r.text.removesuffix(" end") for r in kept if r.doc_id is None] == [two]


def test_stages_return_the_columns_of_the_caller_unchanged(spark, sf0001):
    given = spark.read.parquet(f"{sf0001}/documents.parquet")
    names = ["n_words", "kept", "_key", "_copy", "_order", "_bundle", "row", "key", "times", "block", "removal_spans", "a.b"]
    # Each added column tells from its value which row and column it is.
    docs = given.select("*", *[F.concat_ws("/", F.lit(name), "doc_id").alias(name) for name in names])
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sf0001)
        assert [c for c in result.columns if c not in ("shard", "slot")] == docs.columns, name
        wrong = [F.col(f"`{n}`") != F.concat_ws("/", F.lit(n), "doc_id") for n in names]
        assert result.count() > 0 and result.where(reduce(or_, wrong)).count() == 0, name


def test_short_benchmark_items_delete_no_documents(spark, workdir):
    spark.createDataFrame([("1", "yes"), ("2", "a passage of exactly seven words here")], "item_id string, text string").write.parquet(
        f"{workdir}/benchmark.parquet")
    docs = documents(spark, [(1, "yes it was a fine day", "s", "xx", None), (2, "so a passage of exactly seven words here it is", "s", "xx", None)])
    assert [r.doc_id for r in corpus_pipeline.drop_benchmark_texts(spark, docs, workdir).collect()] == [1]
