"""The corpus pipeline's stages on small tables the test builds; all texts are made up."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from tests.llm.rows import words

DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    """Long different texts, two of them with the same id and two without one."""
    return spark.createDataFrame([(i, " ".join(words(60, i)), "en", "ab"[i % 2]) for i in range(20)]
                                 + [(5, " ".join(words(60, 90)), "en", "a"), (None, " ".join(words(60, 91)), "en", "b"), (None, " ".join(words(60, 92)), "en", None)], DOCS)


def texts(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_toxic_documents_go(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, " ".join(words(30, i, 200) + ["grobnik"] * (i % 4 == 0)), "en", "a") for i in range(400)]
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400) if rng.random() < 0.8], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = pipeline.drop_toxic(spark, spark.createDataFrame(rows, DOCS), str(tmp_path))
    assert kept.columns == ["doc_id", "text", "lang", "source"] and {r.doc_id for r in kept.collect()} == {i for i in range(400) if i % 4}


def test_repeated_lines_go_and_other_documents_stay(spark, docs):
    same = spark.createDataFrame([(100, "a line that is seen before\nown words here", "en", "a"), (101, "a line that is seen before", "en", "a")], DOCS)
    kept = texts(pipeline.drop_repeated_lines(spark, docs.unionByName(same), ""))
    assert kept == texts(docs) + Counter([(100, "a line that is seen before\nown words here")])


def test_one_near_duplicate_stays_of_each_group(spark, docs):
    text = " ".join(words(200, 7))
    copies = spark.createDataFrame([(i, text, "en", "a") for i in (200, 201, 202, 202, None)], DOCS)
    kept = texts(pipeline.drop_near_duplicates(spark, docs.unionByName(copies), ""))
    assert sum(n for (_, t), n in kept.items() if t == text) == 1
    assert {k: n for k, n in kept.items() if k[1] != text} == texts(docs)


def test_mix_keeps_columns_and_repeats_scarce_sources(spark, docs):
    mixed = pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns and set(texts(mixed)) <= set(texts(docs)) and max(texts(mixed).values()) <= 3


def test_every_stage_takes_an_empty_table(spark, docs, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
