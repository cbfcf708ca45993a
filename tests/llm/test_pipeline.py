"""Test that each corpus pipeline stage removes exactly the documents it should reject."""

import shutil

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from signupsieve.llm.pieces import load_piece_model
from signupsieve.llm.tokenizer import decode
from signupsieve.sources.scratch import materialize
from tests.llm.corpora import collect_sorted, make_documents, random_words

CLEAN_TEXTS = [random_words(i, 60) for i in range(200)]
BENCHMARK_ITEM = random_words("benchmark", 20)
# Synthetic bad documents, keyed by the stage that should remove them.
REJECTED_TEXTS_BY_STAGE = {
    "quality_rules": [None, "", random_words("loop", 10) * 5]
    + [[f"{word}$$$" for word in random_words(-i, 60)] for i in range(1, 21)],
    "language_id": [
        "это уже совсем другой язык который здесь прежде никто никогда не слышал"
    ],
    "near_duplicates": [
        CLEAN_TEXTS[0],
        CLEAN_TEXTS[1][:-1] + ["changed"],
        CLEAN_TEXTS[1][2:],
    ],
    "decontamination": [
        random_words("leak", 40) + BENCHMARK_ITEM[:7] + ["changed"] + BENCHMARK_ITEM[8:]
    ],
    "sentencepiece": [],
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = make_documents(
        spark, CLEAN_TEXTS + sum(REJECTED_TEXTS_BY_STAGE.values(), [])
    )
    is_labelled = col("doc_id") < len(
        CLEAN_TEXTS + REJECTED_TEXTS_BY_STAGE["quality_rules"]
    )
    colliding_columns = dict.fromkeys(
        ["score", "kept", "row", "key", "n_words"], lit("mine")
    )
    tables = {
        "documents": docs.withColumns(
            {"lang": when(is_labelled, "xx"), **colliding_columns}
        ),
        "labels": docs.filter(is_labelled).selectExpr(
            "doc_id", "INT(doc_id < 200) AS quality"
        ),
        "benchmark": make_documents(spark, [BENCHMARK_ITEM]).withColumnRenamed(
            "doc_id", "item_id"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, source):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    input_dtypes = docs.dtypes
    next_rejected_id = len(CLEAN_TEXTS)
    num_docs = docs.count()
    docs = docs.union(docs.filter("doc_id = 5")).replace(7, None, "doc_id")
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, source), name)
        next_rejected_id += len(REJECTED_TEXTS_BY_STAGE[name])
        expected_ids = {
            None,
            *range(len(CLEAN_TEXTS)),
            *range(next_rejected_id, num_docs),
        } - {7}
        assert {row.doc_id for row in docs.collect()} == expected_ids, name

    decoded_rows = collect_sorted(
        docs.select("doc_id", "score", decode("piece_ids", load_piece_model()))
    )
    expected_texts = [CLEAN_TEXTS[7], *CLEAN_TEXTS[:7], *CLEAN_TEXTS[8:]]
    assert [row[1:] for row in decoded_rows] == [
        ("mine", " ".join(words)) for words in expected_texts
    ]


def test_empty_corpus_returns_no_rows(spark, source, tmp_path):
    for name in ("labels", "benchmark"):
        shutil.copytree(f"{source}/{name}.parquet", tmp_path / f"{name}.parquet")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "piece_ids")
        .collect()
        == []
    )
