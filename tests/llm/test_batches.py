"""Test that text reaches Python workers in batches of a few MB, regardless of partition size."""

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from signupsieve.llm import texts
from signupsieve.llm.pieces import load_piece_model
from signupsieve.llm.tokenizer import encode
from tests.llm.corpora import make_documents, random_words

ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
PARQUET_BATCH_ROWS_SETTING = "spark.sql.parquet.columnarReaderBatchSize"
COPIES = 1500


@pytest.fixture
def session(spark):
    """A new session, isolated from config changes made by earlier tests."""
    return spark.newSession()


@pytest.fixture
def batches(session, monkeypatch):
    """Accumulators that count all batches sent to workers and those exceeding ``SLICE_BYTES``."""
    received, oversized = (session.sparkContext.accumulator(0) for _ in range(2))
    row_slices = texts._row_slices
    max_bytes = texts.SLICE_BYTES

    def row_slices_spy(sizes):
        received.add(1)
        oversized.add(int(pc.sum(sizes).as_py() > max_bytes))
        return row_slices(sizes)

    monkeypatch.setattr(texts, "_row_slices", row_slices_spy)
    return received, oversized


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", COPIES),
        ("language_id", COPIES),
        ("near_duplicates", 1),
        ("sentencepiece", COPIES),
    ],
)
def test_large_partition_is_split_into_small_batches(
    session, small_data, batches, name, kept
):
    columns = {"text": lit(" ".join(random_words(0, 800))), "lang": lit("xx")}
    docs = (
        session.range(-COPIES, 0, numPartitions=1).toDF("doc_id").withColumns(columns)
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(session, docs, small_data).toArrow().num_rows == kept
    received, oversized = batches
    assert received.value > 0 and oversized.value == 0


def test_text_exceeding_batch_size_is_fully_encoded(session):
    words, repeats = random_words(0, 800), 600
    encoded = encode(
        make_documents(session, [words, words * repeats]), load_piece_model()
    )
    short_row, long_row = encoded.drop("text").orderBy("doc_id").collect()
    assert long_row.decodes_back and long_row.piece_ids == short_row.piece_ids * repeats


def test_preserves_explicitly_configured_batch_size(session):
    session.conf.set(ARROW_BATCH_BYTES_SETTING, "123456b")
    encode(make_documents(session, [random_words(0, 10)]), load_piece_model())
    assert [
        session.conf.get(key)
        for key in (ARROW_BATCH_BYTES_SETTING, PARQUET_BATCH_ROWS_SETTING)
    ] == ["123456b", "512"]
