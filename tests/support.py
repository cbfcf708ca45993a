"""Test helpers for comparing results and inspecting query plans."""

import itertools
import math
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from signupsieve import Store
from signupsieve.definitions import build_sql
from signupsieve.operators.hot_keys import HOT_ROWS_SETTING

# Plan small inputs like large ones: disable automatic broadcasts and lower the hot key threshold.
CLUSTER_LIKE_CONF = {
    HOT_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NO_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}


def run_sql(data_dir, sql):
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir, query_name):
    """Run the named reference SQL query in DuckDB."""
    return run_sql(data_dir, build_sql(query_name))


def _normalize_type(arrow_type):
    if pa.types.is_list(arrow_type):
        return f"list of {_normalize_type(arrow_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _sorted_rows(table):
    def sort_key(row):
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert two DataFrames or Arrow tables have the same schema and rows, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(f.name, _normalize_type(f.type)) for f in t.schema]
        for t in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} differ from {expected_schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, row, expected_row)
        ), f"row {row} differs from {expected_row}"


def assert_matches_reference(actual, data_dir, query_name):
    """Assert that ``actual`` matches the result of the named reference SQL query."""
    assert_same_rows(actual, run_reference_query(data_dir, query_name))


def make_df(spark, **columns):
    """Create a DataFrame with one column per keyword argument."""
    return spark.createDataFrame(pa.table(columns))


def evaluate_column_function(spark, column_fn, values):
    """Apply a single-column function to ``values`` and return the results in input order."""
    df = make_df(spark, x=values).select(column_fn(col("x")))
    return df.toArrow().column(0).to_pylist()


def get_physical_plan(df, capsys):
    """Return the formatted physical plan printed by ``explain``."""
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def get_shuffle_row_counts(df):
    """Return the row count written by each shuffle. Collect ``df`` under ``NO_AQE_CONF`` first."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    shuffles = (node for node in nodes if node.nodeName() == "Exchange")
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles]


def largest_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = (
        df.selectExpr("spark_partition_id() AS part").groupBy("part").count().collect()
    )
    return max(size for _, size in sizes) / sum(size for _, size in sizes)


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_at_commit(number, after=False):
    """Inject a failure just before or after the n-th ``Store.commit`` and assert it is raised."""
    original_commit = Store.commit
    call_counter = itertools.count(1)

    def failing_commit(store, *args, **kwargs):
        should_fail = next(call_counter) == number
        if after or not should_fail:
            original_commit(store, *args, **kwargs)
        if should_fail:
            raise InterruptedError("stopped for the test")

    with patch.object(Store, "commit", failing_commit):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
