"""Unions of DataFrames with different schemas."""

from pyspark.sql import DataFrame


def union_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Aggregating the result by key combines the inputs in one shuffle, whereas joining their separate
    aggregates would need one shuffle per input.
    """
    result = first
    for other in others:
        result = result.unionByName(other, allowMissingColumns=True)
    return result
