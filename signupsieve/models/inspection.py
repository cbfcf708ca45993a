"""Global feature importances and per-sign-up feature contributions for a random forest."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_distinct,
    desc,
    lit,
    posexplode,
    row_number,
    sort_array,
    xxhash64,
    zeroifnull,
)

from signupsieve.models.forest import Forest, tree_arrays
from signupsieve.models.training import Constant, feature_array


def compute_feature_importances(
    df: DataFrame, features: Sequence[str], forest: Forest | Constant
) -> DataFrame:
    """Return each feature's normalised impurity-based importance and distinct value count."""
    importances = np.zeros(len(features))
    if isinstance(forest, Forest):
        importances = forest.model.featureImportances.toArray()
    importance_table = pa.table(
        {
            "place": range(len(features)),
            "feature": list(features),
            "importance": importances,
        }
    )
    values = df.select(posexplode(feature_array(features)).alias("place", "value"))
    distinct_counts = values.groupBy("place").agg(
        count_distinct("value").alias("values")
    )
    by_importance = Window.orderBy(desc("importance"), "place")
    return (
        df.sparkSession.createDataFrame(importance_table)
        .join(distinct_counts, "place", "left")
        .select(
            "feature",
            (col("place") + 1).cast("int").alias("feature_position"),
            zeroifnull("values").alias("distinct_values"),
            "importance",
            row_number().over(by_importance).alias("importance_rank"),
        )
    )


def _with_contributions(df: DataFrame, forest: Forest) -> DataFrame:
    """Add ``baseline`` and a ``contributions`` array to a DataFrame with an ``inputs`` array."""
    spark = df.sparkSession
    trees = tree_arrays(spark, forest)
    broadcast_trees = spark.sparkContext.broadcast(trees)

    def compute_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = batch["inputs"].flatten().to_numpy().reshape(batch.num_rows, -1)
            contributions = np.zeros_like(inputs)
            for tree in broadcast_trees.value:
                row = np.arange(len(inputs))
                node = np.zeros(len(inputs), int)
                while (is_internal := tree["leftChild"][node] >= 0).any():
                    row, node = row[is_internal], node[is_internal]
                    feature = tree["feature"][node]
                    goes_left = inputs[row, feature] <= tree["threshold"][node]
                    child = np.where(
                        goes_left, tree["leftChild"][node], tree["rightChild"][node]
                    )
                    contributions[row, feature] += (
                        tree["fraud_share"][child] - tree["fraud_share"][node]
                    )
                    node = child
            yield batch.append_column(
                "contributions",
                pa.array(list(contributions / len(broadcast_trees.value))),
            )

    baseline = float(np.mean([tree["fraud_share"][0] for tree in trees]))
    explanations = df.mapInArrow(
        compute_contributions, f"{df.schema.toDDL()}, contributions ARRAY<DOUBLE>"
    )
    return explanations.withColumn("baseline", lit(baseline))


def explain_predictions(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    features: Sequence[str],
    forest: Forest | Constant,
) -> DataFrame:
    """Return each feature's contribution to the fraud probability of each distinct row.

    Along a row's decision path, the change in fraud rate at each split is attributed to the split
    feature. A row's contributions plus the ``baseline``, the mean fraud rate at the root nodes,
    therefore sum exactly to the forest's probability. ``variant`` distinguishes rows with identical
    passthrough columns, and ``contribution_rank`` is 1 for the largest contribution towards fraud.
    """
    distinct_df = df.select(
        *passthrough_cols, feature_array(features).alias("inputs")
    ).distinct()
    if isinstance(forest, Forest):
        explanations = _with_contributions(distinct_df, forest)
    else:
        zeros = lit([0.0] * len(features))
        baseline = lit(float(forest.label))
        explanations = distinct_df.withColumns(
            {"contributions": zeros, "baseline": baseline}
        )

    entries = arrays_zip(
        col("contributions").alias("contribution"),
        lit(list(features)).alias("feature"),
        col("inputs").alias("feature_value"),
    )
    ranked = posexplode(sort_array(entries, asc=False)).alias("place", "entry")
    return (
        explanations.select(
            *passthrough_cols, xxhash64("inputs").alias("variant"), "baseline", ranked
        )
        .select("*", "entry.feature", "entry.feature_value", "entry.contribution")
        .withColumn("contribution_rank", col("place") + 1)
        .drop("place", "entry")
    )
