"""Fit rule weights to the fraud label with logistic regression."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, zeroifnull

from signupsieve.analysis.rule_quality import sum_where
from signupsieve.models.training import with_vector
from signupsieve.scoring.catalogue import RULES
from signupsieve.scoring.rules import fires
from signupsieve.sources.scratch import materialize

_RULE_NUMBERS = range(1, len(RULES) + 1)


def _fit_coefficients(patterns: DataFrame, penalty: float) -> list[float]:
    """Fit the model and return the intercept followed by one coefficient per rule."""
    counts_by_label = array(col("rows") - col("blocked"), "blocked")
    weighted_df = patterns.select(
        "pattern", posexplode(counts_by_label).alias("label", "weight")
    )
    train_df = with_vector(
        weighted_df.filter(col("weight") > 0), [*map(fires, _RULE_NUMBERS)]
    )
    # Spark ML halves its regularisation parameter.
    model = LogisticRegression(
        weightCol="weight",
        regParam=2 * penalty,
        standardization=False,
        maxIter=500,
        tol=1e-9,
    ).fit(train_df)
    return [model.intercept, *model.coefficients.toArray()]


def fit_rule_weights(patterns: DataFrame, penalty: float) -> DataFrame:
    """Return logistic regression coefficients alongside the manually set rule weights.

    The fit minimises the mean log loss plus ``penalty`` times the sum of the squared rule
    coefficients. It runs on the firing patterns weighted by their counts, which has the same
    optimum as a fit on all rows. Rule number 0 is the intercept. The coefficients are null if only
    one class is present.
    """
    patterns = materialize(patterns, "firing-patterns")
    count_exprs = (
        F.sum("blocked"),
        F.sum("rows"),
        *(sum_where(fires(n)) for n in _RULE_NUMBERS),
    )
    blocked_count, *fired_counts = patterns.select(
        *map(zeroifnull, count_exprs)
    ).first()
    has_both_classes = 0 < blocked_count < fired_counts[0]
    coefficients = (
        _fit_coefficients(patterns, penalty)
        if has_both_classes
        else [None] * len(fired_counts)
    )
    weights = {
        "rule_number": pa.array(range(len(fired_counts)), pa.int32()),
        "hand_weight": pa.array([None, *(rule.weight for rule in RULES)], pa.int32()),
        "fired": pa.array(fired_counts, pa.int64()),
        "coefficient": pa.array(coefficients, pa.float64()),
    }
    return patterns.sparkSession.createDataFrame(pa.table(weights))
