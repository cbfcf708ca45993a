"""Main text extraction from web pages, using a decision tree to classify flattened text blocks.

The features are the word count and link density of a block and its two neighbours (Kohlschütter,
Fankhauser and Nejdl, "Boilerplate detection using shallow text features", 2010), plus the block's
structural context in the markup. The tree is trained with Spark ML on a small labelled dataset and
applied as a column expression to each page's array of blocks, so extraction requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    get,
    inline,
    length,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from signupsieve.functions.names import make_unique_column_name
from signupsieve.llm.html_blocks import BLOCK_FEATURES, extract_text_blocks
from signupsieve.llm.texts import apply_batched_udf
from signupsieve.sources.scratch import materialize

BLOCK_SEPARATOR = "\n\n"
MAX_LABELLED_BLOCKS = 16_000
NEIGHBOUR_FEATURES = ("words", "link_density")

# Spark ML computes split candidates without sampling while the row count is below maxBins squared.
_MAX_BINS = 128
# Avoid overfitting: splits that isolate a few outlier blocks do not generalize to other pages.
_PRUNING_PARAMS = {"minInstancesPerNode": 25, "minInfoGain": 0.01}


class Split(NamedTuple):
    """Internal decision tree node. Leaves are bools indicating whether the block is main text."""

    feature: str
    threshold: float
    up_to: Split | bool
    above: Split | bool


def _extract_blocks() -> Column:
    block_type = pa.struct(
        {"text": pa.string()} | dict.fromkeys(BLOCK_FEATURES, pa.float64())
    )

    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_blocks(page or "") for page in pages.to_pylist()],
            pa.list_(block_type),
        )

    fields = ", ".join(f"{name}: DOUBLE" for name in BLOCK_FEATURES)
    return apply_batched_udf(
        parse_pages, f"ARRAY<STRUCT<text: STRING, {fields}>>", "html"
    )


def _build_block_features(
    blocks: Column, block: Column, index: Column
) -> dict[str, Column]:
    """Build the feature columns for a block. Features of a missing neighbour default to 0."""
    return {name: block[name] for name in BLOCK_FEATURES} | {
        f"{side}_{name}": coalesce(get(blocks, index + offset)[name], lit(0.0))
        for side, offset in (("previous", -1), ("next", 1))
        for name in NEIGHBOUR_FEATURES
    }


def _parse_tree(lines: Iterator[str], feature_names: list[str]) -> Split | bool:
    """Parse the next subtree from Spark ML's ``toDebugString`` lines, with Else lines removed."""
    line = next(lines)
    split = re.search(r"If \(feature (\d+) <= (\S+)\)", line)
    if not split:
        return line.endswith("1.0")
    left = _parse_tree(lines, feature_names)
    right = _parse_tree(lines, feature_names)
    return Split(feature_names[int(split[1])], float(split[2]), left, right)


def fit_block_tree(
    labelled_pages: DataFrame,
    *,
    max_depth: int = 10,
    max_blocks: int = MAX_LABELLED_BLOCKS,
) -> Split | bool:
    """Train the block classifier on pages with ``html`` and ground-truth main ``text``.

    At most ``max_blocks`` blocks are sampled by hash. Pages with null text are ignored; if no
    training blocks remain, the returned tree classifies every block as main text.
    """
    blocks = col("blocks")
    block = col("block")
    index = col("number")
    pages = labelled_pages.dropna(subset="text").select(
        xxhash64("html").alias("page"),
        F.split("text", BLOCK_SEPARATOR).alias("wanted"),
        _extract_blocks().alias("blocks"),
    )

    def build_example(block: Column, index: Column) -> Column:
        return struct(
            xxhash64("page", index).alias("draw"),
            array_contains("wanted", block.text).cast("double").alias("label"),
            array(*_build_block_features(blocks, block, index).values()).alias(
                "features"
            ),
        )

    sampled = (
        pages.select(inline(transform(blocks, build_example)))
        .orderBy("draw")
        .limit(max_blocks)
    )
    examples = materialize(sampled, "labelled-blocks")
    if examples.isEmpty():
        return True
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=_MAX_BINS, seed=0, **_PRUNING_PARAMS
    )
    model = classifier.fit(examples.withColumn("features", array_to_vector("features")))
    lines = (
        line for line in model.toDebugString.splitlines()[1:] if "Else" not in line
    )
    return _parse_tree(lines, list(_build_block_features(blocks, block, index)))


def _predict_main_text(tree: Split | bool, features: Mapping[str, Column]) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    left = _predict_main_text(tree.up_to, features)
    right = _predict_main_text(tree.above, features)
    return when(features[tree.feature] <= tree.threshold, left).otherwise(right)


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Add ``text``, the main text blocks joined by blank lines, and its length as ``n_chars``.

    Pages with null ``html`` or no main text get an empty string.
    """
    temp_column = make_unique_column_name(pages, "blocks")
    blocks = col(temp_column)
    main_blocks = F.filter(
        blocks,
        lambda block, index: _predict_main_text(
            tree, _build_block_features(blocks, block, index)
        ),
    )
    return (
        pages.withColumn(temp_column, _extract_blocks())
        .withColumn("text", array_join(main_blocks["text"], BLOCK_SEPARATOR))
        .withColumn("n_chars", length("text").cast("long"))
        .drop(temp_column)
    )
