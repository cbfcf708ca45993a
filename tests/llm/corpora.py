"""Small test corpora. All texts, insults and addresses in them are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

# Synthetic texts that cover edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 + 3 = 15 !",
    "́",
    "Zoë's  naïve CAFÉ\n\nİstanbul ẞ",
    "😀" * 70 + " \x00 日本語のテキスト",
    "same line\nsame line\n \n \nsame line\r\nother",
    "one two three four five " * 3,
    "a" * 3000,
]


def random_words(seed, length, vocabulary=5000):
    """Return a list of random alphabetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioustnrl")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(length)
    ]


def make_documents(spark, texts):
    """Create a documents DataFrame from strings or word lists, with IDs starting at 0."""
    joined = [" ".join(text) if isinstance(text, list) else text for text in texts]
    table = pa.table(
        {"doc_id": range(len(joined)), "text": pa.array(joined, pa.string())}
    )
    return spark.createDataFrame(table, DOCUMENTS_SCHEMA)


def collect_sorted(df):
    """Collect the rows sorted by the first column, nulls first."""
    return df.orderBy(df.columns[0]).collect()


def read_source_table(data_dir, name):
    """Read a source table into a pandas DataFrame."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pandas()
