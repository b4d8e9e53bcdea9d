"""Builders for small test corpora. All texts, insults and misspellings are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from barmart.runtime import create_local_df

# Column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = [
    "row",
    "id",
    "tag",
    "key",
    "hash",
    "count",
    "data",
    "place",
    "node",
    "_shard",
    "a.b",
]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL ``schema`` string."""
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs and add `COLLIDING_COLUMNS`."""
    return with_colliding_columns(table(spark, rows, "doc_id long, text string"))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each column in `COLLIDING_COLUMNS`, with its own name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, asserting that `COLLIDING_COLUMNS` are preserved."""
    records = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in records for name in COLLIDING_COLUMNS)
    return records


def random_words(
    seed: object, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate ``count`` random words deterministically from ``seed``."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(
    seed: object, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Return the output of `random_words` joined with spaces."""
    return " ".join(random_words(seed, count, alphabet))
