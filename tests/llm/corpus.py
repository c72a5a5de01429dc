"""Helpers for building small synthetic corpora and inspecting query plans."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import create_small_df

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = "original keys bits lines kept spans rest cell chance words best size a.b x`y".split()


def table(spark, rows, schema: str, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from the rows, adding each of ``CONFLICTING_COLUMNS`` set to its own name."""
    df = create_small_df(spark, rows, schema).repartition(num_partitions)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_documents(spark, rows) -> DataFrame:
    return table(spark, rows, "doc_id BIGINT, text STRING")


def preserves_extra_columns(rows: list[dict]) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate words with a Zipf-like distribution: a few are frequent and most are rare."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of the words with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = [
            f"e{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return words


def tokenize_alphanumeric(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))
