"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "id",
        "node",
        "cell",
        "document",
        "checksum",
        "_salt",
        "result",
        "start",
        "copies",
    ),
    *(
        "fingerprint",
        "component_id",
        "score",
        "spans",
        "host",
        "rule",
        "verdict",
        "license",
    ),
    *("piece", "length", "offset", "vector", "kept", "match", "folder", "a.b"),
)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (id, text) pairs, adding columns that collide with operator columns."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", list(rows))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_random_text(seed: int, n_words: int) -> str:
    """Generate random text that is unlikely to contain a repeated bigram."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(50_000)}x" for _ in range(n_words))


def make_overlapping_texts(
    seed: int, n_texts: int, tokens: list[str], separator: str
) -> list[str]:
    """Generate heavily overlapping texts by concatenating random slices of ``tokens``."""
    rng = random.Random(seed)

    def sample_slice() -> list[str]:
        start = rng.randrange(len(tokens))
        return tokens[start : start + rng.randrange(1, len(tokens) // 8)]

    return [
        separator.join(
            token for _ in range(rng.randrange(5)) for token in sample_slice()
        )
        for _ in range(n_texts)
    ]
