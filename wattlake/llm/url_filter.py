"""URL filtering with allow and block rules on host suffixes and path prefixes.

Each URL is expanded into every lookup expression a rule could match: a host suffix followed by a
directory prefix of its path. Expressions and rules are joined on the first four bytes of their
SHA-256 digests, and candidate matches are verified against the full digest. The work per URL is
therefore independent of the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.corpus import build_row_key
from wattlake.llm.literals import create_literal_table
from wattlake.operators.joins import join_dimension

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a table from a short ``(verdict, host, path)`` list. Read long lists from files."""
    return create_literal_table(spark, rules, ("verdict", "host", "path"))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each input row.

    The host follows the first ``://`` and has A-Z lower-cased; the path follows it up to ``?`` or
    ``#``. ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's. The longest rule takes precedence; ties go to
    block rules, then to the longer host. If none matches, ``rule`` is null and ``default`` applies.

    A null URL, or one without ``://``, has an empty host and path. Rules with no host or a verdict
    other than allow or block are ignored, and a null rule path is treated as empty. Each row is
    classified by its own URL regardless of id, and duplicate rules have no effect. Other columns
    are ignored. Empty input returns no rows.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be between 1 and 7")
    url = F.coalesce(url_col, F.lit(""))
    parsed = pages.select(
        build_row_key(id_col, url_col).alias("row"),
        _ascii_lower(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
    )
    hashed_rules = _hash_rules(rules).withColumn(
        "prefix", _hash_prefix("rule_digest", prefix_bytes)
    )
    # Cap the fan-out of long URLs: an expression with a deeper host or path than any rule can't match.
    max_labels, max_depth = hashed_rules.agg(F.max("labels"), F.max("folders")).first()
    expressions = _explode_lookup_expressions(parsed, max_labels or 1, max_depth or 0)
    expressions = expressions.withColumn("prefix", _hash_prefix("digest", prefix_bytes))
    # Use startswith: Spark would add a digest equality to the join key, defeating the short prefix.
    is_match = "startswith(digest, rule_digest) AND startswith(path, rule_path)"
    best_matches = (
        join_dimension(expressions, hashed_rules, "prefix", "inner", spread_by="row")
        .filter(is_match)
        .groupBy("row")
        .agg(F.max("precedence").alias("winner"))
    )
    return parsed.join(best_matches, "row", "left").select(
        F.col("row.id").alias("page_id"),
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _ascii_lower(host: Column | str) -> Column:
    return F.translate(host, _UPPER, _UPPER.lower())


def _digest(host: Column | str, directory: Column | str) -> Column:
    return F.unhex(F.sha2(F.concat(host, directory), 256))


def _hash_prefix(digest: str, num_bytes: int) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, num_bytes)), 16, 10).cast("long")


def _count_matches(text: str, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Key each valid rule by the digest of its host and the directory part of its path."""
    valid_rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        "verdict",
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    rule = F.concat("host", "path")
    return valid_rules.select(
        _digest("host", F.regexp_extract("path", "(?s)^.*/", 0)).alias("rule_digest"),
        F.col("path").alias("rule_path"),
        (_count_matches("host", r"\.") + 1).alias("labels"),
        _count_matches("path", "/").alias("folders"),
        F.struct(
            F.length(rule).alias("length"),
            (F.col("verdict") == BLOCK).alias("blocks"),
            F.length("host").alias("host_length"),
            rule.alias("rule"),
            "verdict",
        ).alias("precedence"),
    )


def _explode_lookup_expressions(
    parsed: DataFrame, max_labels: int, max_depth: int
) -> DataFrame:
    suffixes = F.transform(
        F.sequence(
            F.lit(1), F.least(_count_matches("host", r"\.") + 1, F.lit(max_labels))
        ),
        lambda count: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -count
        ),
    )

    def get_path_prefix(depth: Column) -> Column:
        prefix = F.call_function("substring_index", F.col("path"), F.lit("/"), depth)
        return F.when(depth == 0, "").otherwise(F.concat(prefix, F.lit("/")))

    depths = F.sequence(
        F.lit(0), F.least(_count_matches("path", "/"), F.lit(max_depth))
    )
    return (
        parsed.withColumn("suffix", F.explode(suffixes))
        .withColumn("folder", F.explode(F.transform(depths, get_path_prefix)))
        .select("row", "path", _digest("suffix", "folder").alias("digest"))
    )
