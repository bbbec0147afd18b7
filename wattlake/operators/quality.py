"""Data-quality checks that apply to any table.

Checks count failures instead of raising, so a failed check does not stop the others. Row-level
checks share a single pass; table-level checks read only the columns they need and partially
aggregate them before the shuffle.
"""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.numbers import finite, parse_number, sum_or_zero
from wattlake.functions.times import hours, parse_wall_clock, utc_clock
from wattlake.operators.joins import null_safe_join, join_dimension
from wattlake.operators.unions import union_all
from wattlake.scratch import materialize

_FLOOD_ROWS = 1000


class Check(ABC):
    """Base class for a named data-quality rule."""

    name: str

    @abstractmethod
    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a column named ``flag_col`` that is true for failing rows."""


class RowCheck(Check):
    """A check that evaluates each row independently."""

    @abstractmethod
    def failures(self, df: DataFrame) -> Column:
        """Return the number of failures per row; null counts as zero."""

    @abstractmethod
    def details(self) -> Column:
        """Return the message for the report, as a literal or an aggregate expression."""

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, self.failures(df) > 0)


class TableCheck(Check):
    """A check that compares rows with other rows or another table."""

    @abstractmethod
    def tally(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return checked and failed counts, the failing ``_amount`` and ``details`` per group."""


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check critical columns for nulls. Each null cell is a failure; unparseable strings pass."""

    columns: Sequence[str]
    name: str = "no_null_critical_columns"

    def failures(self, df: DataFrame) -> Column:
        return reduce(
            operator.add, [F.isnull(column).cast("int") for column in self.columns]
        )

    def details(self) -> Column:
        counts = [
            F.concat(F.lit(f"{name}="), F.count_if(F.isnull(name)))
            for name in self.columns
        ]
        return F.concat(F.lit("Null cells: "), F.concat_ws(", ", *counts))


@dataclass(frozen=True)
class InRange(RowCheck):
    """Check that a number or numeric string is within inclusive bounds. Unparseable values pass."""

    column: str
    minimum: float
    maximum: float

    @property
    def name(self) -> str:
        return f"value_range_{self.column}"

    def failures(self, df: DataFrame) -> Column:
        is_string = dict(df.dtypes)[self.column] == "string"
        number = parse_number(self.column) if is_string else finite(self.column)
        return (~number.between(self.minimum, self.maximum)).cast("int")

    def details(self) -> Column:
        return F.lit(f"Expected [{self.minimum}, {self.maximum}]")


@dataclass(frozen=True)
class OneOf(RowCheck):
    """Check that a column contains only allowed values. Nulls fail."""

    column: str
    allowed: Sequence[str]

    @property
    def name(self) -> str:
        return f"valid_{self.column}"

    def failures(self, df: DataFrame) -> Column:
        return F.when(F.col(self.column).isin(*self.allowed), 0).otherwise(1)

    def details(self) -> Column:
        return F.lit(f"Allowed values: {', '.join(self.allowed)}")


@dataclass(frozen=True)
class Fresh(RowCheck):
    """Check that a time is at most ``max_age_hours`` before ``as_of``. Unparseable strings pass."""

    column: str
    max_age_hours: float
    as_of: Column
    name: str = "timestamp_freshness"

    def failures(self, df: DataFrame) -> Column:
        converters = {"string": parse_wall_clock, "timestamp": utc_clock}
        timestamp = converters.get(dict(df.dtypes)[self.column], F.col)(self.column)
        return (timestamp < self.as_of - hours(self.max_age_hours)).cast("int")

    def details(self) -> Column:
        return F.lit(f"Max allowed age: {self.max_age_hours}h")


@dataclass(frozen=True)
class Unique(TableCheck):
    """Check that a key is unique. Every row with a duplicate key fails, and nulls compare equal."""

    key: Sequence[str]
    name: str = "no_duplicate_records"

    def tally(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        details = F.lit(f"Key columns: {', '.join(self.key)}")
        return _aggregate_failures(
            _count_by(df, [*by, *self.key]), by, F.col("_rows") > 1, details
        )

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        keyed_df = df.withColumn("_key", F.struct(*self.key))
        duplicate_keys = materialize(
            keyed_df.groupBy("_key").count().filter("count > 1")
        )
        # Exact duplicates compress so well that adaptive query execution misses the skew. Hot keys
        # are few, so flag them first with a salted lookup and exclude them from the main join.
        hot_keys = duplicate_keys.filter(F.col("count") >= _FLOOD_ROWS).select("_key")
        flags = duplicate_keys.select("_key", F.lit(True).alias(flag_col))
        if hot_keys.isEmpty():
            return null_safe_join(keyed_df, flags, ["_key"], "left").drop("_key")
        hot_df = join_dimension(keyed_df, hot_keys, "_key", "semi").withColumn(
            flag_col, F.lit(True)
        )
        non_hot_df = null_safe_join(
            join_dimension(keyed_df, hot_keys, "_key", "anti"), flags, ["_key"], "left"
        )
        return non_hot_df.unionByName(hot_df).drop("_key")


@dataclass(frozen=True)
class ForeignKey(TableCheck):
    """Check that a column's values exist in the same column of a reference table. Nulls fail.

    The number of invalid values is unbounded, so the details report only their count and range.
    :meth:`offenders` returns them all, and ``listed_in`` names the table a job writes them to.
    """

    column: str
    listing: DataFrame
    listed_in: str | None = None

    @property
    def name(self) -> str:
        return f"valid_{self.column}s"

    def tally(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        value_counts = _count_by(df, [*by, self.column]).join(
            self._listed(), self.column, "left"
        )
        is_unmatched = F.isnull("_listed")
        invalid_id = F.when(
            is_unmatched, F.coalesce(F.col(self.column).cast("string"), F.lit("null"))
        )
        details = F.concat_ws(
            "",
            F.concat(F.lit("Invalid ids: "), F.count(invalid_id)),
            F.concat(
                F.lit(", from "), F.min(invalid_id), F.lit(" to "), F.max(invalid_id)
            ),
            F.lit(f"; all are in the table {self.listed_in}" if self.listed_in else ""),
        )
        return _aggregate_failures(value_counts, by, is_unmatched, details)

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return every unmatched value, including null, with its ``row_count``."""
        value_counts = df.groupBy(self.column).agg(F.count("*").alias("row_count"))
        return value_counts.join(self.listing, self.column, "anti")

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        joined_df = join_dimension(df, self._listed(), self.column, "left")
        return joined_df.withColumn(flag_col, F.isnull("_listed")).drop("_listed")

    def _listed(self) -> DataFrame:
        return (
            self.listing.select(self.column)
            .distinct()
            .withColumn("_listed", F.lit(True))
        )


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str] = (),
    amount: str | None = None,
) -> DataFrame:
    """Return one result row per check and optional ``by`` group, evaluating groups independently.

    The columns are ``check_name``, ``passed``, ``records_failed``, ``details`` and
    ``records_checked``. Given an ``amount`` column, ``amount_affected`` sums it over failing rows.
    """
    df = df.withColumn("_amount", F.col(amount) if amount else F.lit(0.0))
    results = [
        check.tally(df, by).withColumn("check_name", F.lit(check.name))
        for check in checks
        if isinstance(check, TableCheck)
    ]
    if row_checks := [check for check in checks if isinstance(check, RowCheck)]:
        results.append(_aggregate_row_checks(df, row_checks, by))
    failed_count = sum_or_zero("records_failed")
    aggregates = [
        (failed_count == 0).alias("passed"),
        failed_count.alias("records_failed"),
        F.coalesce(F.max("details"), F.lit("")).alias("details"),
        sum_or_zero("records_checked").alias("records_checked"),
    ]
    if amount:
        aggregates.append(sum_or_zero("_amount").alias("amount_affected"))
    return union_all(results).groupBy(*by, "check_name").agg(*aggregates)


def add_suite_summary(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the group's total, passed and failed check counts and overall status to each result."""
    result_columns = [column for column in results.columns if column not in by]
    summary = results.groupBy(*by).agg(
        F.collect_list(F.struct(*result_columns)).alias("_results"),
        F.count("*").alias("total_checks"),
        F.count_if("passed").alias("passed_checks"),
        F.expr("count_if(NOT passed) AS failed_checks"),
        F.every("passed").alias("overall_passed"),
    )
    return summary.select(F.inline("_results"), "*").drop("_results")


def add_failed_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add ``failed_checks``: the names of the checks that each row fails."""
    flags = {f"_fails_{index}": check for index, check in enumerate(checks)}
    flagged_df = df
    for flag_col, check in flags.items():
        flagged_df = check.mark(flagged_df, flag_col)
    names = F.array(
        *[F.when(F.col(flag_col), check.name) for flag_col, check in flags.items()]
    )
    return flagged_df.select(*df.columns, F.array_compact(names).alias("failed_checks"))


def _aggregate_row_checks(
    df: DataFrame, checks: Sequence[RowCheck], by: Sequence[str]
) -> DataFrame:
    checks_by_column = {
        f"_failures_{index}": check for index, check in enumerate(checks)
    }
    results = [
        F.struct(
            F.count("*").alias("records_checked"),
            F.sum(column).alias("records_failed"),
            F.expr(f"sum(IF({column} > 0, _amount, NULL)) AS _amount"),
            check.details().alias("details"),
            F.lit(check.name).alias("check_name"),
        )
        for column, check in checks_by_column.items()
    ]
    return (
        df.withColumns(
            {column: check.failures(df) for column, check in checks_by_column.items()}
        )
        .groupBy(*by)
        .agg(F.array(*results).alias("_results"))
        .select(*by, F.inline("_results"))
    )


def _count_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    aggregates = F.count("*").alias("_rows"), F.sum("_amount").alias("_amount")
    return df.groupBy(*dict.fromkeys(columns)).agg(*aggregates)


def _aggregate_failures(
    counts: DataFrame, by: Sequence[str], is_failure: Column, details: Column
) -> DataFrame:
    return counts.groupBy(*by).agg(
        sum_or_zero("_rows").alias("records_checked"),
        sum_or_zero("_rows", where=is_failure).alias("records_failed"),
        sum_or_zero("_amount", where=is_failure).alias("_amount"),
        details.alias("details"),
    )
