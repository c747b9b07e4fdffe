"""Load monitoring: freshness, volume anomalies, null rates, distribution drift, and table diffs."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.functions.columns import (
    ColumnLike,
    as_column,
    alias_expressions,
    sql_identifier_list,
)
from dealhouse.functions.dates import count_period_boundaries, timestamp_ntz_literal
from dealhouse.functions.numbers import percent
from dealhouse.operators.frames import union_all


def check_freshness(
    tables: Mapping[str, DataFrame],
    now: datetime,
    loaded_at: str = "loaded_at",
    row_filter: str = "true",
    max_age: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return each table's latest load time, its age at ``now``, and a staleness flag. Empty tables are stale."""
    latest_loads = union_all(
        df.filter(row_filter).selectExpr(
            f"'{name}' AS table_name", f"max({loaded_at}) AS max_loaded_at"
        )
        for name, df in tables.items()
    )
    return (
        latest_loads.withColumn("snapshotted_at", timestamp_ntz_literal(now))
        .withColumn(
            "age_seconds",
            count_period_boundaries("max_loaded_at", "snapshotted_at", "second"),
        )
        .selectExpr(
            "*", f"coalesce(age_seconds > {max_age.total_seconds()}, true) AS is_stale"
        )
    )


def compute_null_rates(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, null count and null percentage per column and ``by`` group in a single scan."""
    null_count_entries = ", ".join(
        f"'{name}', count_if(`{name}` IS NULL)" for name in columns
    )
    return (
        df.groupBy(*by)
        .agg(
            *alias_expressions(row_count="count(*)", nulls=f"map({null_count_entries})")
        )
        .selectExpr("*", "explode(nulls) AS (column_name, null_count)")
        .select(
            "column_name",
            *by,
            "row_count",
            "null_count",
            percent("null_count", "row_count").alias("null_pct"),
        )
    )


def detect_volume_anomalies(
    tables: Mapping[str, DataFrame], baseline_days: int = 28, max_z_score: int = 3
) -> DataFrame:
    """Classify each table's daily row count against a rolling baseline of the preceding ``baseline_days`` days.

    The result covers every day from the table's first load to its last, including days with no rows.
    """
    loads = union_all(
        df.selectExpr(f"'{name}' AS table_name", "date(loaded_at) AS day")
        for name, df in tables.items()
    )
    # Aggregate to one row per table and day first, so window size depends on the date range, not the data volume.
    daily_counts = (
        loads.groupBy("table_name", "day")
        .agg(*alias_expressions(loaded="count(*)"))
        .selectExpr(
            "*", "lead(day) OVER (PARTITION BY table_name ORDER BY day) AS next_day"
        )
        .selectExpr(
            "*", "explode(sequence(day, coalesce(next_day - 1, day))) AS load_date"
        )
        .selectExpr(
            "table_name", "load_date", "IF(load_date = day, loaded, 0) AS row_count"
        )
        .selectExpr("*", "CAST(row_count AS decimal(15,0)) AS exact")
    )
    baseline_window = f"""OVER (PARTITION BY table_name ORDER BY load_date
                         ROWS BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"""
    # Compare using integer arithmetic so that rounding errors cannot flag a count exactly at the threshold.
    return (
        daily_counts.selectExpr(
            "*",
            f"IF(count(*) {baseline_window} = {baseline_days}, {baseline_days}, NULL) AS days",
            f"sum(exact) {baseline_window} AS total",
            f"sum(exact * exact) {baseline_window} AS squares",
        )
        .selectExpr(
            "*",
            "days * exact - total AS excess",
            "days * squares - total * total AS spread",
        )
        .selectExpr(
            "table_name",
            "load_date",
            "row_count",
            "double(total) / days AS baseline_mean",
            "sqrt(double(spread) / (days * (days - 1))) AS baseline_stddev",
            f"""CASE WHEN days IS NULL THEN 'no_baseline'
                     WHEN row_count = 0 THEN 'missing'
                     WHEN excess * excess * (days - 1) <= {max_z_score**2} * days * spread THEN 'normal'
                     WHEN excess > 0 THEN 'high' ELSE 'low' END AS verdict""",
        )
    )


def compute_distribution_drift(
    df: DataFrame,
    value_column: str,
    period: ColumnLike,
    bin_edges: Sequence[int],
    psi_threshold: float = 0.1,
) -> DataFrame:
    """Compute each period's population stability index (PSI) of ``value_column`` against the previous non-empty period.

    ``bin_edges`` are the ascending values at which a new bin starts. Add-one smoothing keeps the logarithm defined
    for empty bins.
    """
    bin_expr = " + ".join(f"int(`{value_column}` >= {edge})" for edge in bin_edges)
    num_bins = len(bin_edges) + 1
    share_exprs = ", ".join(
        f"(count_if(band = {i}) + 1) / (count(*) + {num_bins})" for i in range(num_bins)
    )
    distributions = (
        df.select(*alias_expressions(period=as_column(period), band=bin_expr))
        .dropna()
        .groupBy("period")
        .agg(*alias_expressions(row_count="count(*)", shares=f"array({share_exprs})"))
    )
    # An unpartitioned window is safe here because the aggregation leaves only one row per period.
    baseline = F.lag(F.struct("period", "shares")).over(Window.orderBy("period"))
    psi_terms = "zip_with(shares, baseline.shares, (p, q) -> (p - q) * ln(p / q))"
    return (
        distributions.withColumn("baseline", baseline)
        .selectExpr(
            "period",
            "row_count",
            "baseline.period AS baseline_period",
            f"aggregate({psi_terms}, 0D, (total, term) -> total + term) AS stability_index",
        )
        .withColumn("is_shifted", F.col("stability_index") > psi_threshold)
    )


def compare_tables(
    actual: DataFrame, expected: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows whose number of occurrences differs between ``actual`` and ``expected``.

    ``actual_or_expected`` names the side with more occurrences, and ``extra_copies`` is the difference. The comparison
    is null-safe and covers only ``columns``, which defaults to the columns of ``expected``. A single aggregation
    computes both directions of the diff.
    """
    columns = list(columns or expected.columns)
    row_struct = f"struct({sql_identifier_list(columns)}) AS compared"
    signed_rows = actual.selectExpr(row_struct, "1 AS sign").unionByName(
        expected.selectExpr(row_struct, "-1 AS sign")
    )
    return (
        signed_rows.groupBy("compared")
        .agg(*alias_expressions(surplus="sum(sign)"))
        .filter("surplus != 0")
        .selectExpr(
            "IF(surplus > 0, 'actual', 'expected') AS actual_or_expected",
            "compared.*",
            "abs(surplus) AS extra_copies",
        )
    )
