"""Profiling: distribution statistics and missing-value counts.

Exact medians and quantiles use Spark's ``percentile`` (linear interpolation
at position (n - 1) * p), whose partial aggregates are value -> count maps:
memory grows with the number of distinct values, which is small for scores.
``approx_*`` functions give rank-error bounded answers for continuous data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.session import fresh_path


def exact_median(rows: DataFrame, column: str, name: str = "median") -> DataFrame:
    """One row: ``n`` non-null values and their exact median (null if none)."""
    return rows.agg(
        F.count(column).alias("n"),
        F.percentile(F.col(column).cast("double"), F.lit(0.5)).alias(name),
    )


def pooled_scores(matches: DataFrame, columns: Sequence[str] = ("team_1_score", "team_2_score")) -> DataFrame:
    """Both sides' scores as one column ``score``, one row per value."""
    return matches.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("score"))


def summary(rows: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles, max."""
    x = F.col(column)
    q = F.percentile(x.cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return rows.agg(
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("sd"),
        F.min(x).alias("min"),
        q.alias("_q"),
        F.max(x).alias("max"),
    ).select("n", "mean", "sd", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
             F.col("_q")[2].alias("q75"), "max")


def moments(rows: DataFrame, column: str) -> DataFrame:
    """Mean, sample deviation, all rows and rows with a value."""
    x = F.col(column)
    return rows.agg(
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("sd"),
        F.count(F.lit(1)).alias("team_rows"),
        F.count(x).alias("scored_rows"),
    )


def histogram(rows: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the least to the greatest value.

    The last bin includes the maximum; a constant column is widened by 0.5
    each way.  Every bin is present, empty ones with count 0.
    """
    spark = rows.sparkSession
    x = F.col(column).cast("double")
    values = rows.select(x.alias("_x")).where(F.col("_x").isNotNull())
    edges = values.agg(F.min("_x").alias("_lo0"), F.max("_x").alias("_hi0")).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    binned = (
        values.crossJoin(F.broadcast(edges))
        .select(F.least(F.floor((F.col("_x") - F.col("_lo")) / width) + 1, F.lit(bins)).cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    frame = all_bins.crossJoin(F.broadcast(edges)).select(
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("_lo") + F.col("bin") * width).alias("upper"),
    )
    return (
        frame.join(F.broadcast(binned), "bin", "left")
        .select("bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    )


def null_counts(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``null_count`` and the table's ``rows``.

    One pass: all counts are computed in a single aggregation, then unpivoted.
    Empty strings are not missing; NaN in floating columns is.
    """
    columns = list(columns or rows.columns)
    types = dict(rows.dtypes)
    aggs = []
    for c in columns:
        missing = F.col(c).isNull()
        if types[c] in ("double", "float"):
            missing = missing | F.isnan(F.col(c))
        aggs.append(F.count_if(missing).alias(c))
    counts = rows.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    stacked = counts.select(
        F.col("_rows").alias("rows"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns]))
        .alias("_c"),
    )
    return stacked.select("_c.column_name", "_c.null_count", "rows")


def counts_by_key(rows: DataFrame, key: str, columns: Sequence[str] | None = None,
                  rows_name: str = "rows") -> DataFrame:
    """Per non-null key: its row count and the non-missing count of each other column.

    Exposes keys that are not unique (more rows than expected) and gaps in
    their values; one aggregation with map-side partial counts.
    """
    columns = [c for c in (columns or rows.columns) if c != key]
    return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias(rows_name), *[F.count(c).alias(c) for c in columns]
    )


def approx_quantiles(rows: DataFrame, column: str, probabilities: Sequence[float], rank_error: float) -> DataFrame:
    """Quantiles by a mergeable sketch: each value is an observed one within ``rank_error``.

    ``percentile_approx`` with accuracy ``ceil(1 / rank_error)`` keeps a
    Greenwald-Khanna summary per partition; memory does not grow with rows.
    """
    accuracy = int(max(1, round(1.0 / rank_error)))
    probs = [float(p) for p in probabilities]
    est = rows.agg(
        F.percentile_approx(F.col(column).cast("double"), F.array(*[F.lit(p) for p in probs]), accuracy).alias("_v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_v").alias("value"))
    return est.select(F.inline(pairs)).select(F.col("p").cast(T.DoubleType()), F.col("value").cast("double"))


def dense_position(rows: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Number rows 1..n by a total ``order`` without a single-task global window.

    ``orderBy`` range-partitions and sorts the rows; a monotonically increasing
    id then encodes (partition, row within partition).  Per-partition counts,
    one row per partition, give each partition its offset.  The numbered rows
    are written, so both uses see the same ids.
    """
    path = fresh_path(rows.sparkSession, "numbered")
    rows.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).write.parquet(path, compression="zstd")
    ided = rows.sparkSession.read.parquet(path)
    pid = F.shiftright(F.col("_mid"), 33)
    within = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = ided.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        ided.withColumn("_pid", pid)
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + within + 1).cast("long"))
        .drop("_pid", "_mid", "_offset")
    )
