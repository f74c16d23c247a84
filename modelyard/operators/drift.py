"""Detect data drift and model performance degradation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    greatest,
    lead,
    lit,
    unix_date,
    when,
)

from modelyard.functions.metrics import accuracy_counts, metric_bias, regression_errors
from modelyard.functions.numbers import finite_or_null_sql, all_finite_sql
from modelyard.functions.sql_text import (
    array_sql,
    double_literal,
    quote_identifier,
    row_generator_sql,
    string_literal,
)
from modelyard.operators.profile import quantiles_sql
from modelyard.operators.rows import join_skewed_lookup, aggregate_per_feature

# The population stability index (PSI) uses ten equal-width bins over the baseline range, plus an
# underflow and an overflow bin. Shares are clamped to a minimum to avoid log(0) for empty bins.
NUM_INNER_BINS = 10
BINS = range(-1, NUM_INNER_BINS + 1)
MIN_BIN_SHARE = "1e-6D"
MAX_PSI = 0.2

# Distributions are compared on this many quantiles, each with an error of at most half a step.
KS_QUANTILE_STEPS = 250
MAX_KS_DISTANCE = 0.2

BASELINE_SCHEMA = (
    "feature string, n bigint, mean double, deviation double, low double, high double, "
    "shares array<double>"
)


@dataclass(frozen=True)
class Baseline:
    """Statistics of one feature's finite training values. ``shares`` holds the bin proportions."""

    feature: str
    n: int
    mean: float | None
    deviation: float | None
    low: float | None
    high: float | None
    shares: list[float] | None = None

    @property
    def varies(self) -> bool:
        return self.n > 0 and self.low < self.high


def compute_baseline_stats(
    train_df: DataFrame, features: Sequence[str]
) -> list[Baseline]:
    """Compute the count, mean, population standard deviation and range of each feature."""

    def build_agg_exprs(feature: str) -> dict[str, str]:
        value = finite_or_null_sql(quote_identifier(feature))
        return {
            name: f"{name}({value})"
            for name in ("count", "avg", "stddev_pop", "min", "max")
        }

    return [
        Baseline(*row)
        for row in aggregate_per_feature(
            train_df, [], features, build_agg_exprs
        ).collect()
    ]


def compute_binned_baselines(
    train_df: DataFrame, features: Sequence[str]
) -> list[Baseline]:
    """Compute baselines with bin proportions, in one pass for the ranges and one for the bins."""
    baselines = compute_baseline_stats(train_df, features)
    bin_counts = {
        row["feature"]: row for row in count_bins(train_df, [], baselines).collect()
    }
    return [
        (
            replace(b, shares=[n / b.n for n in bin_counts[b.feature]["counts"]])
            if b.varies
            else b
        )
        for b in baselines
    ]


def _bin_sql(baseline: Baseline) -> str:
    if not baseline.varies:
        return "0L"
    value, low, high = quote_identifier(baseline.feature), *map(
        double_literal, (baseline.low, baseline.high)
    )
    inner_bin = f"floor({NUM_INNER_BINS} * ({value} - {low}) / ({high} - {low}))"
    return f"""CASE
        WHEN {value} < {low} THEN {BINS[0]}
        WHEN {value} > {high} THEN {BINS[-1]}
        ELSE least({inner_bin}, {NUM_INNER_BINS - 1})
    END"""


def count_bins(
    df: DataFrame, group_cols: Sequence[Column | str], baselines: Sequence[Baseline]
) -> DataFrame:
    """Compute ``n``, ``mean_value`` and bin ``counts`` of finite values per group and feature."""
    unpivot_sql = row_generator_sql(
        {
            "feature": string_literal(b.feature),
            "value": quote_identifier(b.feature),
            "bin": _bin_sql(b),
        }
        for b in baselines
    )
    binned_df = df.select(*group_cols, expr(unpivot_sql))
    return (
        binned_df.where(all_finite_sql("value"))
        .groupBy(*binned_df.columns[: len(group_cols)], "feature")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean_value"),
            expr(array_sql(f"count_if(bin = {bin_id})" for bin_id in BINS)).alias(
                "counts"
            ),
        )
    )


def merge_bin_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum the output of ``count_bins`` by group and feature."""
    sums_sql = array_sql(f"sum(counts[{position}])" for position in range(len(BINS)))
    return counts_df.groupBy(*group_cols, "feature").agg(
        F.sum("n").alias("n"), expr(sums_sql).alias("counts")
    )


def _psi_term(current: str, baseline: str) -> str:
    current, baseline = (
        f"greatest({share}, {MIN_BIN_SHARE})" for share in (current, baseline)
    )
    return f"(({current} - {baseline}) * ln({current} / {baseline}))"


def with_psi(
    counts_df: DataFrame, baselines: Sequence[Baseline], threshold: float = MAX_PSI
) -> DataFrame:
    """Add ``psi`` and ``drifted`` to bin counts; both null if the baseline is empty or constant."""
    shares = feature_lookup_sql(
        {
            b.feature: array_sql(map(double_literal, b.shares)) if b.shares else "NULL"
            for b in baselines
        }
    )
    term = _psi_term("c / n", "b")
    terms = f"zip_with(counts, CAST({shares} AS ARRAY<DOUBLE>), (c, b) -> {term})"
    psi = expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")
    return counts_df.withColumn("psi", psi).withColumn(
        "drifted", col("psi") > threshold
    )


def feature_lookup_sql(values: Mapping[str, str]) -> str:
    """Build a CASE expression that maps the ``feature`` column to its SQL value in ``values``."""
    cases = " ".join(
        f"WHEN {string_literal(name)} THEN {value}" for name, value in values.items()
    )
    return f"CASE feature {cases} END"


def compute_feature_drift(
    current_df: DataFrame,
    baselines: Sequence[Baseline],
    group_cols: Sequence[Column | str],
    threshold: float = MAX_PSI,
) -> DataFrame:
    """Compute ``n``, ``mean_value``, ``psi`` and ``drifted`` per group and feature."""
    return with_psi(
        count_bins(current_df, group_cols, baselines), baselines, threshold
    ).drop("counts")


def compute_mean_shift(
    current_df: DataFrame, baselines: Sequence[Baseline], group_cols: Sequence[str]
) -> DataFrame:
    """Compute the mean and its ``shift`` in baseline standard deviations per group and feature.

    ``n_outside`` counts the values outside the baseline range.
    """
    baseline_by_feature = {baseline.feature: baseline for baseline in baselines}

    def build_agg_exprs(feature: str) -> dict[str, str]:
        b = baseline_by_feature[feature]
        value = quote_identifier(feature)
        stddev = double_literal(b.deviation if b.varies else None)
        return {
            "n": "count(*)",
            "mean_value": f"avg({value})",
            "shift": f"try_divide(avg({value}) - {double_literal(b.mean)}, {stddev})",
            "n_outside": (
                f"count_if({value} < {double_literal(b.low)} OR {value} > {double_literal(b.high)})"
            ),
        }

    return aggregate_per_feature(
        current_df, group_cols, list(baseline_by_feature), build_agg_exprs
    )


def _compute_quantiles(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[Column | str]
) -> DataFrame:
    """Summarise the ``n`` finite values per group and feature as evenly spaced quantiles.

    The quantiles are returned in ``steps``.
    """
    probabilities = [
        (step + 0.5) / KS_QUANTILE_STEPS for step in range(KS_QUANTILE_STEPS)
    ]

    def build_agg_exprs(feature: str) -> dict[str, str]:
        value = finite_or_null_sql(quote_identifier(feature))
        return {"n": f"count({value})", "steps": quantiles_sql(value, probabilities)}

    return aggregate_per_feature(df, group_cols, features, build_agg_exprs)


def _with_ks_distance(df: DataFrame, threshold: float) -> DataFrame:
    """Replace ``steps`` and ``baseline_steps`` with their KS ``distance`` and ``drifted``."""
    # Merge both quantile lists in ascending order and track the largest gap between the CDFs. To
    # handle ties, the gap is measured only after all quantiles with the same value are consumed.
    merged_sql = """sort_array(concat(
        transform(steps, x -> struct(x AS x, 1 AS move)),
        transform(baseline_steps, x -> struct(x AS x, -1 AS move))))"""
    max_gap_sql = f"""aggregate(
        {merged_sql},
        struct(double(NULL) AS x, 0 AS gap, 0 AS widest),
        (s, step) -> struct(
            step.x AS x,
            s.gap + step.move AS gap,
            IF(step.x = s.x, s.widest, greatest(s.widest, abs(s.gap))) AS widest),
        s -> s.widest)"""
    return (
        df.withColumn("distance", expr(max_gap_sql) / KS_QUANTILE_STEPS)
        .withColumn("drifted", col("distance") > threshold)
        .drop("steps", "baseline_steps")
    )


def compute_ks_distance(
    current_df: DataFrame,
    train_df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[Column | str],
    threshold: float = MAX_KS_DISTANCE,
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``distance`` to the training data per group and feature.

    Both sides are reduced to a fixed number of quantiles, so the estimate is accurate to 0.005.
    """
    current_quantiles = _compute_quantiles(current_df, features, group_cols)
    train_quantiles = _compute_quantiles(train_df, features, [])
    # The baseline has only one row per feature, so it is safe to broadcast.
    baseline_df = broadcast(
        train_quantiles.toDF("feature", "n_baseline", "baseline_steps")
    )
    return _with_ks_distance(current_quantiles.join(baseline_df, "feature"), threshold)


def compute_ks_to_first_period(
    df: DataFrame,
    features: Sequence[str],
    period: str,
    threshold: float = MAX_KS_DISTANCE,
) -> DataFrame:
    """Compute the KS distance to the first period per period and feature, in a single pass."""
    window = Window.partitionBy("feature").orderBy(period)
    baseline_cols = {"n_baseline": "n", "baseline_steps": "steps"}
    period_quantiles = _compute_quantiles(df, features, [period]).withColumns(
        {name: first(column).over(window) for name, column in baseline_cols.items()}
    )
    return _with_ks_distance(period_quantiles, threshold)


def compute_class_distribution_drift(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    period: str,
    threshold: float = MAX_PSI,
) -> DataFrame:
    """Compute the PSI of predicted classes per group and period against the group's first period.

    A faulty model can predict any number of classes, so they are never collected in one task.
    """
    class_counts = scored_df.groupBy(*group_cols, period, "prediction").agg(
        count("*").alias("n_class")
    )
    period_totals = (
        class_counts.groupBy(*group_cols, period)
        .agg(F.sum("n_class").alias("n"))
        .withColumn(
            "baseline_period", F.min(period).over(Window.partitionBy(*group_cols))
        )
    )
    shares_df = join_skewed_lookup(
        class_counts, period_totals, [*group_cols, period]
    ).withColumn("share", expr("n_class / n"))
    baseline_df = shares_df.where(
        col(period).eqNullSafe(col("baseline_period"))
    ).select(
        *group_cols,
        "prediction",
        col("share").alias("baseline_share"),
        expr(_psi_term("0D", "share")).alias("if_absent"),
    )
    # Baseline classes missing from a period have no row there. Their PSI contribution is the
    # first period's ``if_absent`` total minus that of the classes present in the period.
    present_df = (
        join_skewed_lookup(shares_df, baseline_df, [*group_cols, "prediction"])
        .groupBy(*group_cols, period, "baseline_period", "n")
        .agg(
            F.sum(expr(_psi_term("share", "baseline_share"))).alias("psi_present"),
            expr("coalesce(sum(if_absent), 0D) AS covered"),
            count("if_absent").alias("n_covered"),
        )
    )
    window = Window.partitionBy(*group_cols).orderBy(period)
    all_covered = col("n_covered") == first("n_covered").over(window)
    psi_absent = greatest(first("covered").over(window) - col("covered"), lit(0.0))
    psi = col("psi_present") + when(all_covered, 0.0).otherwise(psi_absent)
    return present_df.select(
        *group_cols, period, "baseline_period", "n", psi.alias("psi")
    ).withColumn("drifted", col("psi") > threshold)


def compute_metric_drift(
    scored_df: DataFrame,
    label: str,
    group_cols: Sequence[Column | str],
    metric: str,
    threshold: float,
) -> DataFrame:
    """Compute ``metric`` ('accuracy' or 'r2') per group, flagged ``degraded`` below a threshold."""
    n, *errors = regression_errors(label)
    agg_exprs = {
        "accuracy": accuracy_counts(label),
        "r2": [n, metric_bias(label), *errors],
    }[metric]
    return flag_degraded(
        scored_df.groupBy(*group_cols).agg(*agg_exprs), metric, threshold
    )


def flag_degraded(metrics_df: DataFrame, metric: str, threshold: float) -> DataFrame:
    return metrics_df.withColumn(
        "degraded", coalesce(col(metric) < threshold, lit(False))
    )


def find_low_accuracy_periods(
    daily_df: DataFrame, group_cols: Sequence[str], threshold: float, trailing_days: int
) -> DataFrame:
    """Find runs of consecutive days on which the trailing accuracy was below the threshold.

    ``daily_df`` has ``day``, ``n`` and ``n_correct``, so each window partition holds at most one
    row per day. Days without data neither count towards a run nor break it.
    """
    window = Window.partitionBy(*group_cols).orderBy(unix_date("day"))
    trailing_window = window.rangeBetween(1 - trailing_days, 0)
    is_low = col("accuracy") < threshold
    return (
        daily_df.withColumn(
            "accuracy",
            F.sum("n_correct").over(trailing_window) / F.sum("n").over(trailing_window),
        )
        .withColumns(
            {
                "good_days_before": count_if(~is_low).over(window),
                "has_later_day": lead("day").over(window).isNotNull(),
            }
        )
        .where(is_low)
        .groupBy(*group_cols, "good_days_before")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("n_days"),
            F.min("accuracy").alias("lowest_accuracy"),
            bool_and("has_later_day").alias("recovered"),
        )
        .drop("good_days_before")
    )
