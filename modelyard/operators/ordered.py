"""Order-dependent aggregates over groups that are too large for a single task.

A plain window function sends a whole group to one task. Here rows are range-partitioned into evenly
sized chunks that are scanned independently, and only partial aggregates pass between chunks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, spark_partition_id

from modelyard.operators.rows import join_skewed_lookup
from modelyard.session import checkpoint_dataframe

CHUNK_COLUMN = "_chunk"


def assign_range_chunks(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a chunk ID that increases with (``group_cols``, ``order_cols``).

    Range boundaries are sampled, so the result is checkpointed to ensure that later passes and
    retried tasks all see the same chunks.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols)
    return checkpoint_dataframe(
        partitioned_df.withColumn(CHUNK_COLUMN, spark_partition_id())
    )


def with_running_aggregate(
    chunked_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[str], Column],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the running ``agg_func(input_col)`` per group through the current row.

    ``chunked_df`` comes from ``assign_range_chunks``, and ``agg_func`` is ``F.sum``, ``F.min`` or
    ``F.max``. The aggregate of a group's preceding chunks is prepended to each chunk as an extra row.
    """
    start = Window.unboundedPreceding
    preceding_window = (
        Window.partitionBy(*group_cols).orderBy(CHUNK_COLUMN).rowsBetween(start, -1)
    )
    carry_over_df = (
        chunked_df.groupBy(CHUNK_COLUMN, *group_cols)
        .agg(agg_func(input_col).alias(input_col))
        .withColumn(input_col, agg_func(input_col).over(preceding_window))
        .where(col(input_col).isNotNull())
        .withColumn("_own", lit(False))
    )
    running_window = (
        Window.partitionBy(CHUNK_COLUMN, *group_cols)
        .orderBy("_own", *order_cols)
        .rowsBetween(start, 0)
    )
    return (
        chunked_df.withColumn("_own", lit(True))
        .unionByName(carry_over_df, allowMissingColumns=True)
        .withColumn(output_col, agg_func(input_col).over(running_window))
        .where("_own")
        .drop("_own", CHUNK_COLUMN)
    )


def compute_exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``n_rows``, ``n_values`` (non-null count), ``median`` and ``maximum`` per group.

    For an even count, the median is the mean of the two middle values. Spark's built-in ``median``
    is avoided because it holds all of a group's distinct values in a single task's memory.
    """
    value_counts_df = df.groupBy(*group_cols, col(value_col).alias("value")).agg(
        count("*").alias("n_rows")
    )
    chunked_df = assign_range_chunks(value_counts_df, group_cols, ["value"])
    chunked_df = chunked_df.withColumn("n", expr("IF(value IS NULL, 0L, n_rows)"))

    # Compute each chunk's rank range per group, and keep the chunks that contain a median rank.
    group_window = Window.partitionBy(*group_cols)
    chunk_totals_df = chunked_df.groupBy(CHUNK_COLUMN, *group_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n").alias("n"),
        F.max("value").alias("maximum"),
    )
    median_chunks_df = chunk_totals_df.select(
        CHUNK_COLUMN,
        *group_cols,
        (F.sum("n").over(group_window.orderBy(CHUNK_COLUMN)) - col("n")).alias(
            "n_before"
        ),
        col("n").alias("n_inside"),
        F.sum("n_rows").over(group_window).alias("group_rows"),
        F.sum("n").over(group_window).alias("n_values"),
        F.max("maximum").over(group_window).alias("maximum"),
    ).where(f"n_values = 0 OR {_contains_median_sql('n_before', 'n_inside')}")

    rank_in_chunk = F.sum("n").over(
        Window.partitionBy(CHUNK_COLUMN, *group_cols).orderBy("value")
    )
    return (
        join_skewed_lookup(
            chunked_df, median_chunks_df, [CHUNK_COLUMN, *group_cols], "inner"
        )
        .withColumn("n_within", rank_in_chunk - col("n"))
        .where(
            f"n_values = 0 OR (n > 0 AND {_contains_median_sql('n_before + n_within', 'n')})"
        )
        .groupBy(*group_cols)
        .agg(
            F.max("group_rows").alias("n_rows"),
            F.max("n_values").alias("n_values"),
            avg("value").alias("median"),
            F.max("maximum").alias("maximum"),
        )
    )


def _contains_median_sql(n_before: str, n: str) -> str:
    """Build a predicate for whether the ``n`` ranks after ``n_before`` include a median rank."""
    return f"({n_before} < n_values DIV 2 + 1 AND {n_before} + {n} >= (n_values + 1) DIV 2)"
