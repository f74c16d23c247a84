"""Row-level DataFrame utilities that are robust to key skew."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    expr,
    lit,
    octet_length,
    row_number,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from modelyard.functions.sql_text import (
    quote_identifier,
    row_generator_sql,
    string_literal,
)
from modelyard.session import checkpoint_dataframe

BROADCAST_THRESHOLD_BYTES = 32 << 20


def deduplicate(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are exact duplicates.

    Duplicates are dropped map-side, before the shuffle. Variable-width columns are added to the
    key, which leaves the result unchanged but lets Spark use hash rather than sort aggregation.
    """
    variable_width_types = (StringType, BinaryType, ArrayType, StructType)
    extra_keys = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, variable_width_types) and f.name not in key_cols
    ]
    return df.dropDuplicates([*key_cols, *extra_keys])


def deduplicate_within_batches(df: DataFrame, *key_cols: str) -> DataFrame:
    """Keep the first row per key in each Arrow batch, without a shuffle.

    On a stream, Spark would send all duplicates of a key to one task, so drop them map-side.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_cols)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = keys.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_and_partition(df: DataFrame, key: str) -> DataFrame:
    """Like ``deduplicate``, for batch or streaming input, leaving it partitioned by ``key``.

    Duplicates can arrive arbitrarily late, so streaming state retains every key, but no other
    columns.
    """
    return (
        deduplicate_within_batches(df, key) if df.isStreaming else df
    ).dropDuplicates([key])


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Rebalance a small table scan before expensive per-row work. ``key`` must not be skewed.

    A large table is returned unchanged. A small one may be a single Parquet row group, which is
    read by one task regardless of the available parallelism, so it is shuffled.
    """
    is_small = (
        df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )
    return df.hint("rebalance", key) if is_small else df


def take_lowest_keys(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the ``n`` distinct rows with the lowest keys, numbered from 1 in ``position``.

    Each task returns only its lowest keys, so the full table is never shuffled. Another pass is
    needed only if duplicates leave too few distinct keys. The keys found are then pushed down to
    the scan as a filter.
    """
    lowest_keys: list = []
    fetch_size = 8 * n
    while len(lowest_keys) < n:
        remaining_df = df.where(col(key) > lowest_keys[-1]) if lowest_keys else df
        keys = [
            row[0] for row in remaining_df.select(key).orderBy(key).take(fetch_size)
        ]
        lowest_keys += sorted(set(keys))
        if len(keys) < fetch_size:
            break
    lowest_keys = lowest_keys[:n]
    key_array_type = ArrayType(df.schema[key].dataType)
    position = array_position(lit(lowest_keys).cast(key_array_type), col(key)).cast(
        "int"
    )
    head_df = deduplicate(df.where(col(key).isin(lowest_keys)), key)
    return head_df.select(position.alias("position"), "*")


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1 in ``place``.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).where(col("place") <= k)


def join_skewed_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to an aggregate that has one row per join key.

    Adaptive query execution broadcasts ``lookup_df`` if it is small, and otherwise splits the
    skewed partitions of ``df``. Splitting requires both sides to come directly from a shuffle, so
    ``lookup_df`` must not retain the partitioning of its aggregation.

    The join is null-safe, matching ``groupBy``. This also stops Catalyst from adding a null filter
    to only one side, which would prevent two sides with a common source from sharing its scan.
    """
    lookup_keys = {key: f"_their_{key}" for key in on}
    join_condition = [
        col(key).eqNullSafe(col(lookup_key)) for key, lookup_key in lookup_keys.items()
    ]
    rebalanced_df = lookup_df.withColumnsRenamed(lookup_keys).hint("rebalance")
    return df.join(rebalanced_df, join_condition, how).drop(*lookup_keys.values())


def broadcast_if_small(
    df: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its estimated size is within the threshold."""
    df = checkpoint_dataframe(df)
    row_bytes = octet_length(to_json(struct("*"))) + 32
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes <= broadcast_bytes else df


def aggregate_per_feature(
    df: DataFrame,
    group_by: Sequence[Column | str],
    features: Sequence[str],
    statistics: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Return one row per group and feature, with the aggregates given by ``statistics(feature)``.

    Features are unpivoted after the aggregation, so each input row is hashed only once.
    """
    feature_exprs = [
        {"feature": string_literal(name), **statistics(name)} for name in features
    ]
    aggregates = [
        expr(f"{sql} AS {quote_identifier(f'{index}:{name}')}")
        for index, exprs in enumerate(feature_exprs)
        for name, sql in exprs.items()
    ]
    wide_df = df.groupBy(*group_by).agg(*aggregates)
    unpivot_sql = row_generator_sql(
        {name: quote_identifier(f"{index}:{name}") for name in exprs}
        for index, exprs in enumerate(feature_exprs)
    )
    return wide_df.selectExpr(
        *map(quote_identifier, wide_df.columns[: len(group_by)]), unpivot_sql
    )
