"""Score each row with its own stored model, at any model count. Models stay in DataFrames.

Rows reference their model by ``model_name`` and ``used_version``. ``models_df`` has one row per
model version, as in ``ModelStore.catalogue``. Rows with no matching model get null outputs.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    count,
    expr,
    format_string,
    last,
    lit,
    pmod,
    raise_error,
    size,
    when,
    xxhash64,
)

from modelyard.functions.sql_text import string_literal
from modelyard.functions.tree_scores import TreeEnsemble
from modelyard.functions.versions import version_sort_key
from modelyard.model import BOOSTED, LINEAR
from modelyard.operators.rows import (
    BROADCAST_THRESHOLD_BYTES,
    broadcast_if_small,
    join_skewed_lookup,
)
from modelyard.operators.scoring import weighted_sum

MODEL_KEY_COLUMNS = ["model_name", "used_version"]
ROWS_PER_SALT_BUCKET = 250_000
FAN_OUT = 64


def resolve_versions_as_of(
    df: DataFrame, models_df: DataFrame, time_col: str
) -> DataFrame:
    """Return the latest saved version, if any, as of each ``model_name`` and ``time_col`` in ``df``.

    Ties on save time go to the highest version. Only distinct (name, time) pairs are sorted with
    the saves, so use a coarse timestamp, such as the start of the row's day or week.
    """
    key_cols = ["model_name", time_col]
    saves_df = models_df.select(
        "model_name", col("saved_at").alias(time_col), "model_version"
    )
    events_df = (
        df.select(key_cols).distinct().unionByName(saves_df, allowMissingColumns=True)
    )
    is_lookup = col("model_version").isNull()
    version_order = version_sort_key("model_version")
    window = Window.partitionBy("model_name").orderBy(
        time_col, is_lookup, version_order
    )
    filled_df = events_df.withColumn(
        "used_version", last("model_version", True).over(window)
    )
    resolved_df = filled_df.where(is_lookup).select(
        *key_cols, col("used_version").alias("model_version")
    )
    return resolved_df.join(models_df, ["model_name", "model_version"])


def _validate_models(
    models_df: DataFrame, features: Sequence[str], are_linear: bool
) -> DataFrame:
    is_compatible = (col("algorithm") == LINEAR) == are_linear
    is_compatible &= size(array_except("feature_names", lit(list(features)))) == 0
    error_message = format_string(
        "%s %s can't score these rows.", "model_name", "model_version"
    )
    validated_names = when(is_compatible, col("feature_names")).otherwise(
        raise_error(error_message)
    )
    return models_df.withColumn("feature_names", validated_names).withColumnRenamed(
        "model_version", MODEL_KEY_COLUMNS[1]
    )


def predict_with_linear_models(
    df: DataFrame,
    models_df: DataFrame,
    features: Sequence[str],
    join_keys: Sequence[str] = MODEL_KEY_COLUMNS,
    metadata_cols: Sequence[str] = (),
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Add ``prediction`` and ``metadata_cols`` from the linear model matched on ``join_keys``.

    A model may use any subset of ``features``, in any order. The weights are broadcast if their
    size is at most ``broadcast_bytes``. Otherwise a shuffle join is used, and adaptive query
    execution splits the skewed partition if one model accounts for most of the rows.
    """
    weight_exprs = (
        f"get(coefficients, int(array_position(feature_names, {string_literal(name)})) - 1)"
        for name in features
    )
    weights_df = _validate_models(models_df, features, are_linear=True).select(
        *join_keys,
        *metadata_cols,
        expr(f"array(intercept, {', '.join(weight_exprs)}) AS _weights"),
    )
    joined_df = join_skewed_lookup(
        df, broadcast_if_small(weights_df, broadcast_bytes), join_keys
    )
    return joined_df.withColumn("prediction", weighted_sum(features)).drop("_weights")


def classify_with_ensembles(
    df: DataFrame,
    models_df: DataFrame,
    features: Sequence[str],
    key_col: str,
    rows_per_part: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Add ``prediction`` and ``probabilities`` from each row's ensemble, plus a ``found`` flag.

    Each model's rows are salted by a hash of ``key_col`` into buckets of about ``rows_per_part``
    rows, and each bucket is cogrouped with a replica of the model. ``df`` is read twice, so cache
    it if it is expensive to compute.
    """

    def classify_bucket(bucket: pa.Table, model_table: pa.Table) -> pa.Table:
        is_valid = np.zeros(len(bucket), bool)
        classes = np.empty(0)
        probabilities = np.empty((0, 1))
        if len(bucket) and len(model_table):
            nodes = pa.Table.from_struct_array(model_table["nodes"][0].values)
            (model,) = model_table.drop_columns("nodes").to_pylist()
            is_boosted = model["algorithm"] == BOOSTED
            ensemble = TreeEnsemble(
                nodes, is_boosted, model["intercept"] if is_boosted else 0.0
            )
            inputs = np.array(
                [bucket[name].to_numpy() for name in model["feature_names"]], float
            )
            is_valid = np.isfinite(inputs).all(axis=0)
            classes, probabilities = ensemble.classify(inputs[:, is_valid])
        offsets = np.arange(0, probabilities.size + 1, probabilities.shape[1], np.int32)
        scores = pa.array(classes.astype("i4")), pa.ListArray.from_arrays(
            offsets, probabilities.ravel()
        )
        score_indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        columns = [
            *bucket.drop_columns("_part").columns,
            *(array.take(score_indices) for array in scores),
        ]
        return pa.table(
            [*columns, np.full(len(bucket), len(model_table) > 0)], schema.names
        )

    n_buckets = ceil(count("*") / rows_per_part).alias("_n_parts")
    bucket_counts_df = broadcast_if_small(df.groupBy(MODEL_KEY_COLUMNS).agg(n_buckets))
    salted_df = join_skewed_lookup(df, bucket_counts_df, MODEL_KEY_COLUMNS).withColumn(
        "_part", pmod(xxhash64(key_col), "_n_parts")
    )

    ensembles_df = _validate_models(models_df, features, are_linear=False)
    ensembles_df = ensembles_df.select(
        *MODEL_KEY_COLUMNS, "algorithm", "feature_names", "intercept", "nodes"
    )
    # Replicate in two stages so that no single task creates every replica of a hot model.
    range_starts = expr(f"explode(sequence(0, _n_parts - 1, {FAN_OUT}))")
    bucket_ids = expr(
        f"explode(sequence(_first, least(_first + {FAN_OUT}, _n_parts) - 1))"
    )
    replicas = (
        ensembles_df.join(bucket_counts_df, MODEL_KEY_COLUMNS)
        .withColumn("_first", range_starts)
        .repartition(*MODEL_KEY_COLUMNS, "_first")
    )
    replicas = replicas.withColumn("_part", bucket_ids).groupBy(
        *MODEL_KEY_COLUMNS, "_part"
    )

    output_exprs = ("0 AS prediction", "array(0D) AS probabilities", "true AS found")
    schema = df.selectExpr("*", *output_exprs).schema.toNullable()
    buckets = salted_df.drop("_n_parts").groupBy(*MODEL_KEY_COLUMNS, "_part")
    return buckets.cogroup(replicas).applyInArrow(classify_bucket, schema)
