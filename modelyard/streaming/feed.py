"""Streaming jobs that consume the housing feed."""

from collections.abc import Callable
from dataclasses import asdict
from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod

from modelyard.datasets import HOUSING
from modelyard.functions.moments import Moments
from modelyard.functions.periods import truncate_to_month
from modelyard.functions.versions import INITIAL_VERSION, next_minor_version
from modelyard.operators.drift import (
    BASELINE_SCHEMA,
    MAX_PSI,
    Baseline,
    merge_bin_counts,
    compute_binned_baselines,
    count_bins,
    with_psi,
)
from modelyard.operators.feed import (
    get_accepted_records,
    get_latest_records,
    get_rejected_records,
)
from modelyard.operators.least_squares import (
    build_coefficient_table,
    collect_moments,
    solve_linear_model,
)
from modelyard.operators.publishing import with_dataset_metadata
from modelyard.operators.rows import deduplicate
from modelyard.operators.scoring import predict
from modelyard.plans.housing.feed import quarantine_table
from modelyard.plans.prepared import validate_housing_feed, read_labelled_table
from modelyard.session import (
    cached,
    run_in_parallel,
    create_local_dataframe,
    resolve_output_dir,
)
from modelyard.sources.inputs import double_columns_ddl
from modelyard.sources.model_store import ModelStore, open_store, save_model
from modelyard.sources.tables import MergeOnReadTable, ShardedTable, Table
from modelyard.streaming.runner import TriggerConfig, run_foreach_batch

BLOCKS_SCHEMA = (
    f"block_id bigint, feed_id bigint, recorded_at timestamp_ntz, {double_columns_ddl(HOUSING.fields)}, "
    "n_valid bigint"
)
MOMENTS_SCHEMA = "shard bigint, moments array<double>"
REFIT_SHARDS = 1024
SCORES_SCHEMA = "feed_id bigint, block_id bigint, model_version string, prediction double, target_price double"
DRIFT_SCHEMA = "month_start date, feature string, n bigint, counts array<bigint>, psi double, drifted boolean"


def _consume_feed(
    spark: SparkSession,
    data_dir: str,
    output_path: str,
    pacing: TriggerConfig,
    batch_handler: Callable[[DataFrame, int], None],
) -> None:
    """Pass each batch's valid records to ``batch_handler`` and append rejects to ``quarantine``."""
    quarantine = quarantine_table(spark, output_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(validate_housing_feed(batch_df)) as validated_df:
            run_in_parallel(
                spark,
                lambda: batch_handler(
                    get_accepted_records(validated_df, HOUSING), batch_id
                ),
                lambda: quarantine.append(
                    get_rejected_records(validated_df, HOUSING), batch_id
                ),
            )

    run_foreach_batch(
        pacing.read(spark, data_dir, "housing_feed"), process_batch, output_path, pacing
    )


def blocks_table(spark: SparkSession, output_path: str) -> MergeOnReadTable:
    """Return the merge-on-read table that holds the latest valid record for each block."""
    merge_fn = partial(get_latest_records, dataset=HOUSING)
    return MergeOnReadTable(spark, f"{output_path}/blocks", BLOCKS_SCHEMA, merge_fn)


def stream_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each block's latest valid record into ``blocks``, regardless of arrival order."""
    output_path = resolve_output_dir(spark, output_dir)
    blocks = blocks_table(spark, output_path)
    _consume_feed(spark, data_dir, output_path, pacing, blocks.upsert)
    return blocks.read()


def stream_feed_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: str | None = None,
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score valid records with the highest saved model version and append them to ``scores``.

    The first run copies the model into ``models``, which pins the version across restarts.
    """
    output_path = resolve_output_dir(spark, output_dir)
    pinned_store = ModelStore(spark, output_path)
    if pinned_store.table.exists():
        model = pinned_store.load(HOUSING.model_name)
    else:
        (model,) = pinned_store.save(
            [open_store(spark, data_dir, store).load(HOUSING.model_name)]
        )
    scores_table = Table(spark, f"{output_path}/scores", SCORES_SCHEMA)

    def score_batch(valid_df: DataFrame, batch_id: int) -> None:
        scored_df = predict(model, valid_df).withColumn(
            "model_version", lit(model.model_version)
        )
        scores_table.append(scored_df, batch_id)

    _consume_feed(spark, data_dir, output_path, pacing, score_batch)
    return scores_table.read()


def stream_housing_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    range_width: int = 4096,
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Refit the price model on each block's latest valid record and return its coefficients.

    Each batch is merged into ``blocks`` and publishes the next minor version to ``models``. Blocks
    are sharded by ID ranges of size ``range_width``, and ``moments`` stores one row per shard. Each
    batch recomputes the moments of the affected shards. Subtracting a replaced outlier from running
    sums would be cheaper but would lose precision. ``range_width`` must not change across restarts.
    """
    output_path = resolve_output_dir(spark, output_dir)
    shard = pmod(floor(col(HOUSING.key) / range_width), lit(REFIT_SHARDS))
    merge_fn = partial(get_latest_records, dataset=HOUSING)
    blocks = ShardedTable(
        spark, f"{output_path}/blocks", BLOCKS_SCHEMA, shard, merge_fn
    )
    moments_table = Table(spark, f"{output_path}/moments", MOMENTS_SCHEMA)
    store = ModelStore(spark, output_path)

    def refit_model(valid_df: DataFrame, batch_id: int) -> None:
        blocks.append(merge_fn(valid_df), batch_id)
        n_fields = len(HOUSING.fields)
        moments_by_shard = {
            shard_id: Moments.unpacked(values, n_fields)
            for shard_id, values in moments_table.read().collect()
        }
        affected_df = blocks.read(blocks.shards_of(batch_id)).withColumn(
            "shard", blocks.shard
        )
        with cached(affected_df) as latest_df:
            updated_moments = collect_moments(latest_df, HOUSING.fields, ["shard"])
        moments_by_shard |= {
            shard_id: moments for (shard_id,), moments in updated_moments.items()
        }
        rows = (
            {"shard": shard_id, "moments": moments.packed()}
            for shard_id, moments in moments_by_shard.items()
        )
        moments_table.replace(
            create_local_dataframe(spark, rows, MOMENTS_SCHEMA), batch_id
        )

        previous_model = store.find(HOUSING.model_name)
        if moments_by_shard and (
            previous_model is None
            or previous_model.details["batch_id"] != str(batch_id)
        ):
            total_moments = reduce(
                add,
                (moments_by_shard[shard_id] for shard_id in sorted(moments_by_shard)),
            )
            model = with_dataset_metadata(
                solve_linear_model(total_moments, HOUSING.features), HOUSING
            )
            version = (
                next_minor_version(previous_model.model_version)
                if previous_model
                else INITIAL_VERSION
            )
            model = model.with_details(batch_id=batch_id, n_fitted=total_moments.n)
            save_model(model, store, HOUSING.model_name, version)

    _consume_feed(spark, data_dir, output_path, pacing, refit_model)
    final_model = store.find(HOUSING.model_name)
    n_fitted = int(final_model.details["n_fitted"]) if final_model else 0
    return build_coefficient_table(spark, final_model, n_fitted).drop("position")


def load_or_create_baselines(
    spark: SparkSession,
    output_path: str,
    compute_baselines: Callable[[], list[Baseline]],
) -> list[Baseline]:
    """Load baselines from ``baseline``, computing them only on the first run so bins stay fixed."""
    table = Table(spark, f"{output_path}/baseline", BASELINE_SCHEMA)
    if table.exists():
        return [Baseline(*row) for row in table.read().collect()]
    baselines = compute_baselines()
    table.append_records(map(asdict, baselines))
    return baselines


def stream_feed_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: float = MAX_PSI,
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track drift (PSI) from the training data per month and feature in ``feed_drift``."""
    output_path = resolve_output_dir(spark, output_dir)

    def compute_baselines() -> list[Baseline]:
        training_df = read_labelled_table(spark, data_dir, HOUSING).select(
            HOUSING.key, *HOUSING.features
        )
        with cached(deduplicate(training_df, HOUSING.key)) as blocks_df:
            return compute_binned_baselines(blocks_df, HOUSING.features)

    baselines = load_or_create_baselines(spark, output_path, compute_baselines)
    drift_table = Table(spark, f"{output_path}/feed_drift", DRIFT_SCHEMA)

    def compute_drift(counts_df: DataFrame) -> DataFrame:
        return with_psi(merge_bin_counts(counts_df, ["month_start"]), baselines, limit)

    def update_drift(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = get_accepted_records(validate_housing_feed(batch_df), HOUSING)
        counts_df = count_bins(
            valid_df, [truncate_to_month("recorded_at")], baselines
        ).drop("mean_value")
        drift_table.merge(counts_df, compute_drift, batch_id)

    run_foreach_batch(
        pacing.read(spark, data_dir, "housing_feed"), update_drift, output_path, pacing
    )
    return drift_table.read().drop("counts")
