"""Jobs that retrain the price model as data and features change, with policy-based versioning."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from modelyard.datasets import HOUSING
from modelyard.functions.metrics import metric_mse
from modelyard.functions.periods import truncate_to_day
from modelyard.operators.features import select_valid_rows
from modelyard.operators.least_squares import collect_moments, solve_linear_model
from modelyard.operators.publishing import PublishResult, publish, with_provenance
from modelyard.operators.scoring import predict
from modelyard.plans.housing.training import MIN_FIT_ROWS
from modelyard.plans.prepared import read_labelled_table
from modelyard.session import (
    cached,
    run_in_parallel,
    create_local_dataframe,
    resolve_output_dir,
)
from modelyard.sources.inputs import table_path
from modelyard.sources.model_store import ModelStore
from modelyard.sources.tables import Table

STEPS_SCHEMA = (
    "step int, previous_version string, bump string, model_version string, n_fitted bigint, "
    "train_mse double"
)
QUARTERS_SCHEMA = (
    "quarter_start date, previous_version string, model_version string, n_fitted bigint, "
    "train_mse double"
)


def housing_publish_by_policy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    early_until: str = "2024-07-01",
    n_few_features: int = 4,
) -> DataFrame:
    """Publish four models in sequence, deriving each version bump from what changed.

    The models are fitted on the blocks before ``early_until``, on all blocks, on all blocks again,
    and on all blocks with only the first ``n_few_features`` features. Version numbers continue from
    ``saved_models``. Models are saved to ``models``, and each completed step is checkpointed in
    ``steps`` so that a restart resumes after it.
    """
    output_path = resolve_output_dir(spark, output_dir)
    store = ModelStore(spark, output_path, table_path(data_dir, "saved_models"))
    steps_table = Table(spark, f"{output_path}/steps", STEPS_SCHEMA)
    last_completed_step = steps_table.read().agg(F.max("step")).first()[0] or 0
    dated_df = read_labelled_table(spark, data_dir, HOUSING).where(
        col("recorded_at").isNotNull()
    )
    is_early = (col("recorded_at") < lit(early_until).cast("timestamp_ntz")).alias(
        "is_early"
    )

    with cached(select_valid_rows(dated_df, HOUSING, is_early)) as blocks_df:
        moments_by_split = collect_moments(blocks_df, HOUSING.fields, ["is_early"])
        early_moments = moments_by_split.get((True,))
        late_moments = moments_by_split.get((False,))
        total_moments = (
            early_moments + late_moments
            if early_moments and late_moments
            else early_moments or late_moments
        )
        steps = [
            (blocks_df.where("is_early"), early_moments, HOUSING.features),
            (blocks_df, total_moments, HOUSING.features),
            (blocks_df, total_moments, HOUSING.features),
            (blocks_df, total_moments, HOUSING.features[:n_few_features]),
        ]
        for step, (train_df, moments, features) in enumerate(steps, 1):
            if step <= last_completed_step or moments is None:
                continue
            model = with_provenance(
                solve_linear_model(moments, features), HOUSING, train_df
            )
            previous_version, bump, saved_model = publish(
                model, store, HOUSING.model_name, f"step {step}"
            )
            reloaded_model = store.load(HOUSING.model_name, saved_model.model_version)
            train_mse = (
                predict(reloaded_model, train_df)
                .agg(metric_mse(HOUSING.label))
                .first()[0]
            )
            values = (
                step,
                previous_version,
                bump,
                saved_model.model_version,
                moments.n,
                train_mse,
            )
            steps_table.append_records([dict(zip(steps_table.schema.names, values))])
    return steps_table.read()


def housing_publish_concurrently(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarter: str | None = None,
) -> DataFrame:
    """Fit and publish one model per calendar quarter concurrently, each with a unique version.

    The only state shared between publishers is ``models``, where version numbers continue from
    ``saved_models`` in order of arrival. Set ``quarter`` to any date in a quarter to publish only
    that quarter, which lets each publisher run as a separate process. The job is idempotent: a
    rerun returns the previously published versions.
    """
    output_path = resolve_output_dir(spark, output_dir)
    model_name = HOUSING.model_name
    create_store = partial(
        ModelStore, spark, output_path, table_path(data_dir, "saved_models")
    )
    quarter_start = trunc(truncate_to_day("recorded_at"), "quarter")
    target_quarter = (
        trunc(lit(date.fromisoformat(quarter)), "quarter") if quarter else quarter_start
    )
    dated_df = read_labelled_table(spark, data_dir, HOUSING).where(
        quarter_start == target_quarter
    )

    with cached(
        select_valid_rows(dated_df, HOUSING, quarter_start.alias("quarter_start"))
    ) as blocks_df:
        grouped_moments = collect_moments(blocks_df, HOUSING.fields, ["quarter_start"])
        moments_by_quarter = {
            start: moments
            for (start,), moments in grouped_moments.items()
            if moments.n >= MIN_FIT_ROWS
        }

        def publish_quarter(start: date) -> PublishResult:
            fitted_model = solve_linear_model(
                moments_by_quarter[start], HOUSING.features
            )
            model = with_provenance(
                fitted_model, HOUSING, blocks_df.where(col("quarter_start") == start)
            )
            return publish(model, create_store(), model_name, f"quarter from {start}")

        publish_results = run_in_parallel(
            spark, *(partial(publish_quarter, start) for start in moments_by_quarter)
        )

    def build_report_row(start: date, result: PublishResult) -> dict:
        model = create_store().load(model_name, result.model.model_version)
        return {
            "quarter_start": start,
            "previous_version": result.previous_version,
            "model_version": model.model_version,
            "n_fitted": moments_by_quarter[start].n,
            "train_mse": moments_by_quarter[start].mse(
                model.intercept, model.coefficients
            ),
        }

    report_tasks = (
        partial(build_report_row, *args)
        for args in zip(moments_by_quarter, publish_results)
    )
    return create_local_dataframe(
        spark, run_in_parallel(spark, *report_tasks), QUARTERS_SCHEMA
    )
