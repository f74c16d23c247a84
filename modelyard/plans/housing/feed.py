"""Jobs for the production feed of raw CSV and JSON records that insert or update housing blocks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from modelyard.datasets import HOUSING
from modelyard.functions.periods import truncate_to_week
from modelyard.operators.feed import (
    ACCEPTED,
    QUARANTINE_SCHEMA,
    get_accepted_records,
    count_validation_results,
    upsert_records,
    get_rejected_records,
    detect_schema_drift,
)
from modelyard.operators.rows import repartition_if_small
from modelyard.plans.prepared import validate_housing_feed, read_labelled_table
from modelyard.session import cached, run_in_parallel, resolve_output_dir
from modelyard.sources.inputs import read_table
from modelyard.sources.tables import Table


def quarantine_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA)


def feed_validate_and_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the feed against the housing schema and return each record's validation result.

    Valid records are written to the typed ``accepted`` table. Invalid records are written to
    ``quarantine`` with their raw body and rejection reason. A rerun overwrites both tables.
    """
    output_path = resolve_output_dir(spark, output_dir)
    with cached(
        validate_housing_feed(read_table(spark, data_dir, "housing_feed"))
    ) as validated_df:
        accepted_df, rejected_df = run_in_parallel(
            spark,
            lambda: Table(spark, f"{output_path}/accepted").replace(
                get_accepted_records(validated_df, HOUSING)
            ),
            lambda: quarantine_table(spark, output_path).replace(
                get_rejected_records(validated_df, HOUSING)
            ),
        )
    return (
        accepted_df.withColumn("verdict", lit(ACCEPTED))
        .unionByName(rejected_df, allowMissingColumns=True)
        .select("feed_id", "verdict", "bad_fields", *HOUSING.fields)
    )


def feed_upsert_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    onto: str | None = None,
) -> DataFrame:
    """Upsert the latest valid feed record for each block into the training table.

    Writes ``quarantine`` and ``training_table``, which is only visible to readers once fully
    written. The merge target is ``housing_blocks`` or, if ``onto`` is set, the output of a
    previous run in that directory.
    """
    output_path = resolve_output_dir(spark, output_dir)
    if onto:
        target_df = Table(spark, f"{onto}/training_table").read().drop("action")
    else:
        target_df = read_labelled_table(spark, data_dir, HOUSING)
    with cached(
        validate_housing_feed(read_table(spark, data_dir, "housing_feed"))
    ) as validated_df:
        merged_df = upsert_records(
            target_df, get_accepted_records(validated_df, HOUSING), HOUSING
        )
        training_df, _ = run_in_parallel(
            spark,
            lambda: Table(spark, f"{output_path}/training_table").replace(merged_df),
            lambda: quarantine_table(spark, output_path).replace(
                get_rejected_records(validated_df, HOUSING)
            ),
        )
    return training_df


def feed_quality_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejection counts and reasons per source system and week.

    This identifies which upstream system needs a fix. Records without a timestamp are grouped
    under a null week.
    """
    validated_df = validate_housing_feed(read_table(spark, data_dir, "housing_feed"))
    return count_validation_results(
        validated_df, HOUSING, ["origin", truncate_to_week("recorded_at")]
    )


def feed_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift (missing or unexpected JSON keys) per source system and week."""
    feed_df = repartition_if_small(
        read_table(spark, data_dir, "housing_feed"), "feed_id"
    )
    return detect_schema_drift(feed_df, HOUSING)
