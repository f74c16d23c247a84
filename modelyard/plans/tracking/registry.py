"""Model registry jobs: versions, catalog and run lineage of published models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from modelyard.operators.ordered import assign_range_chunks, with_running_aggregate
from modelyard.operators.publishing import describe_versions
from modelyard.operators.rows import join_skewed_lookup
from modelyard.operators.runs import get_eligible_runs
from modelyard.session import cached, resolve_output_dir
from modelyard.sources.inputs import read_table
from modelyard.sources.model_store import open_store
from modelyard.sources.tables import Table


def publication_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each publication to its source run and flag whether a better run had already finished.

    Runs and publications are unioned into one timeline per experiment, with a running maximum of
    accuracy. This avoids a range join between each publication and all earlier runs.
    """
    history_df = read_table(spark, data_dir, "model_history")
    eligible_runs_df = get_eligible_runs(read_table(spark, data_dir, "tracking_log"))
    with cached(
        eligible_runs_df.select("experiment", "run_id", "accuracy", "ended_at")
    ) as runs_df:
        run_lookup_df = runs_df.groupBy("run_id").agg(
            F.min(struct("experiment", "accuracy")).alias("own")
        )
        publications_df = join_skewed_lookup(
            history_df, run_lookup_df, ["run_id"]
        ).selectExpr(
            "own.experiment",
            "published_at AS time",
            "true AS is_publication",
            "publication_id AS id",
            "model_name",
            "own.accuracy",
            "run_id IS NOT NULL AS names_run",
        )
        run_completions_df = runs_df.selectExpr(
            "experiment",
            "ended_at AS time",
            "false AS is_publication",
            "xxhash64(run_id) AS id",
            "accuracy AS reached",
        )
        order_columns = ("time", "is_publication", "id")
        events_df = publications_df.unionByName(
            run_completions_df, allowMissingColumns=True
        )
        timeline_df = assign_range_chunks(events_df, ["experiment"], order_columns)
    verdict_sql = """CASE
        WHEN NOT names_run THEN 'no_run'
        WHEN experiment IS NULL THEN 'unusable_run'
        WHEN best_accuracy > accuracy THEN 'beaten'
        ELSE 'best'
    END"""
    return (
        with_running_aggregate(
            timeline_df,
            ["experiment"],
            order_columns,
            F.max,
            "reached",
            "best_accuracy",
        )
        .where("is_publication")
        .selectExpr(
            "id AS publication_id",
            "model_name",
            "experiment",
            "accuracy",
            "best_accuracy",
            f"{verdict_sql} AS verdict",
        )
    )
