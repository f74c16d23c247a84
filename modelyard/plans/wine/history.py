"""Point-in-time history of labelled requests, so that any past retraining is reproducible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from modelyard.datasets import WINE
from modelyard.operators.labels import filter_as_of, build_label_history
from modelyard.plans.prepared import is_valid_wine_label, read_scorable_requests
from modelyard.session import cached, resolve_output_dir
from modelyard.sources.inputs import double_columns_ddl, read_table
from modelyard.sources.tables import Table

REQUEST_KEY = "request_id"
REQUESTS_SCHEMA = f"{REQUEST_KEY} bigint, received_at timestamp_ntz, {double_columns_ddl(WINE.features)}"
REPORTS_SCHEMA = f"{REQUEST_KEY} bigint, reported_at timestamp_ntz, label int, arrived_at timestamp_ntz"


def _join_label_history(requests_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    return build_label_history(reports_df, REQUEST_KEY, "label").join(
        requests_df, REQUEST_KEY
    )


def wine_training_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Incrementally update ``training_history``, an SCD Type 2 table of scorable requests' labels.

    Returns all validity periods or, if ``as_of`` is set, the training rows as known at that time.
    ``data_dir`` may hold a full snapshot or an incremental batch: the ``requests`` and ``reports``
    tables track what has been merged, and only requests with new data are recomputed.
    """
    output_path = resolve_output_dir(spark, output_dir)
    history_table = Table(spark, f"{output_path}/training_history")
    requests_table = Table(spark, f"{output_path}/requests", REQUESTS_SCHEMA)
    reports_table = Table(spark, f"{output_path}/reports", REPORTS_SCHEMA)
    requests_df = read_scorable_requests(spark, data_dir, "received_at")
    feedback_df = read_table(spark, data_dir, "wine_feedback_arrivals").where(
        is_valid_wine_label()
    )
    reports_df = feedback_df.select(reports_table.schema.names).distinct()
    is_first_run = not requests_table.exists()
    if not is_first_run:
        requests_df = requests_df.join(requests_table.read(), REQUEST_KEY, "left_anti")
        reports_df = reports_df.subtract(reports_table.read())

    with cached(requests_df) as new_requests_df, cached(reports_df) as new_reports_df:
        if is_first_run:
            updated_df = _join_label_history(new_requests_df, new_reports_df)
        else:
            affected_keys_df = (
                new_requests_df.select(REQUEST_KEY)
                .union(new_reports_df.select(REQUEST_KEY))
                .distinct()
            )
            affected_requests_df, affected_reports_df = (
                table.read()
                .join(affected_keys_df, REQUEST_KEY, "left_semi")
                .unionByName(new_df)
                for table, new_df in (
                    (requests_table, new_requests_df),
                    (reports_table, new_reports_df),
                )
            )
            unchanged_df = history_table.read().join(
                affected_keys_df, REQUEST_KEY, "left_anti"
            )
            updated_df = _join_label_history(
                affected_requests_df, affected_reports_df
            ).unionByName(unchanged_df)
        # Write order matters: a failure between these writes only causes reprocessing on rerun.
        history_df = history_table.replace(updated_df)
        requests_table.append(new_requests_df)
        reports_table.append(new_reports_df)
    return (
        history_df
        if as_of is None
        else filter_as_of(history_df, lit(as_of).cast("timestamp_ntz"))
    )
