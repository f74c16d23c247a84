"""Check that the jobs' physical plans scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from modelyard import plans
from modelyard.cli import JOBS
from modelyard.operators.rows import (
    take_lowest_keys,
    join_skewed_lookup,
    repartition_if_small,
)
from modelyard.plans.prepared import read_scorable_requests
from tests.support import to_records


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def whole_plan_texts(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("feed_schema_changes", "housing_feed"),
        ("feed_quality_by_origin", "housing_feed"),
        ("housing_compare_saved_versions", "housing_blocks"),
        ("confusion_matrix", "served_predictions"),
        ("prediction_drift", "served_predictions"),
        ("shadow_version_comparison", "served_predictions"),
        ("hyperparameter_effects", "tracking_log"),
        ("sweep_missing_runs", "tracking_log"),
        ("request_error_breakdown", "wine_requests"),
        ("wine_version_disagreement", "wine_requests"),
    ],
)
def test_large_table_is_scanned_once_without_cross_joins(spark, small, job, table):
    plan = get_final_plan(JOBS[job](spark, small))
    assert len(re.findall(rf"FileScan parquet .*/{table}\.parquet", plan)) == 1
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_payloads_are_parsed_once_and_dropped_before_shuffle(spark, small):
    plan = get_final_plan(read_scorable_requests(spark, small))
    after_shuffle, before_shuffle = plan.split("Exchange hashpartitioning(request_id")
    assert (
        before_shuffle.count(" AS _plain") == before_shuffle.count(" AS _object") == 1
    )
    assert " Filter " not in before_shuffle.split("Generate")[1]
    assert "payload" not in after_shuffle + before_shuffle.split("Generate")[0]
    assert "SortAggregate" not in plan


def test_requests_are_shuffled_once_for_deduplication_and_feedback_join(
    spark, small, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_final_plan(plans.wine_live_accuracy(spark, small))
    assert plan.count("Exchange hashpartitioning(request_id") == 2


def test_only_small_inputs_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" in get_final_plan(
        repartition_if_small(spark.range(0, 99, 1, 1), "id")
    )
    assert "Exchange" not in get_final_plan(
        repartition_if_small(spark.range(0, 99, 1, cores + 1), "id")
    )


def test_task_filter_is_pushed_down_and_columns_are_pruned(spark, small):
    plan = get_final_plan(plans.regression_metrics(spark, small))
    assert "EqualTo(task,regression)" in plan
    assert "probabilities" not in plan and "served_at" not in plan


def test_top_errors_limit_is_applied_before_shuffle(spark, small):
    plan = get_final_plan(plans.housing_worst_errors(spark, small))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)


def test_lookup_join_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "20",
        }
    )
    skewed_df = spark.range(0, 30_000, 1, 6).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 500) AS key"
    )
    lookup_df = skewed_df.groupBy("key").agg(F.max("id").alias("best"))
    assert "skew=true" in get_final_plan(
        join_skewed_lookup(skewed_df, lookup_df, ["key"])
    )


def test_take_lowest_keys_with_many_duplicates(spark):
    df = spark.range(0, 3_000, 1, 5).selectExpr("IF(id < 2900, id % 2, id) AS key")
    ranked_keys = sorted(
        (row["position"], row["key"])
        for row in to_records(take_lowest_keys(df, "key", 4))
    )
    assert ranked_keys == [(1, 0), (2, 1), (3, 2900), (4, 2901)]
