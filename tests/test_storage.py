"""Tests for output tables, the model store and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from modelyard.model import LINEAR, Model, ModelTooLarge
from modelyard.session import (
    CHECKPOINT_DIR_KEY,
    resolve_output_dir,
    ensure_checkpoint_dir,
)
from modelyard.sources import model_store
from modelyard.sources.inputs import SchemaError, load_dataset
from modelyard.sources.model_store import (
    ModelNotFound,
    ModelStore,
    open_store,
    save_model,
)
from modelyard.sources.tables import MergeOnReadTable, ShardedTable, Table, TableInUse


def ids(df):
    return sorted(row["id"] for row in df.collect())


def make_linear_model(intercept):
    return Model(LINEAR, ["x"], intercept, [2.0])


def test_replace_and_append(spark, out):
    table = Table(spark, out, "id bigint")
    assert not table.exists() and ids(table.read()) == []
    table.append(spark.range(2))
    table.append_records([{"id": 2}])
    assert ids(table.read()) == [0, 1, 2]
    table.replace(spark.range(5, 7))
    table.append(spark.range(1))
    assert ids(Table(spark, out).read()) == [0, 5, 6]


def test_failed_write_is_not_visible(spark, out):
    table = Table(spark, out)
    table.replace(spark.range(3))
    fail_on_last_row = "IF(id = 7, raise_error('made to fail'), id) AS id"
    failing_df = spark.range(0, 8, 1, 4).selectExpr(fail_on_last_row)
    with pytest.raises(Exception, match="made to fail"):
        table.replace(failing_df)
    assert ids(table.read()) == [0, 1, 2]


def test_files_without_success_marker_are_ignored(spark, out):
    table = Table(spark, out)
    table.append(spark.range(1), batch_id=0)
    no_marker_writer = spark.range(50, 60).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{out}/000000000001-batch-{'f' * 32}")
    assert ids(table.read()) == [0]
    table.append(spark.range(1, 2), batch_id=1)
    assert ids(table.read()) == [0, 1]


def test_batch_committed_by_two_writers_is_read_once(spark, out):
    table = Table(spark, out)
    for _ in range(2):
        table.append(spark.range(2), batch_id=0)
    spark.range(2).write.parquet(f"{out}/000000000000-batch-{'0' * 32}")
    assert ids(table.read()) == [0, 1]


def test_replace_groups_preserves_other_groups(spark, out):
    table = Table(spark, out)
    table.replace_groups(spark.range(6).withColumn("week", col("id") % 3), "week")
    table.replace_groups(spark.range(10, 11).withColumn("week", col("id") % 3), "week")
    assert ids(table.read()) == [0, 2, 3, 5, 10]


def test_merge_on_read_compaction_preserves_results(spark, out):
    def merge_counts(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergeOnReadTable(
        spark, out, "id bigint, n bigint", merge_counts, max_commits=3
    )
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(spark.range(batch_id + 1).selectExpr("id", "1L AS n"), batch_id)
    assert dict(table.read().collect()) == {0: 4, 1: 3, 2: 2, 3: 1}
    assert len(table.commits()) == 2


def test_saving_an_existing_version_replaces_it(spark, out):
    store = ModelStore(spark, out)
    original = save_model(make_linear_model(1.0), store, "m", "v2.9")
    save_model(make_linear_model(2.0), store, "m", "v2.10")
    replacement = save_model(make_linear_model(3.0), store, "m", "v2.9")
    assert store.load("m", "v2.9") == replacement
    assert store.load("m").model_version == "v2.10"
    assert [model.intercept for model in store.load_versions("m")] == [3.0, 2.0]
    assert store.run_ids("m")["v2.9"] == replacement.run_id
    assert store.load_run(original.run_id) == original


def test_new_saves_take_precedence_over_preexisting_models(spark, small, out):
    store = ModelStore(spark, out, f"{small}/saved_models.parquet")
    save_model(make_linear_model(7.0), store, "housing", "v1.0")
    assert store.load("housing", "v1.0").intercept == 7.0
    assert store.load("housing") == open_store(spark, small).load("housing", "v2.10")


def test_unknown_and_malformed_versions(spark, small, out):
    with pytest.raises(ModelNotFound, match="v9.9"):
        open_store(spark, small).load("housing", "v9.9")
    with pytest.raises(ModelNotFound, match="nope"):
        open_store(spark, small).load_run("nope")
    with pytest.raises(ValueError, match="vMAJOR.MINOR"):
        save_model(make_linear_model(1.0), ModelStore(spark, out), "m", "latest")
    assert not Path(out).exists()


def test_oversized_models_are_rejected(spark, small, monkeypatch):
    monkeypatch.setattr(model_store, "MAX_NODES", 100)
    with pytest.raises(Exception, match="too large to load"):
        open_store(spark, small).load("wine")


def test_load_dataset_validates_schema(spark, out):
    spark.range(3).selectExpr(
        "id", "int(id) AS x", "'a' AS word", "id AS y"
    ).write.parquet(out)
    assert dict(load_dataset(spark, out, "id", ["x"], "y").dtypes)["x"] == "double"
    with pytest.raises(SchemaError, match="lacks the needed columns z, price"):
        load_dataset(spark, out, "id", ["x", "z"], "price")
    with pytest.raises(SchemaError, match="not numeric: word"):
        load_dataset(spark, out, "id", ["word"], "y")


def test_output_dir_defaults_to_unique_path_in_checkpoint_dir(spark):
    assert resolve_output_dir(spark).startswith(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert resolve_output_dir(spark) != resolve_output_dir(spark)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_versions_over_combined_node_limit_load_individually(spark, small, monkeypatch):
    store = open_store(spark, small)
    max_nodes = max(len(model.nodes) for model in store.load_versions("wine"))
    monkeypatch.setattr(model_store, "MAX_NODES", max_nodes)
    assert store.load("wine", "v1.0").nodes
    with pytest.raises(ModelTooLarge, match="too large"):
        store.load_versions("wine")


def test_load_versions_deduplicates_repeated_saves(spark, out):
    store = ModelStore(spark, out)
    for intercept in range(5):
        save_model(make_linear_model(float(intercept)), store, "m")
    assert [model.intercept for model in store.load_versions("m")] == [4.0]


def test_table_rejects_mixed_streaming_and_batch_writes(spark, tmp_path):
    batch_table, stream_table = (
        Table(spark, str(tmp_path / name)) for name in ("job", "stream")
    )
    batch_table.replace(spark.range(1))
    stream_table.append(spark.range(1), batch_id=0)
    with pytest.raises(TableInUse):
        batch_table.append(spark.range(2), batch_id=0)
    with pytest.raises(TableInUse):
        stream_table.replace(spark.range(2))


def test_sharded_table_prunes_and_compacts_shards(spark, out):
    table = ShardedTable(spark, out, "id bigint", col("id") % 3, max_parts=2)
    for batch_id, new_ids in enumerate([[0, 1, 2], [3], [3], [6], [9, 4]]):
        table.append(spark.createDataFrame(zip(new_ids), "id bigint"), batch_id)
    table.append(spark.range(50), batch_id=4)
    assert ids(table.read()) == [0, 1, 2, 3, 3, 4, 6, 9]
    assert ids(table.read([1, 7])) == [1, 4]
    shard_dirs = {Path(name).parent for name in table.read([0]).inputFiles()}
    assert len(shard_dirs) <= 2 and {shard_dir.name for shard_dir in shard_dirs} == {
        "shard=0"
    }
