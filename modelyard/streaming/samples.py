"""Streaming train/test split of labelled samples."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.datasets import SEED, TEST_FRACTION, WINE
from modelyard.operators.split import assign_split_by_hash
from modelyard.session import resolve_output_dir
from modelyard.streaming.runner import TriggerConfig, run_stream


def stream_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each wine sample to ``samples/split=train`` or ``samples/split=test``.

    The split is assigned by hashing the id, so it stays stable as the table grows. The output uses
    Spark's built-in file sink: read ``samples`` as Parquet.
    """
    folder = resolve_output_dir(spark, output_dir)
    samples = pacing.read(spark, data_dir, WINE.table)
    with_split = samples.withColumn(
        "split", assign_split_by_hash(WINE.key, test_fraction, seed)
    )
    writer = with_split.writeStream.format("parquet").partitionBy("split")
    run_stream(spark, writer.option("path", f"{folder}/samples"), folder, pacing)
    stored = spark.read.schema(with_split.schema).parquet(f"{folder}/samples")
    return stored.select(WINE.key, WINE.label, "split")
