"""Text file readers with line numbers that are independent of how Spark splits the files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)

from modelyard.operators.rows import broadcast_if_small
from modelyard.session import checkpoint_dataframe
from modelyard.sources.inputs import ALL_FILES_OPTIONS, SOURCE_FILE_COLUMN


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        col("_metadata.file_path").alias(SOURCE_FILE_COLUMN),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("_metadata.file_block_start").alias("piece"),
        col("value").alias("line"),
    )


def stream_lines(
    spark: SparkSession, input_dir: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream lines from files in ``input_dir``. Pass each micro-batch to ``with_line_numbers``."""
    reader = spark.readStream.options(**ALL_FILES_OPTIONS, **options)
    return _with_file_metadata(reader.text(input_dir, lineSep="\n"))


def read_lines(
    spark: SparkSession, input_dir: str, with_numbers: bool = True
) -> DataFrame:
    """Read each ``line`` of the files in ``input_dir`` with its source file and ``line_number``.

    Numbering is optional because it requires a checkpoint of all lines and an extra pass.
    """
    lines = _with_file_metadata(spark.read.text(input_dir, lineSep="\n"))
    return with_line_numbers(checkpoint_dataframe(lines)) if with_numbers else lines


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line_number`` within each file. Only per-split counts are shuffled.

    ``lines`` is read twice, so its partitioning must be stable, as in a micro-batch or checkpoint.
    """
    indexed = lines.withColumn("place", monotonically_increasing_id())
    split_keys = [SOURCE_FILE_COLUMN, "piece"]
    split_stats = indexed.groupBy(split_keys).agg(
        count("*").alias("n"), F.max("place").alias("last")
    )
    running_count = F.sum("n").over(
        Window.partitionBy(SOURCE_FILE_COLUMN).orderBy("piece")
    )
    offsets = split_stats.select(
        *split_keys, (running_count - col("last")).alias("shift")
    )
    numbered = indexed.join(broadcast_if_small(offsets), split_keys).selectExpr(
        "*", "place + shift AS line_number"
    )
    return numbered.drop("piece", "place", "shift")


def file_name() -> Column:
    """Return the URL-decoded base name of a line's source file."""
    encoded_name = substring_index(SOURCE_FILE_COLUMN, "/", -1)
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))


def line_id() -> Column:
    """Return a deterministic 64-bit ID hashed from the file name and line number."""
    return xxhash64(file_name(), "line_number")
