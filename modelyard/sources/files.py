"""File operations using the Hadoop FileSystem API, to support any path Spark can read."""

import uuid
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Streaming tables have one entry per micro-batch, so fetch all paths in a single Py4J call.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return [path.rpartition("/")[2] for path in listing.splitlines()]


def create(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a new file, creating parent directories as needed. Fails if the file exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, folder: str, target: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"{folder} could not be moved to {target}.")


def create_folder_atomically(
    spark: SparkSession, folder: str, contents: Mapping[str, bytes]
) -> bool:
    """Atomically create ``folder`` with its files. Returns True for exactly one concurrent caller.

    Files are written to a hidden staging directory, which is then renamed. This requires a file
    system with atomic renames, such as HDFS or POSIX. If the target exists, the rename nests the
    staging directory inside it, where readers ignore it, so a marker file shows who succeeded.
    """
    token = f"_claim-{uuid.uuid4().hex}"
    staging_dir = f"{folder.rpartition('/')[0]}/{token}"
    for name, content in {**contents, f"{token}-won": b""}.items():
        create(spark, f"{staging_dir}/{name}", content)
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
    fs.rename(hadoop_path, _resolve_hadoop_path(spark, folder)[1])
    if not exists(spark, folder):
        raise OSError(f"{staging_dir} could not be moved to {folder}.")
    return exists(spark, f"{folder}/{token}-won")


def to_parquet_bytes(columns: pa.Table | Mapping[str, list]) -> bytes:
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue().to_pybytes()
