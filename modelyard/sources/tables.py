"""Output tables with atomic commits and idempotent writes.

A table is a directory of commits. Each commit is a regular Spark output directory that becomes
visible once Spark writes its ``_SUCCESS`` marker. Files are never overwritten, moved or deleted, so
the guarantees also hold on object stores, and readers ignore interrupted writes.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, xxhash64
from pyspark.sql.types import StructType

from modelyard.session import (
    to_arrow_table,
    to_struct_type,
    checkpoint_dataframe,
    create_local_dataframe,
)
from modelyard.sources import files

# Commit types: "whole" is a full snapshot, "added" is an append, and "batch" is a streaming append.
# Batch commits are numbered by micro-batch ID and deduplicated on that ID when read.
WHOLE, ADDED, BATCH = "whole", "added", "batch"
COMMIT_NAME_PATTERN = re.compile(
    rf"([0-9]{{12}})-({WHOLE}|{ADDED}|{BATCH})-[0-9a-f]{{32}}"
)
SUCCESS_MARKER = "_SUCCESS"

# Batch IDs are only unique within a streaming query, so a marker file records the owning query.
OWNER_PREFIX = "_batches-of-"
STREAM_ID_PROPERTY = "sql.streaming.queryId"

CombineFn = Callable[[DataFrame], DataFrame]


class TableInUse(ValueError):
    """The table is owned by another writer, whose commits would conflict with this writer's."""


class Commit(NamedTuple):
    number: int
    kind: str
    folder: str


class Table:
    """A table stored at ``path``. If ``schema`` is set, it reads as empty before the first commit.

    Multiple batch jobs may append to a table, but only one should replace it at a time. A table
    written by a streaming query rejects all other writers with ``TableInUse``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = None if schema is None else to_struct_type(schema)
        self.file_format = file_format
        self._known_complete: set[Commit] = set()

    def commits(self) -> list[Commit]:
        """Return the commits that make up the current table state, newest first."""
        active_commits: list[Commit] = []
        for commit in self._attempts():
            is_duplicate = (
                commit.kind == BATCH
                and active_commits
                and active_commits[-1].number == commit.number
            )
            if not is_duplicate and self._is_complete(commit):
                active_commits.append(commit)
                if commit.kind == WHOLE:
                    break
        return active_commits

    def next_number(self) -> int:
        return next((c.number + 1 for c in self._attempts() if self._is_complete(c)), 0)

    def exists(self) -> bool:
        return self.next_number() > 0

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the calling stream has committed this batch. Batch jobs pass None."""
        self._claim(is_stream=batch_id is not None)
        return batch_id is not None and batch_id < self.next_number()

    def read(self) -> DataFrame:
        return self._read(self.commits())

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._read(
            [commit for commit in self.commits() if commit.number == batch_id]
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, skipping micro-batches that are already committed."""
        if self.has_batch(batch_id):
            return
        if batch_id is None:
            self._write(df, self.next_number(), ADDED)
        else:
            self._write(df, batch_id, BATCH)

    def append_records(self, records: Iterable[Mapping[str, Any]] | pa.Table) -> None:
        """Append a few records, such as a model or a decision, without launching a Spark job."""
        self._claim(is_stream=False)
        commit_dir = self._new_folder(self.next_number(), ADDED)
        arrow_table = (
            records
            if isinstance(records, pa.Table)
            else to_arrow_table(records, self.schema)
        )
        files.create(
            self.spark,
            f"{commit_dir}/part-0.parquet",
            files.to_parquet_bytes(arrow_table),
        )
        files.create(self.spark, f"{commit_dir}/{SUCCESS_MARKER}")

    def replace(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Commit ``df`` as a full snapshot and return the stored rows."""
        if self.has_batch(batch_id):
            return self.read()
        commit_number = self.next_number() if batch_id is None else batch_id
        return self._read([self._write(df, commit_number, WHOLE, partition_by)])

    def merge(
        self, df: DataFrame, combine: CombineFn, batch_id: int | None = None
    ) -> DataFrame:
        """Union ``df`` with the table, apply ``combine`` and overwrite. Meant for small tables."""
        if self.exists():
            df = df.unionByName(self.read().select(df.columns))
        return self.replace(combine(df), batch_id)

    def replace_groups(self, df: DataFrame, *keys: str) -> DataFrame:
        """Overwrite the groups present in ``df``, such as weeks, and keep all other groups."""
        # The new rows are used twice, so checkpoint them to avoid recomputation.
        df = checkpoint_dataframe(df) if self.exists() else df
        return self.replace(self.with_other_groups(df, *keys))

    def with_other_groups(self, df: DataFrame, *keys: str) -> DataFrame:
        """Union ``df`` with the stored rows whose keys do not appear in ``df``."""
        if not self.exists():
            return df
        unmatched_df = self.read().join(df, list(keys), "left_anti")
        return df.unionByName(unmatched_df.select(df.columns))

    def _claim(self, is_stream: bool) -> None:
        query_id = (
            self.spark.sparkContext.getLocalProperty(STREAM_ID_PROPERTY) or "a-loop"
        )
        expected_owners = [f"{OWNER_PREFIX}{query_id}"] if is_stream else []
        owners = [
            n
            for n in files.list_folder(self.spark, self.path)
            if n.startswith(OWNER_PREFIX)
        ]
        if owners == expected_owners:
            return
        if owners or self.exists():
            raise TableInUse(
                f"Another job writes {self.path}. Give this one a folder of its own."
            )
        files.create(self.spark, f"{self.path}/{expected_owners[0]}")

    def _attempts(self) -> list[Commit]:
        matches = filter(
            None,
            map(
                COMMIT_NAME_PATTERN.fullmatch, files.list_folder(self.spark, self.path)
            ),
        )
        attempts = [Commit(int(m[1]), m[2], f"{self.path}/{m[0]}") for m in matches]
        return sorted(
            attempts, key=lambda c: (c.number, c.kind == WHOLE, c.folder), reverse=True
        )

    def _is_complete(self, commit: Commit) -> bool:
        if commit in self._known_complete or files.exists(
            self.spark, f"{commit.folder}/{SUCCESS_MARKER}"
        ):
            self._known_complete.add(commit)
        return commit in self._known_complete

    def _new_folder(self, commit_number: int, kind: str) -> str:
        return f"{self.path}/{commit_number:012d}-{kind}-{uuid.uuid4().hex}"

    def _write(
        self,
        df: DataFrame,
        commit_number: int,
        kind: str,
        partition_by: Sequence[str] = (),
    ) -> Commit:
        if self.schema is None:
            self.schema = df.schema
        commit = Commit(commit_number, kind, self._new_folder(commit_number, kind))
        columns = dict.fromkeys([*self.schema.names, *partition_by])
        writer = df.select(*columns).write.format(self.file_format)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(commit.folder, partitionBy=list(partition_by) or None)
        return commit

    def _read(self, commits: Sequence[Commit]) -> DataFrame:
        return self._read_folders([commit.folder for commit in commits])

    def _read_folders(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.format(self.file_format)
        if self.schema is None:
            if not folders:
                raise FileNotFoundError(
                    f"Nothing has been written to the table {self.path}."
                )
            return reader.load(folders)
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema)
        return reader.schema(self.schema).load(folders).select(self.schema.names)


class MergeOnReadTable(Table):
    """A large keyed table that supports streaming upserts without a full rewrite per batch.

    Each batch appends one partial row per key. ``fold`` merges rows with the same key and must be
    associative and commutative. It is applied on read, and the table is compacted every
    ``max_commits`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: CombineFn,
        max_commits: int = 32,
    ):
        super().__init__(spark, path, schema)
        self.fold = fold
        self.max_commits = max_commits

    def read(self, key_filter: CombineFn = lambda df: df) -> DataFrame:
        """Return one row per key, applying ``key_filter`` before rows are merged."""
        commits = self.commits()
        df = key_filter(self._read(commits))
        return self.fold(df) if len(commits) > 1 else df

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        self.append(self.fold(df), batch_id)
        if len(self.commits()) >= self.max_commits:
            self._write(self.read(), batch_id, WHOLE)


class ShardedTable(Table):
    """A streaming table that is sharded, e.g. by day, so a batch reads only the affected shards.

    ``shard`` is an integer expression evaluated per row, and each commit is partitioned by it. Once
    a shard spans ``max_parts`` commits, the next commit compacts it using ``fold``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        shard: Column,
        fold: CombineFn = lambda df: df,
        max_parts: int = 8,
    ):
        super().__init__(spark, path, schema)
        self.shard = coalesce(shard.cast("long"), lit(0))
        self.fold = fold
        self.max_parts = max_parts
        self._contents: dict[Commit, list[tuple[int, bool, str]]] = {}

    def shards_of(self, batch_id: int) -> list[int]:
        """Return the IDs of the shards written by a batch."""
        commits = (commit for commit in self.commits() if commit.number == batch_id)
        return sorted(shard for commit in commits for shard, _, _ in self._list(commit))

    def read(self, shards: Iterable[int] | None = None) -> DataFrame:
        """Read the given shards (all by default) without opening any other shard's files."""
        parts = self._parts()
        selected_parts = [
            parts.get(shard, []) for shard in set(parts if shards is None else shards)
        ]
        df = self._read_folders(
            [folder for folders in selected_parts for folder in folders]
        )
        return (
            self.fold(df) if any(len(folders) > 1 for folders in selected_parts) else df
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. ``df`` is evaluated twice, so cache it if expensive."""
        if self.has_batch(batch_id):
            return
        shards_to_compact = [
            shard
            for shard, parts in self._parts().items()
            if len(parts) >= self.max_parts
        ]
        df = df.select(self.schema.names)
        df = self.fold(
            df.union(self.read(shards_to_compact)) if shards_to_compact else df
        )
        sharded_df = df.withColumns(
            {"shard": self.shard, "whole": self.shard.isin(shards_to_compact)}
        )
        # Range partitioning by shard and hash limits the file count but still splits skewed shards.
        repartitioned_df = sharded_df.repartitionByRange(
            "shard", xxhash64(*self.schema.names)
        )
        self._write(repartitioned_df, batch_id, BATCH, ["whole", "shard"])

    def _list(self, commit: Commit) -> list[tuple[int, bool, str]]:
        if commit not in self._contents:
            self._contents[commit] = [
                (
                    int(name.removeprefix("shard=")),
                    snapshot_flag == "true",
                    f"{folder}/{name}",
                )
                for snapshot_flag in ("true", "false")
                for folder in [f"{commit.folder}/whole={snapshot_flag}"]
                for name in files.list_folder(self.spark, folder)
            ]
        return self._contents[commit]

    def _parts(self) -> dict[int, list[str]]:
        parts = defaultdict(list)
        for commit in reversed(self.commits()):
            for shard, is_snapshot, folder in self._list(commit):
                parts[shard] = [folder] if is_snapshot else [*parts[shard], folder]
        return parts
