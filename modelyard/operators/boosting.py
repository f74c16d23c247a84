"""Regularised second-order gradient boosting for binary classification, without subsampling.

Rows are binned once (one byte per value), partitioned evenly across cores and cached with their
log-odds. Each tree level takes one pass, in which Spark aggregates gradient and Hessian histograms
for all settings in a grid at once. Settings that differ only in their number of trees form a
family and share their trees. A fit makes hundreds of passes, so they run on an RDD, which avoids
query planning and returns the sums as one array per task.

Data that fits in a single block needs no distributed aggregation. One task per family then runs
the same steps locally, which avoids scheduling a job per level and produces an identical model.
"""

import math
from collections.abc import Iterable, Iterator, Sequence, Set
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from modelyard.functions.histogram_trees import (
    BLOCK_ROWS,
    BinnedBlock,
    Boosting,
    TreeBuilder,
    trees_to_record_batch,
    concat_binned_chunks,
)
from modelyard.functions.sql_text import quote_identifier
from modelyard.model import BOOSTED, NODE_ARROW_SCHEMA, Model
from modelyard.operators.trees import TrainingSet, check_size
from modelyard.session import ensure_checkpoint_dir

QUANTILE_ROWS = 50_000
BLOCK_VALUES = 2**21
# Small chunks keep partitions balanced, since a pass takes as long as its largest task.
ROWS_PER_CHUNK = 2**10
MAX_BLOCKS_PER_TASK = 64
# Above this many tasks, histograms are partially aggregated on the executors first.
FAN_IN = 32
TREES_PER_CHECKPOINT = 16

AUDIT_SCHEMA = (
    "tree int, node int, feature int, threshold double, left_node int, right_node int, "
    "gain double, leaf_value double, n bigint, cover double"
)
CHUNK_SCHEMA = "bins binary, labels binary"
# Sums over this many rows fit in int64. Larger tables sum the high and low parts separately.
MAX_UNSPLIT_SUM_ROWS = 2**26
SUM_SPLIT_BASE = 2**26

# (bins per feature, labels, log-odds per family)
StoredBlock = tuple[np.ndarray, np.ndarray, Sequence[np.ndarray]]


@dataclass(frozen=True)
class BoostedFit:
    """A fitted model and an ``audit`` table with each node's gain, row count and cover."""

    model: Model
    audit: pa.Table


def _compute_bin_thresholds(train: TrainingSet, max_bins: int) -> np.ndarray:
    """Return ascending quantiles of each feature's distinct values.

    They are computed from a sample of about ``QUANTILE_ROWS`` rows.
    """
    values = array(*map(quote_identifier, train.features))
    n_distinct = train.n_rows
    if n_distinct > QUANTILE_ROWS:
        n_distinct = train.rows.agg(approx_count_distinct(xxhash64(values))).first()[0]
    is_sampled = pmod(xxhash64(values), lit(n_distinct)) < QUANTILE_ROWS
    (sample,) = train.rows.select(when(is_sampled, values)).distinct().toArrow().columns
    distinct_values = map(
        np.unique, pc.list_flatten(sample).to_numpy().reshape(-1, len(train.features)).T
    )
    return np.array(
        [v[np.arange(1, max_bins) * (len(v) - 1) // max_bins] for v in distinct_values]
    )


def _bin_features(
    train: TrainingSet, thresholds: np.ndarray, chunk_rows: int
) -> DataFrame:
    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            *values, labels = (column.to_numpy() for column in batch.columns)
            bins = np.column_stack(list(map(np.searchsorted, thresholds, values)))
            split_points = range(chunk_rows, len(batch), chunk_rows)
            chunks = (
                np.split(column.astype(np.uint8), split_points)
                for column in (bins, labels)
            )
            yield pa.record_batch(
                [[chunk.tobytes() for chunk in column] for column in chunks], names
            )

    names = ["bins", "labels"]
    df = train.rows.select(*map(quote_identifier, (*train.features, train.label)))
    return df.mapInArrow(bin_rows, CHUNK_SCHEMA)


def _boost_single_block(
    train: TrainingSet, families: Sequence[Boosting], thresholds: np.ndarray
) -> Iterator[list[pa.Table]]:
    """Train each family in a single task and yield the list of their audit tables.

    A family is a group of settings that differ only in their number of trees.
    """

    def fit_family(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = pa.Table.from_batches(list(batches)).to_pydict()
        bins, labels = concat_binned_chunks(chunks["bins"], chunks["labels"])
        settings = families[chunks["family"][0]]
        trees = []
        block = BinnedBlock(bins, labels, np.zeros(len(labels)), settings)
        for _ in range(settings.estimators):
            builder = TreeBuilder(settings)
            while len(builder.asked):
                builder.grow(block.histograms(builder.tree, builder.asked))
            block.add_tree(builder.tree)
            trees.append(builder.tree)
        nodes = trees_to_record_batch(trees, thresholds, settings)
        yield nodes.append_column("family", pa.repeat(chunks["family"][0], len(nodes)))

    chunks_df = _bin_features(train, thresholds, ROWS_PER_CHUNK)
    replicated_df = chunks_df.withColumn(
        "family", explode(lit(list(range(len(families)))))
    )
    partitioned_df = replicated_df.repartitionById(len(families), "family")
    nodes = partitioned_df.mapInArrow(
        fit_family, f"{AUDIT_SCHEMA}, family bigint"
    ).toArrow()
    audits = (
        nodes.filter(pc.field("family") == family) for family in range(len(families))
    )
    yield [table.drop_columns("family") for table in audits]


def _rows_per_block(train: TrainingSet) -> int:
    return min(BLOCK_ROWS, max(1, BLOCK_VALUES // len(train.features)))


def _build_blocks(
    train: TrainingSet, thresholds: np.ndarray, n_families: int
) -> RDD[StoredBlock]:
    """Build evenly partitioned blocks with zero log-odds, using every core given enough rows."""
    block_rows = _rows_per_block(train)
    chunk_rows = min(ROWS_PER_CHUNK, block_rows)
    n_blocks = math.ceil(train.n_rows / block_rows)
    n_cores = train.rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        n_blocks, n_cores * math.ceil(n_blocks / (n_cores * MAX_BLOCKS_PER_TASK))
    )

    def merge_chunks(chunks: Iterable[Row]) -> Iterator[StoredBlock]:
        for block_chunks in batched(chunks, block_rows // chunk_rows):
            bins, labels = concat_binned_chunks(*zip(*block_chunks))
            yield bins, labels, np.zeros((n_families, len(labels)))

    return (
        _bin_features(train, thresholds, chunk_rows)
        .repartition(n_tasks)
        .rdd.mapPartitions(merge_chunks)
    )


def _grow_level(
    blocks: RDD[StoredBlock], builders: dict[int, TreeBuilder], n_rows: int
) -> None:
    """Aggregate the requested histograms in one pass and grow each builder's tree by one level."""
    requests = {family: (b.settings, b.tree, b.asked) for family, b in builders.items()}
    split_sums = n_rows > MAX_UNSPLIT_SUM_ROWS

    def compute_histograms(block: StoredBlock) -> np.ndarray:
        bins, labels, margins = block
        histograms = [
            BinnedBlock(bins, labels, margins[family], settings).histograms(tree, nodes)
            for family, (settings, tree, nodes) in requests.items()
        ]
        sums = np.concatenate(histograms, axis=1, dtype=np.int64, casting="unsafe")
        return np.stack(np.divmod(sums, SUM_SPLIT_BASE)) if split_sums else sums

    depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), FAN_IN)))
    sums = blocks.map(compute_histograms).treeReduce(np.add, depth)
    sums = sums[0] * float(SUM_SPLIT_BASE) + sums[1] if split_sums else sums
    end_offsets = np.cumsum([len(builder.asked) for builder in builders.values()])
    for builder, family_sums in zip(
        builders.values(), np.split(sums, end_offsets[:-1], axis=1)
    ):
        builder.grow(np.ascontiguousarray(family_sums, float))


def _update_log_odds(
    blocks: RDD[StoredBlock], builders: dict[int, TreeBuilder]
) -> RDD[StoredBlock]:
    """Add the predictions of the finished trees to each block's log-odds."""
    finished_trees = {
        family: (builder.settings, builder.tree) for family, builder in builders.items()
    }

    def add_trees(stored_block: StoredBlock) -> StoredBlock:
        bins, labels, margins = stored_block
        margins = list(margins)
        for family, (settings, tree) in finished_trees.items():
            block = BinnedBlock(bins, labels, margins[family], settings)
            block.add_tree(tree)
            margins[family] = block.margins
        return bins, labels, margins

    return blocks.map(add_trees)


def _boost_by_level(
    train: TrainingSet,
    families: Sequence[Boosting],
    thresholds: np.ndarray,
    stops: Set[int],
) -> Iterator[list[pa.Table]]:
    """Train level by level, yielding each family's audit table at every tree count in ``stops``.

    A tree's first pass also caches its starting log-odds, so no tree is applied twice.
    """
    ensure_checkpoint_dir(train.rows.sparkSession)
    trees, cached_rdds = [[] for _ in families], []
    blocks = _build_blocks(train, thresholds, len(families))
    try:
        for iteration in range(max(stops)):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if iteration and iteration % TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            builders = {
                i: TreeBuilder(s)
                for i, s in enumerate(families)
                if iteration < s.estimators
            }
            while active := {
                i: builder for i, builder in builders.items() if len(builder.asked)
            }:
                _grow_level(blocks, active, train.n_rows)
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
            for family, builder in builders.items():
                trees[family].append(builder.tree)
            if iteration + 1 in stops:
                yield [
                    pa.table(trees_to_record_batch(t, thresholds, s))
                    for t, s in zip(trees, families)
                ]
            blocks = _update_log_odds(blocks, builders)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _build_boosted_fit(
    audit: pa.Table, features: list[str], settings: Boosting
) -> BoostedFit:
    audit = audit.filter(pc.field("tree") < settings.estimators).combine_chunks()
    check_size(len(audit))
    values = audit["leaf_value"].chunk(0)
    offsets = np.append(0, np.cumsum(values.is_valid())).astype(np.int32)
    leaves = pa.ListArray.from_arrays(
        offsets, values.drop_null(), mask=values.is_null()
    )
    nodes = (
        audit.append_column("leaf", leaves)
        .select(NODE_ARROW_SCHEMA.names)
        .cast(NODE_ARROW_SCHEMA)
    )
    model = Model(BOOSTED, features, nodes=nodes).with_details(params=asdict(settings))
    return BoostedFit(model, audit)


def fit_boosted_grid(
    train: TrainingSet, grid: Sequence[Boosting]
) -> Iterator[dict[int, BoostedFit]]:
    """Fit every setting in ``grid``, yielding groups of fits keyed by grid index as they finish."""
    if train.n_classes != 2:
        raise ValueError(f"Boosting needs two classes, not {train.n_classes}.")
    for max_bins in sorted({settings.max_bins for settings in grid}):
        indices = (
            i for i, settings in enumerate(grid) if settings.max_bins == max_bins
        )
        pending = {i: replace(grid[i], estimators=1) for i in indices}
        largest_by_family = {
            pending[i]: grid[i]
            for i in sorted(pending, key=lambda i: grid[i].estimators)
        }
        boost_by_level = partial(
            _boost_by_level, stops={grid[i].estimators for i in pending}
        )
        boost = (
            _boost_single_block
            if train.n_rows <= _rows_per_block(train)
            else boost_by_level
        )
        for tables in boost(
            train,
            list(largest_by_family.values()),
            _compute_bin_thresholds(train, max_bins),
        ):
            audits = dict(zip(largest_by_family, tables))
            n_trees = {
                family: audit["tree"][-1].as_py() + 1
                for family, audit in audits.items()
            }
            if done := [
                i
                for i, family in pending.items()
                if grid[i].estimators <= n_trees[family]
            ]:
                yield {
                    i: _build_boosted_fit(
                        audits[pending.pop(i)], train.features, grid[i]
                    )
                    for i in done
                }


def fit_boosted(train: TrainingSet, settings: Boosting = Boosting()) -> BoostedFit:
    """Fit boosted trees with logistic loss, starting from zero log-odds. Uses no randomness."""
    (fits,) = fit_boosted_grid(train, [settings])
    return fits[0]
