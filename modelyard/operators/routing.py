"""Process any number of versions of a model by loading them in bounded batches."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, lit

from modelyard.model import MAX_NODES, Model
from modelyard.operators.scoring import model_index_as_of, predict_routed
from modelyard.session import checkpoint_dataframe
from modelyard.sources.model_store import ModelStore, SavedModelRef

# Cap the batch size, since each version in a batch adds an expression to the query plan.
VERSIONS_PER_TURN = 256


def map_version_batches(
    store: ModelStore,
    name: str,
    func: Callable[[list[Model]], DataFrame],
    overlap: bool = False,
) -> DataFrame:
    """Apply ``func`` to batches of a model's versions, in ascending order, and union the results.

    Each batch's result is checkpointed before the next batch is loaded. With ``overlap``, each
    batch starts with the last version of the previous one.
    """
    model_refs = store.versions(name)
    batches = list(_batch_versions_by_size(model_refs, range(len(model_refs))))
    if len(batches) <= 1:
        return func(store.load_saves(name, model_refs))
    results, models = [], []
    for batch in batches:
        models = models[-1:] if overlap else []
        models += store.load_saves(name, [model_refs[index] for index in batch])
        results.append(checkpoint_dataframe(func(models)))
    return reduce(DataFrame.union, results)


class VersionRouter:
    """Routes rows by timestamp across any number of stored versions of one classifier.

    Only the versions that a batch is routed to are loaded, and they are cached for the next batch.
    """

    def __init__(self, store: ModelStore, name: str):
        self.store, self.name = store, name
        self._loaded: dict[SavedModelRef, Model] = {}

    def predict(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add ``used_version``, ``prediction`` and ``probabilities``; null before the first save.

        ``df`` is read more than once, so cache it if it is expensive to compute.
        """
        model_refs = self.store.versions(self.name)
        model_index = coalesce(model_index_as_of(model_refs, time_col), lit(-1))
        required_indices = sorted(
            row[0] for row in df.select(model_index).distinct().collect()
        )
        batches = list(
            _batch_versions_by_size(model_refs, [i for i in required_indices if i >= 0])
        ) or [[]]

        def score_batch(batch: list[int], subset_df: DataFrame) -> DataFrame:
            index_in_batch = (
                array_position(lit(batch).cast("array<int>"), model_index).cast("int")
                - 1
            )
            return predict_routed(
                self._load([model_refs[i] for i in batch]), index_in_batch, subset_df
            )

        if len(batches) == 1:
            return score_batch(batches[0], df)
        # The backlog spans too many models to load at once, so score and checkpoint batch by batch.
        scored_dfs = (
            score_batch(batch, df.where(model_index.isin(batch))) for batch in batches
        )
        return reduce(
            DataFrame.union,
            map(checkpoint_dataframe, scored_dfs),
            score_batch([], df.where(model_index < 0)),
        )

    def _load(self, model_refs: Sequence[SavedModelRef]) -> list[Model]:
        self._loaded = {
            ref: self._loaded[ref] for ref in model_refs if ref in self._loaded
        }
        missing = [ref for ref in model_refs if ref not in self._loaded]
        if missing:
            self._loaded.update(zip(missing, self.store.load_saves(self.name, missing)))
        return [self._loaded[ref] for ref in model_refs]


def _batch_versions_by_size(
    model_refs: Sequence[SavedModelRef], indices: Sequence[int]
) -> Iterator[list[int]]:
    batch, n_nodes = [], 0
    for index in indices:
        n_nodes += model_refs[index].n_nodes
        if batch and (n_nodes > MAX_NODES or len(batch) == VERSIONS_PER_TURN):
            yield batch
            batch, n_nodes = [], model_refs[index].n_nodes
        batch.append(index)
    if batch:
        yield batch
