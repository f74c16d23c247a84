"""Trainer-independent representation of a fitted model, stored as one row of a model table."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc

from modelyard.functions.tree_scores import TreeEnsemble

LINEAR = "linear"
BOOSTED = "boosted"
FOREST = "forest"

NODE_SCHEMA = (
    "tree int, node int, feature int, threshold double, left_node int, right_node int, "
    "leaf array<double>"
)
NODE_ARROW_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int32(),
        "feature": pa.int32(),
        "threshold": pa.float64(),
    }
    | {
        "left_node": pa.int32(),
        "right_node": pa.int32(),
        "leaf": pa.list_(pa.float64()),
    }
)

# Models are shipped to every scoring task, at about 40 bytes per node. This limit applies both to
# a single fitted model and to all models loaded at once.
MAX_NODES = 5_000_000


class ModelTooLarge(ValueError):
    """Raised when a model or set of models has too many nodes to ship to tasks."""


def nodes_to_arrow(nodes: Iterable[Mapping[str, Any]] = ()) -> pa.Table:
    return pa.Table.from_pylist(list(nodes), NODE_ARROW_SCHEMA)


@dataclass(frozen=True)
class Model:
    """A linear model, a boosted binary classifier or a forest.

    ``nodes`` has one row per tree node; node 0 is the root of each tree. An input row goes to
    ``left_node`` if its value of ``feature_names[feature]`` is at most ``threshold``. A boosted
    leaf holds its contribution to the log-odds of class 1; a forest leaf holds class proportions.
    """

    algorithm: str
    feature_names: list[str]
    intercept: float = 0.0
    coefficients: list[float] = field(default_factory=list)
    nodes: pa.Table = field(default_factory=nodes_to_arrow, repr=False)
    run_id: str | None = None
    model_name: str | None = None
    model_version: str | None = None
    saved_at: datetime | None = None
    details: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def ensemble(self) -> TreeEnsemble:
        is_boosted = self.algorithm == BOOSTED
        return TreeEnsemble(
            self.nodes, is_boosted, self.intercept if is_boosted else 0.0
        )

    def first_trees(self, n_trees: int) -> "Model":
        """Return the boosted model truncated to its first ``n_trees`` trees."""
        return replace(self, nodes=self.nodes.filter(pc.field("tree") < n_trees))

    def with_details(self, **details: object) -> "Model":
        new_details = {name: str(value) for name, value in details.items()}
        return replace(self, details={**self.details, **new_details})
