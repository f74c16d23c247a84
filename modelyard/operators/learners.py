"""A common interface for the model types that can be tuned or retrained."""

import ast
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from modelyard.functions.histogram_trees import Boosting
from modelyard.model import BOOSTED, FOREST, LINEAR, Model
from modelyard.operators.boosting import fit_boosted_grid
from modelyard.operators.least_squares import collect_moments
from modelyard.operators.trees import (
    FirstOrder,
    Forest,
    TrainingSet,
    fit_first_order,
    fit_forests,
)

Params = Mapping[str, int | float]
FitMultiple = Callable[[TrainingSet, Sequence[Any]], Iterator[dict[int, Model]]]


@dataclass(frozen=True)
class LinearSettings:
    """Hyperparameters for least squares on the first ``n_features`` features (0 means all).

    ``l2`` is the ridge penalty: it multiplies the squared weights of the standardised features,
    and the result is added to the mean squared error.
    """

    n_features: int = 0
    l2: float = 0.0

    def __post_init__(self) -> None:
        if min(self.n_features, self.l2) < 0:
            raise ValueError("Neither n_features nor l2 can be negative.")


@dataclass(frozen=True)
class Learner:
    """A training algorithm and its hyperparameters.

    ``settings`` is a dataclass of numeric hyperparameters with defaults, and ``alias`` maps some of
    its fields to their public names. ``fit_multiple`` fits a list of such settings, sharing work
    where possible. It yields batches of models as they finish, keyed by their index in the list.
    """

    name: str
    settings: type
    fit_multiple: FitMultiple
    classifies: bool = True
    alias: Mapping[str, str] = field(default_factory=dict)

    @property
    def defaults(self) -> dict[str, int | float]:
        return {
            self.alias.get(name, name): x for name, x in asdict(self.settings()).items()
        }

    def value_of(self, name: str, value: str | float) -> int | float:
        """Cast ``value`` to the type of the hyperparameter ``name``."""
        if name not in self.defaults:
            raise ValueError(
                f"{self.name!r} has no {name!r}, only {', '.join(self.defaults)}."
            )
        return type(self.defaults[name])(str(value))

    def configured(self, params: Params) -> Any:
        """Build settings from the defaults, overridden by ``params``."""
        overrides = {name: self.value_of(name, value) for name, value in params.items()}
        return self.settings(*(self.defaults | overrides).values())

    def settings_of(self, model: Model) -> Any:
        """Return the model's saved settings, falling back to the defaults with its tree count."""
        if "params" in model.details:
            saved_params = ast.literal_eval(model.details["params"])
            default_params = asdict(self.settings())
            if saved_params.keys() == default_params.keys():
                return self.settings(**saved_params)
        n_trees = len(model.nodes["tree"].unique())
        return self.configured({"estimators": n_trees} if n_trees else {})

    def fit(self, train: TrainingSet, settings: Any) -> Model:
        (models,) = self.fit_multiple(train, [settings])
        return models[0]


def _fit_linear(
    train: TrainingSet, grid: Sequence[LinearSettings]
) -> Iterator[dict[int, Model]]:
    """Compute the moments once and solve every setting in ``grid`` from them."""
    moments = collect_moments(train.rows, [*train.features, train.label])[()]
    models = []
    for settings in grid:
        features = train.features[: settings.n_features or None]
        intercept, weights = moments.solve(len(features), settings.l2)
        model = Model(LINEAR, features, intercept, weights.tolist())
        models.append(model.with_details(params=asdict(settings)))
    yield dict(enumerate(models))


def _fit_boosted(
    train: TrainingSet, grid: Sequence[Boosting]
) -> Iterator[dict[int, Model]]:
    for fits in fit_boosted_grid(train, grid):
        yield {index: fit.model for index, fit in fits.items()}


LEARNERS = {
    learner.name: learner
    for learner in (
        Learner(LINEAR, LinearSettings, _fit_linear, classifies=False),
        Learner(FOREST, Forest, fit_forests, alias={"n_trees": "estimators"}),
        Learner(BOOSTED, Boosting, _fit_boosted),
        Learner("boosted_first_order", FirstOrder, fit_first_order),
    )
}


def get_learner(name: str) -> Learner:
    if name not in LEARNERS:
        raise ValueError(f"There is no learner {name!r}, only {', '.join(LEARNERS)}.")
    return LEARNERS[name]
