"""Definitions of the three training datasets, with split settings and model quality thresholds."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

TEST_FRACTION = 0.2
SEED = 42
MIN_ACCURACY = 0.70
MIN_R2 = 0.5


@dataclass(frozen=True)
class Dataset:
    """A labelled table and the name of the model that is trained on it."""

    model_name: str
    table: str
    key: str
    features: tuple[str, ...]
    label: str
    n_classes: int | None = None
    has_copies: bool = False

    @property
    def fields(self) -> tuple[str, ...]:
        return (*self.features, self.label)

    def first(self, k: int) -> "Dataset":
        """Return a copy of this dataset with only its first ``k`` features."""
        return self.with_features(self.features[:k])

    def with_features(self, features: Sequence[str]) -> "Dataset":
        return replace(self, features=tuple(features))


HOUSING = Dataset(
    model_name="housing",
    table="housing_blocks",
    key="block_id",
    features=(
        "med_inc",
        "house_age",
        "ave_rooms",
        "ave_bedrms",
        "population",
        "ave_occup",
        "latitude",
        "longitude",
    ),
    label="target_price",
    has_copies=True,
)

TUMOR = Dataset(
    model_name="tumor",
    table="tumor_samples",
    key="sample_id",
    features=tuple(f"f{i:02d}" for i in range(30)),
    label="label",
    n_classes=2,
)

ALL_WINE = Dataset(
    model_name="wine",
    table="wine_samples",
    key="sample_id",
    features=(
        "alcohol",
        "malic_acid",
        "ash",
        "alcalinity_of_ash",
        "magnesium",
        "total_phenols",
        "flavanoids",
        "nonflavanoid_phenols",
        "proanthocyanins",
        "color_intensity",
        "hue",
        "od_ratio",
        "proline",
    ),
    label="label",
    n_classes=3,
)

# Prediction requests contain only the first four wine features.
WINE = ALL_WINE.first(4)
