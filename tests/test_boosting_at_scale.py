"""Test the cost of boosting on a table with many blocks, and that the model is unchanged."""

import uuid
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from modelyard.datasets import Dataset
from modelyard.functions import histogram_trees
from modelyard.functions.histogram_trees import (
    SCALE,
    BinnedBlock,
    Boosting,
    TreeBuilder,
)
from modelyard.operators import boosting
from modelyard.operators.boosting import fit_boosted_grid

N_ROWS = 2_000
NOISE_DATASET = Dataset("noise", "noise", "id", ("a", "b", "c"), "label", n_classes=2)


@pytest.fixture
def many_blocks(monkeypatch):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 100)


@pytest.mark.parametrize("n_features", [1, 4, 5])
def test_full_block_histograms_aggregate_features_in_pairs(n_features, monkeypatch):
    rng, pair_counts = np.random.default_rng(0), []
    bins = rng.integers(0, 8, (n_features, N_ROWS), np.uint8)
    labels = rng.integers(0, 2, N_ROWS, np.uint8)
    params = Boosting(max_bins=8)

    def add_up_spy(slot, feature_bins, *args, original=histogram_trees._add_up):
        pair_counts.append(len(feature_bins))
        return original(slot, feature_bins, *args)

    monkeypatch.setattr(histogram_trees, "_add_up", add_up_spy)
    builder = TreeBuilder(params)
    histograms = BinnedBlock(bins, labels, np.zeros(N_ROWS), params).histograms(
        builder.tree, builder.asked
    )
    weights = (0.5 - labels) * SCALE, np.full(N_ROWS, SCALE / 4), None
    assert histograms[:, 0].tolist() == [
        [np.bincount(feature_bins, w).tolist() for feature_bins in bins]
        for w in weights
    ]
    assert pair_counts == [(n_features + 1) // 2]
