"""Hyperparameters for the gradient-boosted trees and the search space for tuning them."""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

SEED = 42
NUM_TRIALS = 30
# Maximum number of bins per feature when searching for splits.
MAX_BINS = 256


@dataclass(frozen=True)
class Hyperparameters:
    """A hyperparameter configuration. The defaults give a small model for jobs that skip tuning.

    Attributes:
        learning_rate: Fraction of the residual error corrected by each tree after the first.
        row_share: Fraction of rows sampled for each tree.
        feature_share: Fraction of features considered at each split.
    """

    trees: int = 10
    learning_rate: float = 0.3
    max_depth: int = 4
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 20


SearchSpace = Mapping[str, Sequence[float]]

# Candidate values for each hyperparameter during tuning.
SEARCH_SPACE: SearchSpace = {
    "trees": (100, 200, 300, 500),
    "learning_rate": (0.01, 0.05, 0.1, 0.2),
    "max_depth": (3, 4, 5, 6, 8),
    "row_share": (0.6, 0.7, 0.8, 1.0),
    "feature_share": (0.6, 0.7, 0.8, 1.0),
    "min_leaf_rows": (1, 3, 5),
}


def sample_hyperparameters(
    search_space: SearchSpace = SEARCH_SPACE,
    num_trials: int = NUM_TRIALS,
    seed: int = SEED,
) -> list[Hyperparameters]:
    """Sample ``num_trials`` configurations without replacement, or the whole grid if it is smaller."""
    grid = list(product(*search_space.values()))
    samples = random.Random(seed).sample(grid, min(num_trials, len(grid)))
    return [
        Hyperparameters(**dict(zip(search_space, values, strict=True)))
        for values in samples
    ]
