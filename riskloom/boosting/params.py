"""Boosting hyperparameters, the two presets, and parameter grids for tuning."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class BoostParams:
    """Second-order boosting with logistic loss (Friedman 2001; Chen and Guestrin 2016).

    ``patience`` is the number of rounds allowed without a better validation AUC; None disables
    early stopping. ``l2`` regularizes leaf values. Each child needs a Hessian sum of at least
    ``min_child_weight`` and at least ``min_leaf_rows`` rows. Features are subsampled per tree, and
    again from that subset per level. With ``max_leaves`` set, the highest-gain splits take priority.
    """

    max_rounds: int = 3000
    patience: int | None = 500
    learning_rate: float = 0.01
    max_depth: int = 5
    max_leaves: int | None = None
    max_bin: int = 60
    l2: float = 2.0
    min_child_weight: float = 3.0
    min_leaf_rows: int = 0
    tree_feature_share: float = 0.7
    level_feature_share: float = 0.7
    seed: int = 1000

    def __post_init__(self):
        checks = {
            "max_rounds and max_depth must be positive": min(
                self.max_rounds, self.max_depth
            )
            > 0,
            "patience must be positive or None": self.patience is None
            or self.patience > 0,
            "max_leaves must be above 1 or None": self.max_leaves is None
            or self.max_leaves > 1,
            "learning_rate must be positive": self.learning_rate > 0,
            "max_bin must be from 2 to 255": 2 <= self.max_bin <= 255,
            "l2 must not be negative": self.l2 >= 0,
            "min_child_weight must not be negative": self.min_child_weight >= 0,
            "tree_feature_share must be above 0 and at most 1": 0
            < self.tree_feature_share
            <= 1,
            "level_feature_share must be above 0 and at most 1": 0
            < self.level_feature_share
            <= 1,
        }
        if errors := [message for message, is_valid in checks.items() if not is_valid]:
            raise ValueError("; ".join(errors))


MAIN_PARAMS = BoostParams()

# Coarser bins and larger leaves.
ALTERNATIVE_PARAMS = BoostParams(
    max_rounds=1000,
    max_leaves=32,
    max_bin=50,
    l2=0.0,
    min_leaf_rows=50,
    tree_feature_share=1.0,
    level_feature_share=1.0,
)

# Default search space for hyperparameter tuning.
PARAM_GRID_AXES = {
    "max_bin": (60, 70, 80),
    "learning_rate": (0.008, 0.01, 0.013),
    "l2": (0.8, 1.0, 1.5, 2.0),
}
# Starting point of the search: max_bin=70, learning_rate=0.01, l2=2.
DEFAULT_GRID_ID = 20


def build_param_grid(axes: Mapping[str, Sequence]) -> dict[int, dict]:
    """Return the Cartesian product of ``axes``, numbered from 1. The last axis varies fastest."""
    combinations = (dict(zip(axes, values)) for values in product(*axes.values()))
    return dict(enumerate(combinations, start=1))


@dataclass(frozen=True)
class FitSpec:
    """Training spec for one model. ``rows`` and ``held_out`` are SQL predicates on the training table.

    Of the labelled rows matching ``rows``, those matching ``held_out`` form the validation set and
    the rest form the training set.
    """

    params: BoostParams
    features: tuple[str, ...]
    held_out: str = "false"
    rows: str = "true"
