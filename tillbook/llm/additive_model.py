"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions",
KDD 2013. Shallow trees are fitted to each term in round-robin order and summed into one lookup
table per term. A row's log-odds are the intercept plus one entry from each table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from tillbook.llm.logistic import sigmoid

# L2 regularisation added to each leaf's Hessian, to shrink leaves with few samples towards zero.
_LEAF_PENALTY = 2.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for binning, the number of interaction terms and the boosting schedule."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 60
    learning_rate: float = 0.08


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds contributions for a feature or pair, with one binned axis each."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bin_indices = [
            edges.searchsorted(feature_matrix[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive lookup-table terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        contributions = (
            term.table.take(term.cells(feature_matrix)) for term in self.terms
        )
        return sigmoid(sum(contributions, np.full(len(feature_matrix), self.intercept)))


def fit_additive_model(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a main effect per feature, then the pairwise interactions that best explain the residuals.

    With no training examples, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    feature_indices = range(feature_matrix.shape[1])

    def build_histograms(term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the residuals and log-loss Hessians per cell."""
        predictions = sigmoid(log_odds)
        gradient_stats = labels - predictions, predictions * (1 - predictions)
        sums = [
            np.bincount(cells, weights, term.table.size) for weights in gradient_stats
        ]
        return np.reshape(sums, (2, *term.table.shape))

    def boost(
        terms: Sequence[Term], fit_tree: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        term_cells = [(term, term.cells(feature_matrix)) for term in terms]
        for term, cells in term_cells * config.cycles:
            update = config.learning_rate * fit_tree(build_histograms(term, cells))
            term.table[...] += update
            log_odds[...] += update.take(cells)

    main_effects = _init_terms(
        feature_matrix, list(combinations(feature_indices, 1)), config.bins
    )
    boost(main_effects, _fit_main_effect_tree)
    interactions = _init_terms(
        feature_matrix, list(combinations(feature_indices, 2)), config.pair_bins
    )
    interactions.sort(
        key=lambda term: -_gain(
            _quadrant_sums(build_histograms(term, term.cells(feature_matrix)))
        ).max()
    )
    boost(interactions[: config.pairs], _fit_interaction_tree)
    return AdditiveModel(intercept, (*main_effects, *interactions[: config.pairs]))


def _init_terms(
    feature_matrix: np.ndarray, feature_groups: Sequence[tuple[int, ...]], max_bins: int
) -> list[Term]:
    edges = [_bin_edges(column, max_bins) for column in feature_matrix.T]
    return [
        Term(
            group,
            tuple(edges[f] for f in group),
            np.zeros([len(edges[f]) + 1 for f in group]),
        )
        for group in feature_groups
    ]


def _bin_edges(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges midway between observed values.

    A quarter of the edges are placed in the widest gaps and the rest at quantiles.
    """
    unique_values = np.unique(column)
    quantile_levels = np.linspace(0, 1, max_bins - max_bins // 4 + 1)[1:-1]
    quantile_indices = unique_values.searchsorted(
        np.quantile(column, quantile_levels, method="lower")
    )
    split_indices = np.union1d(
        quantile_indices,
        np.argsort(-np.diff(unique_values), kind="stable")[: max_bins // 4],
    )
    split_indices = split_indices[split_indices < len(unique_values) - 1]
    return (unique_values[split_indices] + unique_values[split_indices + 1]) / 2


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _LEAF_PENALTY)


def _gain(leaves: Sequence[np.ndarray]) -> np.ndarray:
    return sum(sums[0] * _leaf_value(sums) for sums in leaves)


def _fit_main_effect_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best tree with two splits on one feature and return it as a lookup table."""
    prefix_sums = np.pad(sums.cumsum(axis=1), ((0, 0), (1, 0)))
    low, high = np.triu_indices(prefix_sums.shape[1])
    leaves = (
        prefix_sums[:, low],
        prefix_sums[:, high] - prefix_sums[:, low],
        prefix_sums[:, -1:] - prefix_sums[:, high],
    )
    best_split = _gain(leaves).argmax()
    table = np.empty(sums.shape[1])
    for (start, end), leaf in zip(
        pairwise((0, low[best_split], high[best_split], None)), leaves
    ):
        table[start:end] = _leaf_value(leaf[:, best_split])
    return table


def _quadrant_sums(sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the four quadrant sums, in row-major order, for a split after each row and column."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return top_left, top - top_left, left - top_left, total - top - left + top_left


def _fit_interaction_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return it as a lookup table."""
    leaves = _quadrant_sums(sums)
    split_row, split_column = np.unravel_index(_gain(leaves).argmax(), sums.shape[1:])
    rows, columns = np.indices(sums.shape[1:])
    leaf_values = np.array(
        [_leaf_value(leaf[:, split_row, split_column]) for leaf in leaves]
    )
    return leaf_values[2 * (rows > split_row) + (columns > split_column)]
