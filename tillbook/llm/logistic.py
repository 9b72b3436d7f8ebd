"""Logistic regression on a sparse matrix of bounded size."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np

from tillbook.llm.batches import find_run_starts

_MAX_NEWTON_STEPS = 25
_MAX_SOLVER_STEPS = 50
_TOLERANCE = 1e-2
_NUM_THREADS = 4
# Up to this many entries, the threading overhead outweighs the speedup.
_PARALLEL_THRESHOLD = 500_000


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 1 / (1 + np.exp(-np.clip(log_odds, -700, 700)))


@dataclass(frozen=True)
class _Block:
    """A CSR-style block of matrix entries, 8 bytes each. Row `rows[i]` begins at `starts[i]`."""

    rows: np.ndarray
    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> "_Block":
        order = np.argsort(rows, kind="stable")
        starts = find_run_starts(rows[order])
        columns = columns.astype(np.int32)
        values = values.astype(np.float32)
        return cls(rows[order[starts]], starts, columns[order], values[order])

    @cached_property
    def transposed(self) -> "_Block":
        rows = self.rows.repeat(np.diff(self.starts, append=len(self.values)))
        return _Block.of(self.columns, rows, self.values)

    def times(self, vector: np.ndarray) -> np.ndarray:
        products = vector.take(self.columns)
        products *= self.values
        return np.add.reduceat(products, self.starts)


class Sparse:
    """A sparse matrix built from its non-zero entries.

    Entries are stored in blocks, which are shared with derived matrices. Multiplication needs
    working memory for one block per thread.
    """

    def __init__(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ) -> None:
        self._blocks = [_Block.of(rows, columns, values)]
        self.shape = shape

    @classmethod
    def _of_blocks(cls, blocks: Iterable[_Block], shape: tuple[int, int]) -> "Sparse":
        matrix = cls.__new__(cls)
        matrix._blocks, matrix.shape = list(blocks), shape
        return matrix

    @classmethod
    def stacked(cls, matrices: Iterable["Sparse"], num_cols: int) -> "Sparse":
        """Vertically stack matrices that each have `num_cols` columns."""
        blocks, num_rows = [], 0
        for matrix in matrices:
            blocks += [
                replace(block, rows=block.rows + num_rows) for block in matrix._blocks
            ]
            num_rows += matrix.shape[0]
        return cls._of_blocks(blocks, (num_rows, num_cols))

    @property
    def size(self) -> int:
        """The number of stored entries."""
        return sum(len(block.values) for block in self._blocks)

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return self.times(vector)

    def times(
        self, vector: np.ndarray, for_each: Callable[..., Iterable] = map
    ) -> np.ndarray:
        """Multiply by a vector. `for_each` maps over the blocks and may be multithreaded."""
        product = np.zeros(self.shape[0])
        vector = np.asarray(vector, np.float64)
        block_products = for_each(partial(_Block.times, vector=vector), self._blocks)
        for block, block_product in zip(self._blocks, block_products):
            product[block.rows] += block_product
        return product

    def transposed(self, power: int = 1) -> "Sparse":
        """Return the transpose, with each entry raised to `power`."""
        blocks = [block.transposed for block in self._blocks]
        if power != 1:
            blocks = [replace(block, values=block.values**power) for block in blocks]
        return self._of_blocks(blocks, self.shape[::-1])

    def with_column(self, values: np.ndarray) -> "Sparse":
        """Return a new matrix with `values` appended as the last column."""
        num_rows, num_cols = self.shape
        column = _Block.of(np.arange(num_rows), np.full(num_rows, num_cols), values)
        return self._of_blocks([*self._blocks, column], (num_rows, num_cols + 1))


def fit_logistic(
    features: Sparse,
    labels: np.ndarray,
    l2_penalty: float,
    train_mask: np.ndarray | bool = True,
    initial_weights: np.ndarray | None = None,
) -> np.ndarray:
    """Return the weights that minimize the L2-regularized log loss on the rows in `train_mask`.

    Uses Newton's method with a conjugate gradient solver and a backtracking line search.
    """
    features_t = features.transposed()
    squared_features_t = features.transposed(power=2)
    with ThreadPoolExecutor(_NUM_THREADS) as pool:
        matvec = partial(
            Sparse.times,
            for_each=pool.map if features.size > _PARALLEL_THRESHOLD else map,
        )

        def compute_loss(weights: np.ndarray) -> float:
            log_odds = matvec(features, weights)
            log_losses = np.logaddexp(0, log_odds) - labels * log_odds
            return np.sum(train_mask * log_losses) + l2_penalty / 2 * weights @ weights

        weights = (
            np.zeros(features.shape[1]) if initial_weights is None else initial_weights
        )
        loss = compute_loss(weights)
        for _ in range(_MAX_NEWTON_STEPS):
            probabilities = sigmoid(matvec(features, weights))
            curvature = train_mask * probabilities * (1 - probabilities)
            step = _solve_conjugate_gradient(
                lambda vector: matvec(features_t, curvature * matvec(features, vector))
                + l2_penalty * vector,
                diagonal=matvec(squared_features_t, curvature) + l2_penalty,
                target=matvec(features_t, train_mask * (labels - probabilities))
                - l2_penalty * weights,
            )
            while (new_loss := compute_loss(weights + step)) > loss:
                step /= 2
            weights, improvement, loss = weights + step, loss - new_loss, new_loss
            if improvement < _TOLERANCE:
                break
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, target: np.ndarray
) -> np.ndarray:
    solution, residual = np.zeros_like(target), target
    direction = residual / diagonal
    initial_norm_sq = norm_sq = residual @ direction
    for _ in range(_MAX_SOLVER_STEPS):
        if norm_sq <= _TOLERANCE**2 * initial_norm_sq:
            break
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return solution
