"""Natural cubic and penalized spline fits for a single series, both of which solve a linear system."""

import math

import numpy as np

_PENALTIES = np.logspace(-2, 3, 6)
_HOLDOUT_STRIDE = 4

# Weight of the first-difference penalty relative to the second-difference penalty.
_TENSION = 4.0

# Must be at least the matrix bandwidth of a degree-5 spline.
_BLOCK_SIZE = 16


def natural_slopes(steps: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute the natural cubic spline's slope at each knot using the tridiagonal (Thomas) algorithm."""
    if len(steps) < 2:
        return np.zeros(len(steps))
    # Zero padding imposes the natural boundary condition: a second derivative of 0 at both ends.
    off_diagonal = np.pad(1 / np.diff(steps), 1)
    rhs_terms = np.pad(3 * np.diff(values) / np.diff(steps) ** 2, 1)

    ratio = slope = 0.0
    ratios, slopes = [], []
    for lower, upper, rhs in zip(
        off_diagonal[:-1].tolist(),
        off_diagonal[1:].tolist(),
        (rhs_terms[:-1] + rhs_terms[1:]).tolist(),
    ):
        pivot = 2 * (lower + upper) - lower * ratio
        ratio = upper / pivot
        slope = (rhs - lower * slope) / pivot
        ratios.append(ratio)
        slopes.append(slope)
    for i in reversed(range(len(slopes) - 1)):
        slopes[i] -= ratios[i] * slopes[i + 1]
    return np.array(slopes)


def smoothing_spline(steps: np.ndarray, values: np.ndarray, degree: int) -> np.ndarray:
    """Fit a penalized spline (Eilers and Marx, 1996) and evaluate it at every step in the observed range.

    The spline is fitted to the residuals of a linear trend. Penalizing both first and second
    differences of its coefficients limits overshoot across long gaps. The penalty strength minimizes
    the error on a holdout of every fourth value, so it does not depend on the units.
    """
    if len(steps) < 2:
        return values
    offsets = (steps - steps[0]).astype(int)
    grid = np.linspace(0, 1, offsets[-1] + 1)
    trend = np.polyval(np.polyfit(grid[offsets], values, 1), grid)
    residuals = values - trend[offsets]

    num_segments = min(offsets[-1], 2 * len(steps))
    columns, weights = _uniform_basis(grid * num_segments, num_segments, degree)
    size = math.ceil((num_segments + degree) / _BLOCK_SIZE) * _BLOCK_SIZE
    roughness = _TENSION * _difference_blocks([-1, 1], size) + _difference_blocks(
        [1, -2, 1], size
    )

    def fit_curves(
        train_subset: np.ndarray | slice, penalties: np.ndarray
    ) -> np.ndarray:
        rows = offsets[train_subset]
        systems = (
            _gram_blocks(columns[rows], weights[rows], size)[:, None]
            + penalties[:, None, None] * roughness[:, None]
        )
        rhs = np.bincount(
            columns[rows].ravel(),
            (weights[rows] * residuals[train_subset, None]).ravel(),
            size,
        )
        return (_solve_block_tridiagonal(systems, rhs)[:, columns] * weights).sum(
            axis=2
        )

    is_holdout = np.arange(len(steps)) % _HOLDOUT_STRIDE == 1
    errors = np.abs(
        fit_curves(~is_holdout, _PENALTIES)[:, offsets[is_holdout]]
        - residuals[is_holdout]
    ).sum(axis=1)
    return trend + fit_curves(slice(None), _PENALTIES[[errors.argmin()]])[0]


def _uniform_basis(
    positions: np.ndarray, num_segments: int, degree: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the `degree` + 1 nonzero B-spline basis functions at each position."""
    segment = np.minimum(positions.astype(int), num_segments - 1)
    local_positions = (positions - segment)[:, None]
    weights = np.ones_like(local_positions)
    for level in range(1, degree + 1):
        rising_term = weights * (local_positions + np.arange(level)[::-1]) / level
        weights = np.pad(weights - rising_term, ((0, 0), (0, 1))) + np.pad(
            rising_term, ((0, 0), (1, 0))
        )
    return segment[:, None] + np.arange(degree + 1), weights


def _gram_blocks(columns: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Compute the Gram matrix A^T A of a sparse matrix A given by each row's `columns` and `weights`.

    The result is banded, so each block row stores only its lower, diagonal and upper blocks.
    """
    row_indices = columns[:, :, None]
    col_indices = columns[:, None, :]
    flat_indices = (
        row_indices * 3 * _BLOCK_SIZE
        + col_indices
        - (row_indices // _BLOCK_SIZE - 1) * _BLOCK_SIZE
    )
    products = weights[:, :, None] * weights[:, None, :]
    return np.bincount(
        flat_indices.ravel(), products.ravel(), size * 3 * _BLOCK_SIZE
    ).reshape(-1, _BLOCK_SIZE, 3 * _BLOCK_SIZE)


def _difference_blocks(stencil: list[int], size: int) -> np.ndarray:
    columns = np.lib.stride_tricks.sliding_window_view(np.arange(size), len(stencil))
    return _gram_blocks(columns, np.broadcast_to(stencil, columns.shape), size)


def _solve_block_tridiagonal(systems: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a batch of block-tridiagonal systems with a shared right-hand side in linear time."""
    eliminated = [np.zeros((systems.shape[1], _BLOCK_SIZE, _BLOCK_SIZE + 1))]
    for lower, diagonal, upper, rhs_block in zip(
        *np.split(systems, 3, axis=3), rhs.reshape(-1, _BLOCK_SIZE, 1)
    ):
        update = lower @ eliminated[-1]
        augmented = np.concatenate([upper, rhs_block - update[:, :, -1:]], axis=2)
        eliminated.append(np.linalg.solve(diagonal - update[:, :, :-1], augmented))
    solution_blocks = [eliminated[0][:, :, -1:]]
    for block in reversed(eliminated[1:]):
        solution_blocks.append(
            block[:, :, -1:] - block[:, :, :-1] @ solution_blocks[-1]
        )
    return np.concatenate(solution_blocks[:0:-1], axis=1)[:, :, 0]
