"""Brute-force reference implementations of the numerical methods, for small in-memory datasets."""

from fractions import Fraction
from math import prod

import numpy as np

from tests.building import network


def interpolate_with(method):
    """Fill interior gaps in `network()` using the interpolator returned by `method(knot_times, knot_values)`."""

    def fill_gaps(series):
        values = series.to_numpy().copy()
        knot_times = np.flatnonzero(series.notna())
        if len(knot_times) > 1:
            interpolate = method(knot_times, values[knot_times])
            for time in set(range(knot_times[0], knot_times[-1])) - set(knot_times):
                values[time] = interpolate(time)
        return values

    return network().apply(fill_gaps)


def lagrange_interpolate(x, y, time):
    x = x.tolist()
    return float(
        sum(
            Fraction(yi) * prod(Fraction(time - xj, xi - xj) for xj in x if xj != xi)
            for xi, yi in zip(x, y)
        )
    )


def make_local_interpolator(num_knots):
    def fit(x, y):
        def interpolate(time):
            nearest = np.argsort(abs(x - time), kind="stable")[:num_knots]
            return lagrange_interpolate(x[nearest], y[nearest], time)

        return interpolate

    return fit


def make_cubic_hermite_spline(x, y, slopes):
    def interpolate(time):
        i = np.searchsorted(x, time) - 1
        h = x[i + 1] - x[i]
        constraints = [
            [0, 0, 0, 1],
            [h**3, h**2, h, 1],
            [0, 0, 1, 0],
            [3 * h**2, 2 * h, 1, 0],
        ]
        return np.polyval(
            np.linalg.solve(constraints, [y[i], y[i + 1], slopes[i], slopes[i + 1]]),
            time - x[i],
        )

    return interpolate


def natural_spline(x, y):
    h, d = np.diff(x), np.diff(y) / np.diff(x)
    matrix, rhs = np.eye(len(x)), np.zeros(len(x))
    for i in range(1, len(x) - 1):
        matrix[i, i - 1 : i + 2], rhs[i] = (
            h[i - 1],
            2 * (h[i - 1] + h[i]),
            h[i],
        ), 6 * (d[i] - d[i - 1])
    second_derivs = np.linalg.solve(matrix, rhs)
    slopes = [
        *(d - h * (2 * second_derivs[:-1] + second_derivs[1:]) / 6),
        d[-1] + h[-1] * second_derivs[-2] / 6,
    ]
    return make_cubic_hermite_spline(x, y, slopes)


def monotone_cubic(x, y):
    h, d = np.diff(x), np.diff(y) / np.diff(x)
    if len(x) == 2:
        return make_cubic_hermite_spline(x, y, [d[0], d[0]])

    def endpoint_slope(h0, h1, d0, d1):
        slope = ((2 * h0 + h1) * d0 - h0 * d1) / (h0 + h1)
        return (
            0
            if np.sign(slope) != np.sign(d0)
            else np.clip(slope, -3 * abs(d0), 3 * abs(d0))
        )

    interior_slopes = [
        3 * (h0 + h1) / ((2 * h1 + h0) / d0 + (h1 + 2 * h0) / d1) if d0 * d1 > 0 else 0
        for h0, h1, d0, d1 in zip(h, h[1:], d, d[1:])
    ]
    return make_cubic_hermite_spline(
        x,
        y,
        [
            endpoint_slope(h[0], h[1], d[0], d[1]),
            *interior_slopes,
            endpoint_slope(h[-1], h[-2], d[-1], d[-2]),
        ],
    )


def akima(x, y):
    m = list(np.diff(y) / np.diff(x))
    if len(x) == 2:
        return make_cubic_hermite_spline(x, y, m * 2)
    for _ in range(2):
        m = [2 * m[0] - m[1], *m, 2 * m[-1] - m[-2]]
    slopes = [
        np.average(
            [b, c],
            weights=(
                [abs(d - c), abs(b - a)] if abs(d - c) + abs(b - a) >= 1e-9 else None
            ),
        )
        for a, b, c, d in zip(m, m[1:], m[2:], m[3:])
    ]
    return make_cubic_hermite_spline(x, y, slopes)


def knn_impute(values, num_neighbours=2):
    """Impute missing values from the nearest neighbours, using the full pairwise distance matrix of days."""
    distances = np.array(
        [np.sqrt(((values - row) ** 2).mean(axis=1)) for _, row in values.iterrows()]
    ).round(9)
    original = values.to_numpy()
    imputed = values.to_numpy().copy()
    for day, series in np.argwhere(np.isnan(original)):
        donors = np.flatnonzero(np.isfinite(original[:, series] + distances[day]))
        nearest = donors[
            np.argsort(distances[day, donors], kind="stable")[:num_neighbours]
        ]
        imputed[day, series] = (
            original[nearest, series].mean()
            if len(nearest)
            else values.iloc[:, series].mean()
        )
    return imputed


def reconstruction_errors(values):
    std = values.std(ddof=0)
    standardized = (
        ((values - values.mean()) / std.mask(std < 1e-9, 1)).fillna(0).to_numpy()
    )
    components = np.linalg.svd(standardized, full_matrices=False)[2][:3]
    return np.linalg.norm(
        standardized - standardized @ components.T @ components, axis=1
    )


def holt_winters(y, m, horizon, alpha=0.2, beta=0.05, gamma=0.2):
    """Return one-step-ahead fitted values followed by forecasts. Smoothing parameters may be arrays of candidates."""
    y = np.asarray(y)
    level = y[:m].mean() + 0 * alpha
    trend, seasonal, fitted = (
        (y[m : 2 * m].mean() - level) / m,
        list(y[:m] - y[:m].mean()),
        [],
    )
    for t, value in enumerate(y):
        fitted.append(level + trend + seasonal[t % m])
        error = value - fitted[-1]
        level, trend = level + trend + alpha * error, trend + alpha * beta * error
        seasonal[t % m] = seasonal[t % m] + gamma * error
    return np.array(
        fitted
        + [
            level + h * trend + seasonal[(len(y) - 1 + h) % m]
            for h in range(1, horizon + 1)
        ]
    )


def design_matrix(n, length, seasonalities):
    t = np.arange(length)
    columns = [
        np.ones(length),
        t,
        *(np.maximum(0, t - 0.8 * (n - 1) * j / 6) for j in range(1, 6)),
    ]
    for period, order in seasonalities:
        columns += [
            basis_fn(2 * np.pi * k * t / period)
            for k in range(1, order + 1)
            for basis_fn in (np.sin, np.cos)
        ]
    return np.column_stack(columns)


def daily_design_matrix(n, length):
    return np.hstack(
        [
            design_matrix(n, length, [(365.25, 6)] if n > 730 else []),
            np.eye(7)[np.arange(length) % 7, 1:],
        ]
    )


def dtw_distance(a, b):
    previous_row = [0.0] + [np.inf] * len(b)
    for x in a.tolist():
        row = [np.inf]
        for y, diagonal, above in zip(b.tolist(), previous_row, previous_row[1:]):
            row.append((x - y) ** 2 + min(diagonal, above, row[-1]))
        previous_row = row
    return previous_row[-1] ** 0.5


def grow_tree(x, residual, depth):
    """Fit a tree by exhaustive split search and return its predictor. For NaNs, weight both branches by sample count."""

    def node_score(node_residuals):
        return node_residuals.sum() ** 2 / (len(node_residuals) + 1)

    def split_gain(split):
        left_mask = x[:, split[0]] <= split[1]
        return (
            node_score(residual[left_mask])
            + node_score(residual[~left_mask])
            - node_score(residual)
        )

    feature, threshold = max(
        ((f, threshold) for f in range(x.shape[1]) for threshold in np.unique(x[:, f])),
        key=split_gain,
    )
    if depth == 0 or split_gain((feature, threshold)) <= 0:
        return lambda rows: np.full(
            len(rows), 0.3 * residual.sum() / (len(residual) + 1)
        )
    left_mask = x[:, feature] <= threshold
    left_tree, right_tree = (
        grow_tree(x[mask], residual[mask], depth - 1)
        for mask in (left_mask, ~left_mask)
    )

    def predict(rows):
        left_weight = np.where(
            np.isnan(rows[:, feature]), left_mask.mean(), rows[:, feature] <= threshold
        )
        return left_weight * left_tree(rows) + (1 - left_weight) * right_tree(rows)

    return predict


def fit_boosted_trees(x, y, num_trees, depth):
    trees = [lambda rows: np.full(len(rows), y.mean())]
    for _ in range(num_trees):
        trees.append(grow_tree(x, y - sum(tree(x) for tree in trees), depth))
    return lambda rows: sum(tree(rows) for tree in trees)
