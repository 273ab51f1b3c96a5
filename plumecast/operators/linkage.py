"""Complete-linkage clustering of an explanation's steps using the nearest-neighbour chain algorithm (Murtagh, 1983)."""

from collections.abc import Sequence

import numpy as np


def complete_linkage_order(
    vectors: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's 1-based leaf position and its merge height with the preceding leaf (NaN for the first).

    A cluster's ID is the index of its first vector, and each merge places the lower ID first. Distances are Euclidean
    and rounded to nine decimal places, with ties broken by lowest IDs. Under this ordering a merge never moves one
    cluster closer to another, so merging mutual nearest neighbours as they are found produces the same dendrogram
    as always merging the closest pair. Time and memory are quadratic in the number of vectors.
    """
    squared_distances = sum(
        np.square(column[:, None] - column) for column in np.array(vectors).T
    )
    distances = np.fmin(np.sqrt(squared_distances).round(9), np.finfo(float).max)
    np.fill_diagonal(distances, np.inf)
    clusters = {i: [i] for i in range(len(vectors))}
    heights = np.full(len(vectors), np.nan)
    chain = []
    while len(clusters) > 1:
        chain = chain or [0]
        nearest = int(distances[chain[-1]].argmin())
        if chain[-2:-1] != [nearest]:
            chain.append(nearest)
            continue
        left, right = sorted([chain.pop(), chain.pop()])
        heights[right] = distances[left, right]
        clusters[left] += clusters.pop(right)
        distances[left] = distances[:, left] = np.maximum(
            distances[left], distances[right]
        )
        distances[:, right] = np.inf
    return np.argsort(clusters[0]) + 1, heights
