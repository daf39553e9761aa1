"""Brute-force reference implementation of Lloyd's k-means algorithm on Python integers."""

import math

import numpy as np


def integers(vector: list[float], scale: int) -> list[int]:
    """Quantize a vector: cast each component to float32, as stored, then scale and floor it."""
    return [math.floor(scale * float(np.float32(x))) for x in vector]


def nearest(point: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    """Return the nearest centroid's index and squared distance. Ties go to the lowest index."""
    distances = [
        sum((x - c) ** 2 for x, c in zip(point, centroid, strict=True))
        for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def run_lloyd_iterations(
    points: list[list[int]], centroids: list[list[int]], iterations: int
) -> list[list[int]]:
    """Repeatedly update each centroid to the floored mean of its points and return the result."""
    for _ in range(iterations):
        clusters = [[] for _ in centroids]
        for point in points:
            clusters[nearest(point, centroids)[0]].append(point)
        centroids = [
            (
                [sum(values) // len(members) for values in zip(*members, strict=True)]
                if members
                else centroid
            )
            for members, centroid in zip(clusters, centroids, strict=True)
        ]
    return centroids
