"""Density clustering (DBSCAN) of each series' days.

Each day is the point (dow, month, is_weekend, hour), unscaled, with
Euclidean distance, ``eps`` 1.5 and ``min_samples`` 15, per series.

Equal days collapse to one weighted point, so a series has at most
7 x 12 x 24 = 2,016 points however long it is. The days are shuffled once by
series, and each series' clusters are found with array operations:

1. Neighbours are the points at the integer offsets within ``eps``.
2. A point is core when the days at its neighbours, itself included, number at
   least ``min_samples``; it is noise when no neighbour is core.
3. Clusters are the connected components of core points, numbered from 0 by
   their earliest core day. A border point takes the lowest number among its
   core neighbours.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

K = "series_id"
COORDS = ["dow", "month", "is_weekend", "hour"]
EPS = 1.5
MIN_SAMPLES = 15


def neighbour_offsets(eps: float = EPS, dims: int = 4) -> list[tuple[int, ...]]:
    """Integer offsets with Euclidean length at most ``eps``."""
    r = int(math.floor(eps))
    rng = range(-r, r + 1)
    return [o for o in itertools.product(rng, repeat=dims) if sum(x * x for x in o) <= eps * eps + 1e-9]


def neighbour_edges(points: np.ndarray, eps: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the points within ``eps``, each point with itself too."""
    code = lambda p: ((p[:, 0] * 64 + p[:, 1]) * 64 + p[:, 2]) * 64 + p[:, 3]
    points = points.astype(np.int64) + 8  # no carry between the coordinates when shifted
    codes = code(points)
    order = codes.argsort()
    sources, targets = [], []
    for offset in neighbour_offsets(eps, points.shape[1]):
        wanted = code(points + np.array(offset))
        at = order[np.minimum(np.searchsorted(codes, wanted, sorter=order), len(codes) - 1)]
        hit = codes[at] == wanted
        sources.append(np.flatnonzero(hit))
        targets.append(at[hit])
    return np.concatenate(sources), np.concatenate(targets)


def cluster_numbers(points: np.ndarray, days: np.ndarray, first: np.ndarray, eps: float, min_samples: int) -> np.ndarray:
    """The cluster of each distinct point of one series, -1 for noise."""
    a, b = neighbour_edges(points, eps)
    core = np.bincount(a, weights=days[b], minlength=len(points)) >= min_samples
    label, linked = np.arange(len(points)), core[a] & core[b]
    while True:
        lower = label.copy()
        np.minimum.at(lower, a[linked], label[b[linked]])
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    roots = np.unique(label[core])
    earliest = np.array([first[core & (label == r)].min() for r in roots])
    number = np.full(len(points), len(points))
    number[roots[earliest.argsort(kind="stable")]] = np.arange(len(roots))
    found = np.where(core, number[label], len(points))
    near = np.full(len(points), len(points))
    np.minimum.at(near, a[core[b]], found[b[core[b]]])
    found = np.where(core, found, near)
    return np.where(found < len(points), found, -1)


def dbscan(rows: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Adds ``cluster`` (-1 for noise) and ``is_anomaly`` to every row."""

    def clustered(series: pa.Table) -> pa.Table:
        days = np.column_stack([series[c].to_numpy() for c in COORDS]).astype(np.int64)
        _, one, point, n = np.unique(days @ [64**3, 64**2, 64, 1], return_index=True, return_inverse=True, return_counts=True)
        first = np.full(len(n), np.iinfo(np.int64).max)
        np.minimum.at(first, point, series["date"].cast(pa.int32()).to_numpy().astype(np.int64))
        cluster = cluster_numbers(days[one], n, first, eps, min_samples)[point]
        return series.append_column("cluster", pa.array(cluster, pa.int32())).append_column("is_anomaly", pa.array(cluster == -1).cast(pa.int32()))

    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.groupBy(K).applyInArrow(clustered, f"{schema}, cluster int, is_anomaly int")
