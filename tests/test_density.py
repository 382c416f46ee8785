"""Density clusters of one series against a plain version that follows neighbours point by point."""

from __future__ import annotations

import numpy as np

from peakwise.operators.density import cluster_numbers, dbscan


def test_clusters_of_random_points():
    draw = np.random.default_rng(4)
    for _ in range(30):
        points = np.unique(draw.integers(0, [7, 12, 2, 24], (draw.integers(1, 300), 4)), axis=0)
        days, first = draw.integers(1, 9, len(points)), draw.permutation(len(points))
        near = ((points[:, None] - points[None]) ** 2).sum(-1) <= 1.5**2
        core = near @ days >= 15
        want, number = np.full(len(points), -1), 0
        for start in first.argsort():
            if core[start] and want[start] < 0:
                todo = [start]
                while todo:
                    i = todo.pop()
                    if want[i] < 0:
                        want[i] = number
                        todo += list(np.flatnonzero(near[i] & core)) if core[i] else []
                number += 1
        for i in np.flatnonzero(~core):
            want[i] = min((want[j] for j in np.flatnonzero(near[i] & core)), default=-1)
        assert (cluster_numbers(points, days, first, 1.5, 15) == want).all()


def test_days_are_shuffled_once_and_not_joined(spark):
    rows = spark.sql("select 'a' series_id, date_add(date'2024-01-01', int(id)) date, 0 dow, 1 month, 0 is_weekend, int(if(id < 15, 10, 20)) hour from range(16)")
    found = dbscan(rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    assert [(r["cluster"], r["is_anomaly"]) for r in found.orderBy("date").collect()] == [(0, 0)] * 15 + [(-1, 1)]
