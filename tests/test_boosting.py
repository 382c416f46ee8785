"""Trees are scored through the leaves that each value leaves possible."""

from __future__ import annotations

import time

import numpy as np

from peakwise.operators import boosting
from peakwise.operators.boosting import DEPTH, INNER, LEAVES, PeakHourModel


def _model(rounds: int = 100) -> PeakHourModel:
    """Random trees, some with nodes that send every row to the left."""
    rng, shape = np.random.default_rng(5), (20, rounds)
    threshold = rng.choice([0.5, 3.5, 7.25, 20.5, np.inf], (*shape, INNER))
    return PeakHourModel(list(range(20)), list("abcdef"), rng.normal(size=20), rng.integers(0, 6, (*shape, INNER)), threshold, rng.normal(size=(*shape, LEAVES)), rounds)


def _walked(model: PeakHourModel, x: np.ndarray) -> np.ndarray:
    """The leaf values found by going down each tree node by node."""
    tree = np.arange(len(model.classes) * model.rounds)
    at = np.zeros((len(x), len(tree)), np.int64)
    for _ in range(DEPTH):
        node = tree * INNER + at
        at = 2 * at + 1 + (np.take_along_axis(x, model.feature.take(node), 1) > model.threshold.take(node))
    return model.value.take(tree * LEAVES + at - INNER).reshape(len(x), len(model.classes), model.rounds)


def test_scores_equal_a_walk_down_the_trees_and_take_far_less_time():
    model, x = _model(), np.random.default_rng(6).choice([-1, 0.5, 1, 3.5, 7.25, 9, 20.5, 23], (1280, 6))
    seconds = {}
    for way in (_walked, PeakHourModel.outputs):
        way(model, x[:64])
        start = time.process_time()
        got = np.concatenate([way(model, part) for part in boosting.slices(x)])
        seconds[way] = time.process_time() - start
        if way is _walked:
            expected = got
    assert np.array_equal(got, expected)
    assert seconds[PeakHourModel.outputs] < seconds[_walked] / 2


def test_rows_scored_together_score_as_they_do_alone():
    model, x = _model(), np.random.default_rng(6).choice([-1, 0.5, 1, 3.5, 7.25, 9, 20.5, 23], (1280, 6))
    assert np.array_equal(model.outputs(x), _walked(model, x))


def test_only_fractions_are_rounded(spark):
    rows = spark.createDataFrame([(3, 0.1 + 0.2), (None, None)], "whole int, fraction double")
    columns = boosting.inputs(rows, ["whole", "fraction"])
    assert [tuple(r) for r in rows.select(*columns).collect()] == [(3.0, 0.3), (-1.0, -1.0)]
    assert "round" not in str(columns[0]) and "round" in str(columns[1])


def test_losses_of_known_rounds_are_not_measured_again(spark):
    model = _model(6)
    rows = spark.createDataFrame([(i % 21, *[float((i * k) % 23) for k in range(1, 7)]) for i in range(300)], "label int, a double, b double, c double, d double, e double, f double")
    every = sorted(boosting.round_losses(model, rows))
    assert [r["round"] for r in every] == [1, 2, 3, 4, 5, 6]
    later = sorted(boosting.round_losses(model, rows, 4))
    assert [r["round"] for r in later] == [5, 6] and np.allclose([r["logloss"] for r in later], [r["logloss"] for r in every[4:]])


def test_losses_are_those_of_the_summed_outputs(spark):
    model = _model(7)
    x = np.random.default_rng(8).choice([-1, 0.5, 1, 3.5, 7.25, 9, 20.5, 23], (900, 6))
    labels = np.arange(900) % 21  # the last one is in no class
    rows = spark.createDataFrame([(int(y), *map(float, v)) for y, v in zip(labels, x)], "label int, a double, b double, c double, d double, e double, f double")
    p = boosting.normalised(model.bias[:, None] + model.outputs(x).cumsum(2))
    true = np.where((labels < 20)[:, None], p[np.arange(900), labels.clip(max=19)], 0)
    expected = -np.log(np.maximum(true, boosting.PROB_FLOOR)).mean(0)
    assert np.allclose([r["logloss"] for r in sorted(boosting.round_losses(model, rows))], expected, rtol=1e-12)


def test_trees_taken_apart_give_the_same_outputs():
    model, x = _model(), np.random.default_rng(6).choice([-1, 0.5, 1, 3.5, 7.25, 9, 20.5, 23], (1280, 6))
    found = np.zeros((1280, 2000))
    for rows, trees, part in model.outputs_by_part(x, 300):
        found[rows, trees] += part
    assert np.array_equal(found.reshape(1280, 20, 100), _walked(model, x))
