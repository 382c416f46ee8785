"""Weighted multiclass boosted trees for the peak hour.

Each hour class has its own binary booster, and Spark fits the classes side by
side. Class probabilities are the boosters' logistic outputs, normalised over
the classes; ties go to the smaller hour.

The multiclass log loss of all validation rows is measured for every round.
Rounds are doubled until the best one lies well before the last, and the best
is kept. Only the labelled rows to fit on are bounded (``most_rows``), never
the rounds, and scoring covers all rows.

A tree is complete: node ``i`` has the children ``2i + 1`` and ``2i + 2``, and
a node that isn't worth splitting sends every row to the left. All trees of a
model fit in three arrays. A row is scored feature by feature: its value says at
once, for all trees, which leaves are still possible, and the first leaf that no
feature rules out is the row's.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from functools import cached_property
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

DEPTH = 4
INNER, LEAVES = 2**DEPTH - 1, 2**DEPTH  # 16 leaves, within the limit of 27
BINS = 64
PROB_FLOOR = 1e-15
TREES = "label int, bias double, feature array<int>, threshold array<double>, value array<double>"


@dataclass
class BoostParams:
    """Training settings; the defaults are the tuned settings of the peak-hour model."""

    learning_rate: float = 0.1105
    first_rounds: int = 100
    max_rounds: int = 3000
    min_rows_per_leaf: int = 20
    feature_fraction: float = 0.807
    row_fraction: float = 0.8
    seed: int = 42
    #: About this many labelled rows are fitted on, chosen by a hash of series and day.
    most_rows: int = 25_000


@dataclass
class PeakHourModel:
    """The trees of all classes: ``feature`` and ``threshold`` have the shape
    (classes, rounds, inner nodes), ``value`` (classes, rounds, leaves)."""

    classes: list[int]
    features: list[str]
    bias: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    best_round: int
    params: dict = field(default_factory=dict)

    @property
    def rounds(self) -> int:
        return self.value.shape[1]

    def digest(self) -> str:
        """Tells models apart."""
        parts = [self.bias, self.feature, self.threshold, self.value]
        return sha256(b"".join(a.tobytes() for a in parts) + f"{self.classes} {self.features} {self.best_round}".encode()).hexdigest()

    def first(self, rounds: int) -> "PeakHourModel":
        """The model after its first ``rounds`` rounds."""
        cut = [np.ascontiguousarray(a[:, :rounds]) for a in (self.feature, self.threshold, self.value)]
        return PeakHourModel(self.classes, self.features, self.bias, *cut, min(rounds, self.best_round), self.params)

    @cached_property
    def possible(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """For each feature that is used: its place, its sorted thresholds, and for each
        interval between them the leaves that it leaves possible in every tree (a bit each)."""
        feature, threshold = (a.reshape(-1, INNER) for a in (self.feature, self.threshold))
        below = np.zeros(INNER, np.uint16)  # the leaves to the left of each node
        for depth in range(DEPTH):
            width = LEAVES >> depth
            for i in range(2**depth):
                below[2**depth - 1 + i] = ((1 << width // 2) - 1) << i * width
        found = []
        for f in range(len(self.features)):
            tree, node = np.nonzero((feature == f) & (threshold < np.inf))
            if len(tree):
                limits, at = np.unique(threshold[tree, node], return_inverse=True)
                leaves = np.full((len(limits) + 1, len(feature)), 2**LEAVES - 1, np.uint16)
                np.bitwise_and.at(leaves, (at + 1, tree), ~below[node])
                found.append((f, limits, np.bitwise_and.accumulate(leaves, axis=0)))
        return found

    def left_possible(self, x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Tables of the leaves left possible in every tree, each with the place of every row of ``x`` in it.

        Features that take few values together, such as those of a date, share a table.
        """
        found = []
        for f, limits, leaves in self.possible:
            place = np.searchsorted(limits, x[:, f])
            if found and len(x) > 64:
                kinds, at = np.unique(found[-1][0] * len(leaves) + place, return_inverse=True)
                if len(kinds) <= min(500, len(x) // 4):
                    before, this = np.divmod(kinds, len(leaves))
                    found[-1] = at, found[-1][1][before] & leaves[this]
                    continue
            found.append((place, leaves))
        return found

    def outputs(self, x: np.ndarray) -> np.ndarray:
        """What each tree adds to each row of ``x``: (rows, classes, rounds)."""
        found = np.empty((len(x), self.value.size // LEAVES))
        for rows, trees, part in self.outputs_by_part(x, found.shape[1]):
            found[rows, trees] = part
        return found.reshape(len(x), *self.value.shape[:2])

    def outputs_by_part(self, x: np.ndarray, trees: int) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """What each tree adds to each row of ``x``, for so many ``trees`` and then for some rows at a
        time: which rows, which trees, and the outputs (rows, trees).

        The tables of few trees stay in the processor's cache for all rows. The array is used
        again for the next part, as making a new one takes longer than filling it.
        """
        tables, every, rows = self.left_possible(x), self.value.size // LEAVES, max(1, 120_000 // max(1, trees))
        masks, doubles = np.empty((2, rows * trees), np.uint16), np.empty((2, rows * trees))
        for j in range(0, every, max(1, trees)):
            these = slice(j, min(j + trees, every))
            width, values = these.stop - j, self.value.reshape(-1, LEAVES)[these].ravel()
            starts, few = np.arange(0, values.size, LEAVES) - 1023, [(place, np.ascontiguousarray(leaves[:, these])) for place, leaves in tables]
            for i in range(0, len(x), rows):
                n = min(rows, len(x) - i)
                (left, other), (at, out) = (a[:, :n * width].reshape(2, n, width) for a in (masks, doubles))
                left.fill(2**LEAVES - 1)
                for place, leaves in few:
                    left &= leaves.take(place[i:i + n], 0, out=other, mode="clip")
                left &= np.negative(left, out=other)  # the first leaf's bit alone
                at[...] = left
                leaf = at.view(np.int64)  # a power of two as a double has its exponent, plus 1023, above 52 bits
                leaf >>= 52
                leaf += starts
                yield slice(i, i + n), these, values.take(leaf, out=out, mode="clip")

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """(rows, classes), from all trees of this model."""
        together = 1 if len(x) > 500 else len(self.classes)  # few rows aren't worth taking the tables apart
        sums = np.zeros((len(x), len(self.classes)))
        for rows, trees, part in self.outputs_by_part(x, together * self.rounds):
            first = trees.start // self.rounds
            sums[rows, first:first + together] = part.reshape(len(part), -1, self.rounds).sum(2)
        return normalised(self.bias + sums)

    def predict(self, df: DataFrame) -> DataFrame:
        """Adds ``predicted_hour`` and ``probability`` (of that hour)."""
        model, hours = self.first(self.best_round), np.array(self.classes, np.int32)

        @F.arrow_udf("predicted_hour int, probability double")
        def scored(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for batch in columns:
                p = model.probabilities(matrix(batch))
                yield pa.StructArray.from_arrays([pa.array(hours[p.argmax(1)]), pa.array(p.max(1))], ["predicted_hour", "probability"])

        return df.select("*", scored(*inputs(df, self.features)).alias("_scored")).select(*df.columns, "_scored.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """One row per class with its trees, and the class and feature lists as JSON."""
        flat = [[a[i].ravel().tolist() for a in (self.feature, self.threshold, self.value)] for i in range(len(self.classes))]
        rows = [(c, float(b), *trees) for c, b, trees in zip(self.classes, self.bias, flat)]
        spark.createDataFrame(rows, TREES).coalesce(1).write.parquet(f"{path}/trees")
        about = json.dumps({"classes": self.classes, "features": self.features, "best_round": self.best_round, "params": self.params})
        spark.createDataFrame([(about,)], "value string").coalesce(1).write.text(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PeakHourModel":
        about = json.loads(spark.read.text(f"{path}/model").first()["value"])
        return from_rows(spark.read.parquet(f"{path}/trees").collect(), about["features"], about["best_round"], about["params"])


def from_rows(rows: list, features: list[str], best_round: int, params: dict) -> PeakHourModel:
    rows = sorted(rows, key=lambda r: r["label"])
    array = lambda name, kind, width: np.array([r[name] for r in rows], kind).reshape(len(rows), -1, width)
    return PeakHourModel([r["label"] for r in rows], list(features), np.array([r["bias"] for r in rows]), array("feature", np.int64, INNER),
                         array("threshold", float, INNER), array("value", float, LEAVES), best_round, params)


def normalised(margins: np.ndarray) -> np.ndarray:
    """Logistic outputs that add up to 1 over the classes (axis 1)."""
    p = logistic(margins)
    return p / p.sum(1, keepdims=True)


def logistic(margins: np.ndarray) -> np.ndarray:
    """The logistic outputs of ``margins``, in the same array."""
    p = np.exp(np.negative(margins, out=margins), out=margins)
    p += 1
    return np.divide(1, p, out=p)


def inputs(rows: DataFrame, features: list[str]) -> list[Column]:
    """Feature columns of ``rows`` as doubles; nulls (lags of a series' first days) are -1.

    Equal fractions can differ in their last digits by the order in which they
    were added up; rounding makes them one value to the trees. Whole numbers
    need none, and rounding takes longer than reading them.
    """
    kinds = dict(rows.dtypes)
    value = lambda c: F.col(c).cast("double") if kinds[c] in ("int", "bigint") else F.round(F.col(c).cast("double"), 9)
    return [F.coalesce(value(c), F.lit(-1.0)).alias(c) for c in features]


def matrix(columns) -> np.ndarray:
    return np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns])


def slices(x: np.ndarray, rows: int = 64) -> list[np.ndarray]:
    return [x[i:i + rows] for i in range(0, len(x), rows)]


def route(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The leaf of each column of ``bins``."""
    node, rows = np.zeros(bins.shape[1], np.int64), np.arange(bins.shape[1])
    for _ in range(DEPTH):
        node = 2 * node + 1 + (bins[feature[node], rows] > cut[node])
    return node - INNER


def grow_tree(bins: np.ndarray, grad: np.ndarray, hess: np.ndarray, features: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Split feature and highest left bin of each inner node, level by level."""
    feature, cut = np.zeros(INNER, np.int64), np.full(INNER, BINS - 1)
    node, rows = np.zeros(bins.shape[1], np.int64), np.arange(bins.shape[1])
    for depth in range(DEPTH):
        width = 2**depth
        level = slice(width - 1, 2 * width - 1)
        cells = [(node - width + 1) * BINS + bins[f] for f in features]
        sums = np.array([[np.bincount(c, w, width * BINS).reshape(width, BINS) for c in cells] for w in (grad, hess, None)])
        left = sums.cumsum(3)
        every = left[..., -1:]
        right = every - left
        gain = sum(s * g[0]**2 / (g[1] + 1) for s, g in ((1, left), (1, right), (-1, every)))
        gain[(left[2] < least) | (right[2] < least)] = 0
        gain = gain.transpose(1, 0, 2).reshape(width, -1)
        best = gain.argmax(1)
        worth = gain.max(1) > 1e-9
        feature[level], cut[level] = np.where(worth, features[best // BINS], 0), np.where(worth, best % BINS, BINS - 1)
        node = 2 * node + 1 + (bins[feature[node], rows] > cut[node])
    return feature, cut


def boost(sample: dict, label: int, known: tuple | None, rounds: int, p: BoostParams) -> tuple:
    """A class's row of ``TREES`` with ``rounds`` rounds, going on from the ``known`` ones."""
    bins, edges, weight = sample["bins"], sample["edges"], sample["weight"]
    y = (sample["label"] == label).astype(float)
    share = np.clip((weight * y).sum() / weight.sum(), 1e-6, 1 - 1e-6)
    bias = float(np.log(share / (1 - share)))
    margin = np.full(len(y), bias)
    trees = [] if known is None else list(zip(*known))
    for feature, threshold, value in trees:
        cut = np.array([BINS - 1 if np.isinf(t) else np.searchsorted(edges[f], t) for f, t in zip(feature, threshold)])
        margin += value[route(bins, feature, cut)]
    for r in range(len(trees), rounds):
        rng = np.random.default_rng([p.seed, label, r])
        prob = 1 / (1 + np.exp(-margin))
        grad, hess = weight * (prob - y), weight * prob * (1 - prob)
        rows = np.flatnonzero(rng.random(len(y)) < p.row_fraction)
        features = np.sort(rng.permutation(len(bins))[:max(1, round(p.feature_fraction * len(bins)))])
        feature, cut = grow_tree(bins[:, rows], grad[rows], hess[rows], features, p.min_rows_per_leaf)
        leaf = route(bins, feature, cut)
        picked = leaf[rows]
        value = -p.learning_rate * np.bincount(picked, grad[rows], LEAVES) / (np.bincount(picked, hess[rows], LEAVES) + 1)
        margin += value[leaf]
        trees.append((feature, np.array([edges[f][c] if c < len(edges[f]) else np.inf for f, c in zip(feature, cut)]), value))
    return label, bias, *[np.concatenate(a) for a in zip(*trees)]


def halfway(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The middle between each edge and the next higher one of the sorted ``values``."""
    higher = np.minimum(np.searchsorted(values, edges, side="right"), len(values) - 1)
    return (edges + values[higher]) / 2


def labelled_sample(train: DataFrame, features: list[str], p: BoostParams) -> dict:
    """The rows to fit on, with each feature in at most ``BINS`` bins.

    Bins end halfway between two neighbouring values, so no value lies on a tree's limit.
    """
    share = min(1.0, p.most_rows / max(1, train.count()))
    place = F.xxhash64("series_id", "date")
    rows = train.where(F.pmod(place, F.lit(1_000_000)) < share * 1_000_000).select(
        place.alias("_place"), F.col("label").alias("_label"), F.coalesce(F.col("weight").cast("double"), F.lit(1.0)).alias("_weight"), *inputs(train, features)).toArrow()
    rows = rows.sort_by("_place")
    x = matrix(rows.select(features).columns)
    edges = [np.unique(c) if len(np.unique(c)) < BINS else np.unique(np.quantile(c, np.linspace(0, 1, BINS), method="lower")[1:]) for c in x.T]
    edges = [halfway(e, np.unique(c)) for e, c in zip(edges, x.T)]
    return {"bins": np.array([np.searchsorted(e, c) for e, c in zip(edges, x.T)], np.uint8), "edges": edges,
            "label": rows["_label"].to_numpy(), "weight": rows["_weight"].to_numpy()}


def fit(rows: DataFrame, features: list[str], params: BoostParams | None = None) -> tuple[PeakHourModel, DataFrame]:
    """Fit on the 'train' rows of ``rows`` (``series_id``, ``date``, ``label``,
    ``weight``, ``part`` and the features) and keep the round of lowest log
    loss on the 'valid' rows.

    Returns the model and the loss of each round (``round, logloss``).
    """
    p, spark = params or BoostParams(), rows.sparkSession
    train, valid = (rows.where(F.col("part") == part) for part in ("train", "valid"))
    classes = sorted(r["label"] for r in train.select("label").distinct().collect())
    if not classes:
        raise ValueError("no training rows to fit")
    sample = spark.sparkContext.broadcast(labelled_sample(train, features, p))
    model, losses, rounds = None, [], min(p.first_rounds, p.max_rounds)
    while True:
        known = {} if model is None else {c: (model.feature[i], model.threshold[i], model.value[i]) for i, c in enumerate(classes)}

        def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i in batch["id"]:
                    yield pd.DataFrame([boost(sample.value, classes[i], known.get(classes[i]), rounds, p)], columns=["label", "bias", "feature", "threshold", "value"])

        trees = spark.range(0, len(classes), 1, len(classes)).mapInPandas(fitted, TREES).collect()
        model = from_rows(trees, features, rounds, asdict(p))
        losses += round_losses(model, valid, len(losses))
        best = min(losses, key=lambda r: (r["logloss"], r["round"]), default=None)
        if best is None or best["round"] <= 0.8 * rounds or rounds == p.max_rounds:
            break
        rounds = min(2 * rounds, p.max_rounds)
    sample.unpersist()
    model.best_round = rounds if best is None else best["round"]
    return model, spark.createDataFrame(losses, "round int, logloss double")


def by_round(model: PeakHourModel) -> PeakHourModel:
    """The trees of ``model`` with rounds in the place of classes, and in their leaves the
    factor exp(-value) by which a tree changes exp(-margin); the first round's holds the bias too."""
    value = np.exp(-model.value.swapaxes(0, 1))
    value[0] *= np.exp(-model.bias)[:, None]
    feature, threshold = (np.ascontiguousarray(a.swapaxes(0, 1)) for a in (model.feature, model.threshold))
    return PeakHourModel(list(range(model.rounds)), model.features, model.bias, feature, threshold, np.ascontiguousarray(value), model.best_round)


def round_losses(model: PeakHourModel, valid: DataFrame, known: int = 0) -> list[Row]:
    """Mean multiclass log loss of the ``valid`` rows after every round but the
    first ``known`` ones (``round, logloss``)."""
    classes, factors = np.array(model.classes), by_round(model)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n, one, width = np.zeros(model.rounds), 0, np.ones(len(classes)), len(classes)
        for batch in batches:
            own, margin = batch["_label"].to_numpy(), np.ones((len(batch), width))
            at = np.searchsorted(classes, own).clip(max=width - 1)
            seen = classes[at] == own
            for rows, trees, every in factors.outputs_by_part(matrix(batch.columns[1:]), 5 * width):
                # Multiplying factors needs no exponential per row, class and round.
                before, every = margin[rows], every.reshape(len(every), -1, width)
                for i, r in enumerate(range(trees.start // width, trees.stop // width)):
                    before *= every[:, i]
                    if r >= known:
                        p = 1 / (1 + before)
                        true = np.where(seen[rows], p[np.arange(len(p)), at[rows]] / (p @ one), 0)
                        total[r] -= np.log(np.maximum(true, PROB_FLOOR)).sum()
            n += len(batch)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(known + 1, model.rounds + 1, dtype=np.int32)), pa.array(total[known:]), pa.array(np.full(model.rounds - known, n))], ["round", "loss", "n"])

    parts = valid.select(F.col("label").alias("_label"), *inputs(valid, model.features)).mapInArrow(summed, "round int, loss double, n bigint")
    return parts.groupBy("round").agg((F.sum("loss") / F.sum("n")).alias("logloss")).collect()  # one row per round
