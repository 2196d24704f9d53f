"""Many classifiers at once, each with hyperparameters of its own.

A *request* asks for one model of one product: random forest, boosted trees or
logistic regression.  Each request's samples form a group, and Spark deals the
groups to tasks, so thousands of models are fitted side by side without a Spark
job for each.  A group too large for one task is fitted by MLlib, which spreads
one fit over many tasks.  Both ways give the same kind of row.

A fitted model is a row.  ``roots`` are the first nodes of its trees; a row of
features goes from a node with a ``feature`` to ``child`` if its value is at most
the node's ``threshold``, else to ``child + 1``; other nodes hold a ``value``.
A logistic regression has one weight per feature in ``value``, then the constant.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import KEY
from marketlens.operators import metrics as X
from marketlens.operators import models as M
from marketlens.operators.forests import RANGES, _scramble, tasks_for_groups
from marketlens.schemas import ORDER_FEATURES
from marketlens.sources.stored import materialize, write_text_file

LOGISTIC_REGRESSION = "logistic_regression"
# Samples that one task fits or scores together; a product with more is fitted across tasks.
GROUP_ROWS = 200_000
# Pairs of a sample and a tree, and open nodes, that are worked through at once.
PAIRS, NODES = 1_000_000, 2048
WIDTH = len(ORDER_FEATURES)
HYPERPARAMETERS = [
    "n_estimators", "max_depth", "learning_rate", "subsample", "random_state", "colsample_bytree", "min_child_weight",
]

MODEL_COLUMNS = "roots array<int>, feature array<int>, threshold array<double>, child array<int>, value array<double>"
FITTED_SCHEMA = (
    "request string, provider string, product_id string, kind string, training_samples bigint, rounds int, "
    f"best_iteration int, val_auc double, seconds double, error string, {MODEL_COLUMNS}"
)


@dataclass(frozen=True)
class Settings:
    """Hyperparameters as numbers; text that is none, or out of range, raises ValueError."""

    trees: int
    depth: int
    rate: float
    subsample: float
    seed: int
    share: float | None
    least: int

    @staticmethod
    def of(texts: dict[str, str], kind: str) -> Settings:
        def number(name: str, default: str, low: float, high: float) -> float:
            try:
                value = float(texts.get(name, default))
            except (TypeError, ValueError):
                value = float("nan")
            if not low <= value <= high:
                raise ValueError(f"{name} given value {texts[name]}")
            return value

        return Settings(
            int(number("n_estimators", "100", 1, 100_000)),
            int(number("max_depth", "6", 0, 30)),
            # A forest has no learning rate.
            number("learning_rate", "0.1", 1e-12, 1) if kind == M.BOOSTED_TREES else 1.0,
            number("subsample", "0.8" if kind == M.BOOSTED_TREES else "1.0", 1e-12, 1),
            int(number("random_state", "42", -(2**63), 2**63 - 1)),
            number("colsample_bytree", "1", 1e-12, 1) if "colsample_bytree" in texts else None,
            max(1, int(number("min_child_weight", "1", 0, 2**31 - 1))),
        )


# ------------------------------------------------------------- one model


class _Grower:
    """Grows trees over one group's samples, whose values are cut into ranges at the group's own quantiles."""

    def __init__(self, values: np.ndarray, settings: Settings, tries: int):
        shares = np.arange(1, RANGES) / RANGES
        self.borders = [np.unique(np.quantile(values[:, k], shares)) for k in range(WIDTH)]
        self.ranges = np.stack([np.searchsorted(b, values[:, k]) for k, b in enumerate(self.borders)], axis=1)
        self.settings, self.tries = settings, tries
        self.random = np.random.default_rng(abs(settings.seed))

    def grow(self, rows: np.ndarray, at: np.ndarray, roots: int, target: np.ndarray, weight: np.ndarray) -> tuple:
        """(feature, threshold, child, node of each sample) of trees that tell high targets from low ones.

        ``rows`` are the samples and ``at`` the roots of the trees that they are in.
        """
        nodes = [(np.full(roots, -1), np.zeros(roots), np.zeros(roots, dtype=np.int64))]
        first, count, inside, at = 0, roots, np.arange(len(rows)), at.copy()
        total = weight * target
        for _ in range(self.settings.depth):
            feature, threshold, child = nodes[-1]
            place = np.zeros(count, dtype=np.int64)
            for low in range(0, count, NODES):
                size = min(NODES, count - low)
                some = inside
                if count > NODES:
                    some = inside[(at[inside] >= first + low) & (at[inside] < first + low + size)]
                feature[low : low + size], place[low : low + size] = self._split(rows[some], at[some] - first - low, size, total[some], weight[some])
            split = np.flatnonzero(feature >= 0)
            if not len(split):
                break
            threshold[split] = [self.borders[f][p] for f, p in zip(feature[split], place[split])]
            child[split] = first + count + 2 * np.arange(len(split))
            local = at[inside] - first
            inside, local = inside[feature[local] >= 0], local[feature[local] >= 0]
            at[inside] = child[local] + (self.ranges[rows[inside], feature[local]] > place[local])
            first, count = first + count, 2 * len(split)
            nodes.append((np.full(count, -1), np.zeros(count), np.zeros(count, dtype=np.int64)))
        return *(np.concatenate(column) for column in zip(*nodes)), at

    def _split(self, rows: np.ndarray, local: np.ndarray, count: int, total: np.ndarray, weight: np.ndarray) -> tuple:
        """Feature (-1: none) and range of each node's best split, by the squared error that it removes."""
        cells = [local * RANGES + self.ranges[rows, k] for k in range(WIDTH)]
        sums, weights = (
            np.stack([np.bincount(cell, x, count * RANGES).reshape(count, RANGES) for cell in cells], axis=1).cumsum(axis=2)
            for x in (total, weight)
        )
        left, left_weight = sums[:, :, :-1], weights[:, :, :-1]
        right, right_weight = sums[:, :, -1:] - left, weights[:, :, -1:] - left_weight
        gain = left**2 / np.maximum(left_weight, 1) + right**2 / np.maximum(right_weight, 1)
        gain -= sums[:, :, -1:] ** 2 / np.maximum(weights[:, :, -1:], 1)
        gain[np.minimum(left_weight, right_weight) < self.settings.least] = 0
        if self.tries < WIDTH:
            gain[self.random.random((count, WIDTH)).argsort(axis=1) >= self.tries] = 0
        flat = gain.reshape(count, -1)
        best = flat.argmax(axis=1)
        feature, place = np.divmod(best, RANGES - 1)
        return np.where(flat[np.arange(count), best] > 1e-9, feature, -1), place


def _chance(hashes: np.ndarray, trees: np.ndarray, seed: int) -> np.ndarray:
    """A number in [0, 1) for each sample and tree, from the sample's hash."""
    salt = (trees + seed * 1_000_003).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return _scramble(hashes[:, None] ^ salt[None, :])


def _joined(parts: list[tuple]) -> dict[str, np.ndarray]:
    """One model from parts (roots, feature, threshold, child, value) with node numbers of their own."""
    begin = np.cumsum([0] + [len(part[1]) for part in parts])
    columns = [[p[0] + b, p[1], p[2], np.where(p[1] >= 0, p[3] + b, 0), p[4]] for p, b in zip(parts, begin)]
    return dict(zip(("roots", "feature", "threshold", "child", "value"), (np.concatenate(c) for c in zip(*columns))))


def _fit_forest(values: np.ndarray, label: np.ndarray, hashes: np.ndarray, settings: Settings) -> dict:
    share = settings.share or np.sqrt(WIDTH) / WIDTH
    grower = _Grower(values, settings, int(np.ceil(share * WIDTH)))
    often = np.cumsum(np.exp(-settings.subsample) * settings.subsample ** np.arange(8) / np.array([1, 1, 2, 6, 24, 120, 720, 5040]))
    parts, step = [], max(1, PAIRS // len(values))
    for start in range(0, settings.trees, step):
        trees = np.arange(start, min(start + step, settings.trees))
        times = np.searchsorted(often, _chance(hashes, trees, settings.seed))
        times[0, times.sum(axis=0) == 0] = 1  # of very few samples, a tree may have drawn none
        rows, tree = np.nonzero(times)
        weight = times[rows, tree].astype(float)
        feature, threshold, child, at = grower.grow(rows, tree, len(trees), label[rows], weight)
        size = len(feature)
        value = np.bincount(at, weight * label[rows], size) / np.maximum(np.bincount(at, weight, size), 1)
        parts.append((np.arange(len(trees)), feature, threshold, child, value))
    return _joined(parts)


def _auc(label: np.ndarray, score: np.ndarray) -> float | None:
    """Exact AUC, ties half; None without both classes."""
    ones = int(label.sum())
    if ones in (0, len(label)):
        return None
    _, level = np.unique(score, return_inverse=True)
    positive, negative = np.bincount(level, label), np.bincount(level, 1 - label)
    below = negative.cumsum() - negative
    return float((positive * (below + negative / 2)).sum() / (ones * (len(label) - ones)))


def _fit_boosted(values: np.ndarray, label: np.ndarray, hashes: np.ndarray, settings: Settings, checked: tuple | None) -> tuple:
    """(model, rounds, best round, its validation AUC).

    With samples ``checked`` of both classes, fitting ends once their AUC has
    not improved for some rounds, and the model is that of the best round.
    """
    grower = _Grower(values, settings, int(np.ceil((settings.share or 1) * WIDTH)))
    rows, margin, parts = np.arange(len(values)), np.zeros(len(values)), []
    watched = checked is not None and 0 < checked[1].sum() < len(checked[1])
    seen, aucs, rounds, best = np.zeros(len(checked[0])) if watched else None, [], settings.trees, None
    for tree in range(settings.trees):
        chance = 1 / (1 + np.exp(-margin))
        weight = (_chance(hashes, np.array([tree]), settings.seed)[:, 0] < settings.subsample).astype(float)
        feature, threshold, child, at = grower.grow(rows, np.zeros(len(rows), dtype=np.int64), 1, label - chance, weight)
        size = len(feature)
        error = np.bincount(at, weight * (label - chance), size)
        value = settings.rate * np.clip(error / np.maximum(np.bincount(at, weight * chance * (1 - chance), size), 1e-6), -20, 20)
        margin += value[at]
        parts.append((np.zeros(1, dtype=np.int64), feature, threshold, child, value))
        if watched:
            seen += _leaves(checked[0], _joined(parts[-1:]))[:, 0]
            aucs.append(_auc(checked[1], seen))
            rounds, best, val_auc = M.early_stopping(aucs)
            if len(aucs) - best >= M.EARLY_STOPPING_ROUNDS:
                break
    if not watched:
        return _joined(parts), rounds, None, None
    return _joined(parts[:best]), rounds, best, val_auc


def _fit_regression(values: np.ndarray, label: np.ndarray) -> dict:
    """Weights of the most likely logistic regression, by Newton's method on standardised features."""
    mean, spread = values.mean(axis=0), values.std(axis=0)
    scale = np.where(spread > 0, spread, 1)
    inputs = np.column_stack([(values - mean) / scale, np.ones(len(values))])

    def loss_of(weights: np.ndarray) -> float:
        margin = inputs @ weights
        return float(np.mean(np.logaddexp(0, margin) - label * margin))

    weights = np.zeros(WIDTH + 1)
    first = loss = loss_of(weights)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -500, 500)))
        slope = inputs.T @ (label - chance)
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs
        step = np.linalg.solve(curve + 1e-9 * len(values) * np.eye(WIDTH + 1), slope)
        while (after := loss_of(weights + step)) > loss and np.abs(step).max() > 1e-9:
            step /= 2
        # Where a plane tells the classes apart, weights would grow without end and scores become equal.
        if loss - after <= 1e-6 * first:
            break
        weights, loss = weights + step, after
    return _regression(weights[:-1] / scale, weights[-1] - (weights[:-1] / scale * mean).sum())


def _regression(weights: np.ndarray, constant: float) -> dict:
    return {"roots": [], "feature": [], "threshold": [], "child": [], "value": np.append(weights, constant)}


def _leaves(values: np.ndarray, model: dict) -> np.ndarray:
    """The value of the leaf that each sample reaches in each tree."""
    feature, threshold, child, value = (np.asarray(model[c]) for c in ("feature", "threshold", "child", "value"))
    at = np.tile(np.asarray(model["roots"], dtype=np.int64), (len(values), 1))
    rows = np.arange(len(values))[:, None]
    while (inner := feature[at] >= 0).any():
        right = values[rows, np.maximum(feature[at], 0)] > threshold[at]
        at = np.where(inner, child[at] + right, at)
    return value[at]


def scores(values: np.ndarray, kind: str, model: dict) -> np.ndarray:
    """Class-1 probability of each sample."""
    if kind == LOGISTIC_REGRESSION:
        weights = np.asarray(model["value"])
        return 1 / (1 + np.exp(-np.clip((values * weights[:-1]).sum(axis=1) + weights[-1], -700, 700)))
    step = max(1, PAIRS // max(1, len(model["roots"])))
    sums = [_leaves(values[k : k + step], model).sum(axis=1) for k in range(0, len(values), step)]
    total = np.concatenate(sums) if sums else np.zeros(0)
    return total / len(model["roots"]) if kind == M.RANDOM_FOREST else 1 / (1 + np.exp(-total))


# ------------------------------------------------------------ all models


def _flat(samples: DataFrame) -> list:
    return [F.col("features")[k].alias(f"f{k}") for k in range(WIDTH)]


def _values(rows: pd.DataFrame) -> np.ndarray:
    return rows[[f"f{k}" for k in range(WIDTH)]].to_numpy(dtype=np.float64)


def _fit_group(rows: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
    names = [part.split()[0] for part in FITTED_SCHEMA.split(", ")]
    if requests.empty:
        return pd.DataFrame(columns=names)
    request, started = requests.iloc[0], time.time()
    rows = rows.sort_values(["row", "label"])
    train, validation = rows[rows["dataset"] == "train"], rows[rows["dataset"] == "validation"]
    kind, result = request["kind"], {"error": None, "rounds": None, "best_iteration": None, "val_auc": None}
    values, label, hashes = _values(train), train["label"].to_numpy(dtype=float), train["row"].to_numpy(dtype=np.int64).view(np.uint64)
    checked = _values(validation), validation["label"].to_numpy(dtype=float)
    try:
        if train.empty:
            raise LookupError("No training samples")
        settings = Settings.of(json.loads(request["settings"]), kind)
        if kind == M.BOOSTED_TREES:
            stop = checked if request["stop_early"] else None
            model, result["rounds"], result["best_iteration"], result["val_auc"] = _fit_boosted(values, label, hashes, settings, stop)
        else:
            model = _fit_regression(values, label) if kind == LOGISTIC_REGRESSION else _fit_forest(values, label, hashes, settings)
        result |= model | {"val_auc": _auc(checked[1], scores(checked[0], kind, model))}
    except LookupError as problem:
        result["error"] = str(problem)
    except ValueError as problem:
        result["error"] = f"Hyperparameters not accepted: {problem}"
    result |= {c: request[c] for c in ("request", *KEY, "kind")}
    result |= {"training_samples": len(train), "seconds": time.time() - started}
    return pd.DataFrame([[result.get(name) for name in names]], columns=names)


def _parsed(trees: list[str], rate: list[float]) -> dict:
    """MLlib's regression trees, from their descriptions."""
    parts = []
    for text, factor in zip(trees, rate):
        feature, threshold, child, value, todo = [-1], [0.0], [0], [0.0], [0]
        for line in text.splitlines():
            if test := re.match(r"\s*If \(feature (\d+) <= (\S+)\)", line):
                node = todo.pop()
                feature[node], threshold[node], child[node] = int(test[1]), float(test[2]), len(feature)
                todo += [len(feature) + 1, len(feature)]
                for column, blank in ((feature, -1), (threshold, 0.0), (child, 0), (value, 0.0)):
                    column += [blank, blank]
            elif leaf := re.match(r"\s*Predict: (\S+)", line):
                value[todo.pop()] = float(leaf[1]) * factor
        parts.append((np.zeros(1, dtype=np.int64), *(np.array(c) for c in (feature, threshold, child, value))))
    return _joined(parts)


def _fit_across_tasks(samples: DataFrame, request) -> tuple:
    """One request with too many samples for a task, fitted by MLlib."""
    started, spark = time.time(), samples.sparkSession
    own = samples.where((F.col("provider") == request["provider"]) & (F.col("product_id") == request["product_id"]))
    own = M.with_vectors(own)
    train, validation = own.where("dataset = 'train'"), own.where("dataset = 'validation'")
    kind, count, rounds, best, auc = request["kind"], train.count(), None, None, None
    identity = (request["request"], request["provider"], request["product_id"], kind, count)
    columns = {"featuresCol": M.FEATURES_COL, "labelCol": M.LABEL_COL}
    try:
        settings = Settings.of(json.loads(request["settings"]), kind)
    except ValueError as problem:
        return *identity, None, None, None, 0.0, f"Hyperparameters not accepted: {problem}", *[None] * 5
    if not count:
        return *identity, None, None, None, 0.0, "No training samples", *[None] * 5
    trees = columns | {
        "maxDepth": settings.depth, "subsamplingRate": settings.subsample, "seed": settings.seed, "minInstancesPerNode": settings.least,
        "maxMemoryInMB": M.TREE_MEMORY_MB,
    }
    if kind == LOGISTIC_REGRESSION:
        fitted = LogisticRegression(**columns).fit(train)
        model = _regression(fitted.coefficients.toArray(), fitted.intercept)
    elif kind == M.BOOSTED_TREES:
        share = str(float(settings.share)) if settings.share else "all"
        fitted = GBTClassifier(maxIter=settings.trees, stepSize=settings.rate, featureSubsetStrategy=share, **trees).fit(train)
        # MLlib's margin is half the logarithm of the odds.
        model = _parsed([tree.toDebugString for tree in fitted.trees], [2 * w for w in fitted.treeWeights])
        rounds = settings.trees
        if request["stop_early"]:
            auc_of = {r["round"]: r["auc"] for r in X.roc_auc(_each_round(validation, model), ["round"]).collect()}
            rounds, best, auc = M.early_stopping([auc_of.get(k) for k in range(len(model["roots"]))])
            if best and best < len(model["roots"]):
                end = model["roots"][best]
                model = {c: model[c][:best] if c == "roots" else model[c][:end] for c in model}
    else:
        # The squared error of a 0 or 1 label ranks splits as the Gini impurity does, and a leaf predicts its share of ones.
        share = str(float(settings.share)) if settings.share else "sqrt"
        fitted = RandomForestRegressor(numTrees=settings.trees, featureSubsetStrategy=share, **trees).fit(train)
        model = _parsed([tree.toDebugString for tree in fitted.trees], [1.0] * settings.trees)
    arrays = [np.asarray(model[c]).tolist() for c in ("roots", "feature", "threshold", "child", "value")]
    row = spark.createDataFrame([(*identity, rounds, best, auc, 0.0, None, *arrays)], FITTED_SCHEMA)
    found = X.roc_auc(score_models(validation.withColumn("request", F.lit(request["request"])), row), ["request"]).first()
    return *identity, rounds, best, found["auc"] if found else None, time.time() - started, None, *arrays


def _each_round(rows: DataFrame, model: dict) -> DataFrame:
    """(label, round, score) of every sample after each round of boosting."""

    def margins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "margins": list(_leaves(_values(batch), model).cumsum(axis=1))})

    found = rows.select("label", *_flat(rows)).mapInPandas(margins, "label int, margins array<double>")
    return found.select("label", F.posexplode("margins").alias("round", "score"))


def fit_models(samples: DataFrame, requests: DataFrame) -> DataFrame:
    """The model that each request asks for, one row per request.

    ``requests`` has request (a name), provider, product_id, kind, settings
    (hyperparameters as a JSON object of texts) and stop_early.  A request that
    cannot be fitted has the reason in ``error``.  ``val_auc`` is exact.
    """
    spark, tasks = samples.sparkSession, tasks_for_groups(samples.sparkSession)
    requests = materialize(requests.select("request", *KEY, "kind", "settings", "stop_early"), "requests")
    large = samples.groupBy(*KEY).count().where(F.col("count") > GROUP_ROWS).select(*KEY)
    large = materialize(large.join(requests, KEY), "large_requests")
    small = requests.join(large.select("request"), "request", "left_anti")
    rows = samples.select(*KEY, "dataset", "label", F.xxhash64("object_key", "line_no").alias("row"), *_flat(samples))
    rows = rows.join(small.select(*KEY, F.col("request").alias("wanted_by")), KEY).drop(*KEY)
    fitted = (
        rows.repartition(tasks, "wanted_by").groupBy("wanted_by")
        .cogroup(small.repartition(tasks, "request").groupBy("request"))
        .applyInPandas(_fit_group, FITTED_SCHEMA)
    )
    fitted = materialize(fitted, "fitted")
    # One row per model of a product that has more samples than a task should hold.
    alone = large.collect()
    if not alone:
        return fitted
    with ThreadPoolExecutor(max_workers=M.FIT_THREADS) as pool:
        across = list(pool.map(lambda request: _fit_across_tasks(samples, request), alone))
    return fitted.unionByName(materialize(spark.createDataFrame(across, FITTED_SCHEMA), "fitted_across_tasks"))


def score_models(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``score`` to samples that name their model in ``request``; those without a model are left out."""
    tasks = tasks_for_groups(samples.sparkSession)
    columns = [c for c in samples.columns if c not in ("features", M.FEATURES_COL, M.LABEL_COL, M.PRODUCT_COL, "score")]
    # A model with very many samples is applied to parts of them, each with a copy of the model.
    parts = samples.groupBy("request").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).alias("parts"))
    wanted = models.join(parts, "request").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)))
    names = ["roots", "feature", "threshold", "child", "value"]
    wanted = wanted.select(F.col("request").alias("model"), F.col("part").alias("model_part"), "kind", *names)
    dealt = samples.join(parts, "request").withColumn("part", F.pmod(F.xxhash64(*columns), "parts").cast("int"))

    def score(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or known.empty:
            return pd.DataFrame(columns=[*columns, "score"])
        return rows[columns].assign(score=scores(_values(rows), known["kind"].iloc[0], known.iloc[0][names].to_dict()))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in samples.select(columns).dtypes) + ", score double"
    return (
        dealt.select(*columns, "part", *_flat(samples)).repartition(tasks, "request", "part").groupBy("request", "part")
        .cogroup(wanted.repartition(tasks, "model", "model_part").groupBy("model", "model_part"))
        .applyInPandas(score, schema)
    )


# ---------------------------------------------------------- saved models


class GroupedModel(Transformer):
    """One saved model, used like a classifier of MLlib."""

    def __init__(self, kind: str, model: dict):
        super().__init__()
        self.kind, self.model = kind, model

    @classmethod
    def load(cls, path: str) -> GroupedModel:
        row = SparkSession.active().read.option("pathGlobFilter", "*.parquet").parquet(path).first()
        return cls(row["kind"], {c: row[c] for c in ("roots", "feature", "threshold", "child", "value")})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        kind, model = self.kind, self.model

        @F.pandas_udf("double")
        def score(features: pd.Series) -> pd.Series:
            return pd.Series(scores(np.array(features.tolist(), dtype=np.float64).reshape(-1, WIDTH), kind, model))

        scored = dataset.withColumn("probability", score("features"))
        prediction = X.classify(F.col("probability")).cast("double")
        return scored.withColumn("prediction", prediction).withColumn(
            "probability", array_to_vector(F.array(1 - F.col("probability"), F.col("probability")))
        )


def save_grouped(models: DataFrame, folder: str) -> DataFrame:
    """Save each fitted model in a folder of its own; ``models`` has its name in ``saved_as``.

    Returns the models' ``saved_as`` and ``model_path``.
    """
    spark = models.sparkSession
    columns = [part.split()[0] for part in FITTED_SCHEMA.split(", ")]
    models.repartition(tasks_for_groups(spark), "saved_as").select("saved_as", *columns).write.partitionBy("saved_as").parquet(folder)
    saved = models.select("saved_as", F.concat(F.lit(folder + "/saved_as="), "saved_as").alias("model_path"))
    about = json.dumps({"class": f"{__name__}.{GroupedModel.__name__}", "uid": GroupedModel.__name__, "paramMap": {}})
    with ThreadPoolExecutor(max_workers=M.FIT_THREADS) as pool:
        # The names alone pass through here, a bounded number at a time.
        for paths in batched(saved.select("model_path").toLocalIterator(), 1000):
            list(pool.map(lambda row: write_text_file(spark, row["model_path"] + "/metadata", about), paths))
    return saved


def saved_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """All models saved in folders ``run=...`` under ``folder``, with their ``model_path``."""
    reader = spark.read.schema(FITTED_SCHEMA + ", run string, saved_as string").option("pathGlobFilter", "*.parquet")
    path = F.concat(F.lit(folder + "/run="), "run", F.lit("/saved_as="), "saved_as")
    return reader.parquet(folder).withColumn("model_path", path)
