"""Per-product classifiers with MLlib: fit, score, evaluate, persist.

Samples are ``(provider, product_id, dataset, label, features)`` rows with
the eight order features.  Each product gets its own model, fitted by a
distributed MLlib job on that product's rows alone: samples are stored in
one folder per product.  Several fits run concurrently from a small thread
pool, as Spark schedules jobs from different threads side by side.  This serves
estimators of the caller's choice and single training tasks; the regular
random forests of all products grow together (:mod:`marketlens.operators.forests`).
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import KEY
from marketlens.operators import metrics as X
from marketlens.schemas import ORDER_FEATURES

RANDOM_FOREST = "random_forest"
BOOSTED_TREES = "boosted_trees"
DEFAULT_HYPERPARAMETERS = {
    "n_estimators": "100",
    "max_depth": "6",
    "learning_rate": "0.1",
    "subsample": "0.8",
    "random_state": "42",
}
FOREST_REPORTED = {"n_estimators": "100", "max_depth": "6", "random_state": "42"}
EARLY_STOPPING_ROUNDS = 10
FIT_THREADS = 8
# Memory per tree-level pass: a larger budget grows more nodes per pass over the data.
TREE_MEMORY_MB = 1024

FEATURES_COL = "fv"
LABEL_COL = "label_d"
# Provider and product in one value, by which stored samples are partitioned.
PRODUCT_COL = "product_key"


def with_vectors(samples: DataFrame) -> DataFrame:
    return samples.withColumn(FEATURES_COL, array_to_vector("features")).withColumn(
        LABEL_COL, F.col("label").cast("double")
    ).withColumn(PRODUCT_COL, F.concat_ws("/", *KEY))


def product_rows(samples: DataFrame, provider: str, product_id: str) -> DataFrame:
    return samples.where(F.col(PRODUCT_COL) == f"{provider}/{product_id}")


def effective_hyperparameters(overrides: dict[str, str] | None = None) -> dict[str, str]:
    params = dict(DEFAULT_HYPERPARAMETERS)
    params.update(overrides or {})
    return params


@dataclass
class FitResult:
    provider: str
    product_id: str
    model: object
    seconds: float
    extra: dict = field(default_factory=dict)


def fit_each(
    samples: DataFrame,
    products: list[tuple[str, str]],
    make: Callable[[str, str], object],
    threads: int = FIT_THREADS,
) -> list[FitResult]:
    """Fit ``make(provider, product)`` on each product's rows; fits run concurrently."""
    def fit_one(key: tuple[str, str]) -> FitResult:
        provider, product = key
        started = time.time()
        model = make(provider, product).fit(product_rows(samples, provider, product))
        return FitResult(provider, product, model, time.time() - started)

    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        return list(pool.map(fit_one, products))


def class1_score(model, rows: DataFrame) -> DataFrame:
    """Class-1 probability (or the plain prediction when there is none) as ``score``."""
    out = model.transform(rows)
    if "probability" in out.columns:
        # A model that has only seen class 0 knows no second probability.
        score = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    else:
        score = F.col("prediction").cast("double")
    drop = [c for c in ("rawPrediction", "probability", "prediction") if c in out.columns]
    return out.withColumn("score", score).drop(*drop)


def score_each(fits: list[FitResult], samples: DataFrame) -> DataFrame:
    """Score every product's rows with its own model, as one union; without models, there are no rows.

    Callers that derive several metrics checkpoint the result, so each model
    scores its rows once.
    """
    scored = None
    for f in fits:
        part = class1_score(f.model, product_rows(samples, f.provider, f.product_id))
        scored = part if scored is None else scored.unionByName(part)
    if scored is None:
        scored = samples.where(F.lit(False)).withColumn("score", F.lit(None).cast("double"))
    return scored.withColumn("prediction", X.classify(F.col("score")))


def evaluation(scored: DataFrame) -> DataFrame:
    """Accuracy and AUC per product and dataset, confusion counts of validation rows."""
    group = [*KEY, "dataset"]
    acc = X.accuracy(scored, group)
    auc = X.roc_auc(scored, group)
    metrics = acc.join(auc, group)
    train = metrics.where(F.col("dataset") == "train").select(
        *KEY, F.col("accuracy").alias("train_accuracy"), F.col("auc").alias("train_auc"), F.col("samples").alias("training_samples")
    )
    val = metrics.where(F.col("dataset") == "validation").select(
        *KEY, F.col("accuracy").alias("val_accuracy"), F.col("auc").alias("val_auc"), F.col("samples").alias("validation_samples")
    )
    confusion = X.confusion_matrix(scored.where(F.col("dataset") == "validation"), KEY)
    return train.join(val, KEY, "full").join(confusion, KEY, "left")


def confusion_struct() -> F.Column:
    return F.struct(
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ["true_positive", "true_negative", "false_positive", "false_negative"]
        ]
    )


def early_stopping(aucs: list[float | None], patience: int = EARLY_STOPPING_ROUNDS) -> tuple[int, int | None, float | None]:
    """Rounds fitted, best round (1-based) and its AUC under AUC-patience stopping."""
    if not aucs or any(a is None for a in aucs):
        return len(aucs), None, None
    best, best_round = float("-inf"), 0
    for m, auc in enumerate(aucs, 1):
        if auc > best:
            best, best_round = auc, m
        if m - best_round >= patience:
            return m, best_round, best
    return len(aucs), best_round, best
