"""Comparing models: candidate estimators on the same samples, and saved versions over time."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import KEY
from marketlens.operators import grouped_models as A
from marketlens.operators import metrics as X
from marketlens.operators import models as M
from marketlens.plans import learning
from marketlens.sources.stored import materialize
from marketlens.sources.tables import read_table


# Hyperparameters of the library's own estimators, by their names in training tasks.
KNOWN = {
    M.RANDOM_FOREST: set(A.HYPERPARAMETERS) - {"learning_rate"},
    M.BOOSTED_TREES: set(A.HYPERPARAMETERS),
    A.LOGISTIC_REGRESSION: set(),
}


@dataclass(frozen=True)
class Candidate:
    """A named estimator with its hyperparameters.

    The estimator is the name of one of the library's own, which are fitted
    for all products together, or any MLlib classifier, which is fitted
    product by product.  MLlib's hyperparameters have their MLlib names.
    """

    name: str
    estimator: object
    hyperparameters: dict = field(default_factory=dict)

    def configured(self):
        """The estimator with its hyperparameters set, or their texts; one that it does not know raises an error."""
        if isinstance(self.estimator, str):
            if unknown := self.hyperparameters.keys() - KNOWN[self.estimator]:
                raise ValueError(f"{self.estimator} has no hyperparameter {', '.join(sorted(unknown))}")
            texts = {name: str(value) for name, value in self.hyperparameters.items()}
            A.Settings.of(texts, self.estimator)
            return texts
        columns = {"featuresCol": M.FEATURES_COL, "labelCol": M.LABEL_COL}
        settings = (self.hyperparameters | columns).items()
        return self.estimator.copy({self.estimator.getParam(name): value for name, value in settings})


def default_candidates() -> list[Candidate]:
    trees = {"n_estimators": 100, "max_depth": 6, "random_state": 42}
    return [
        Candidate(M.RANDOM_FOREST, M.RANDOM_FOREST, trees),
        Candidate(M.BOOSTED_TREES, M.BOOSTED_TREES, trees | {"learning_rate": 0.1, "subsample": 1.0}),
        Candidate(A.LOGISTIC_REGRESSION, A.LOGISTIC_REGRESSION),
    ]


COMPARED_SCHEMA = (
    "provider string, product_id string, candidate string, training_samples bigint, val_auc double, best boolean"
)


def compare_estimators(spark: SparkSession, data_dir: str, candidates: list[Candidate] | None = None) -> DataFrame:
    """Fit every candidate on every product's samples, and save each product's best model.

    The best is the one with the highest validation AUC; ties, and products
    without an AUC, go to the earliest in the list.  Products whose training
    samples lack a class are left out.
    """
    learning.ship_python_package(spark)
    candidates = default_candidates() if candidates is None else candidates
    settings = {c.name: c.configured() for c in candidates}
    own = [c for c in candidates if isinstance(c.estimator, str)]
    brought = [c.name for c in candidates if not isinstance(c.estimator, str)]
    samples = learning.labelled_samples(spark, data_dir)
    samples = learning.stored_samples(samples) if brought else materialize(samples, "samples")
    train = samples.where(F.col("dataset") == "train")
    counts = train.groupBy(*KEY).agg(F.count(F.lit(1)).alias("training_samples"), F.countDistinct("label").alias("_classes"))
    counts = materialize(counts.where("_classes = 2").drop("_classes"), "trained_products")
    if counts.isEmpty() or not candidates:
        return spark.createDataFrame([], COMPARED_SCHEMA)
    places = {c.name: place for place, c in enumerate(candidates)}
    aucs = spark.createDataFrame([], "provider string, product_id string, candidate string, _place int, val_auc double")
    fitted = None
    if own:
        kinds = spark.createDataFrame(
            [(c.name, places[c.name], c.estimator, json.dumps(settings[c.name]), False) for c in own],
            "candidate string, _place int, kind string, settings string, stop_early boolean",
        )
        requests = counts.select(*KEY).crossJoin(kinds).withColumn("request", F.concat_ws("/", *KEY, "_place"))
        fitted = A.fit_models(samples, requests).join(requests.select("request", "candidate", "_place"), "request")
        aucs = aucs.unionByName(fitted.select(*aucs.columns))
    fits = {}
    if brought:
        # One row per product, each of which gets a model of its own.
        products = [(r["provider"], r["product_id"]) for r in counts.select(*KEY).collect()]
        validation = samples.where(F.col("dataset") == "validation")
        for name in brought:
            fits[name] = M.fit_each(train, products, lambda provider, product: settings[name])
            scored = materialize(M.score_each(fits[name], validation).select(*KEY, "label", "score"), "scored")
            auc = counts.select(*KEY).join(X.roc_auc(scored, KEY), KEY, "left")
            auc = auc.withColumn("candidate", F.lit(name)).withColumn("_place", F.lit(places[name]))
            aucs = aucs.unionByName(auc.withColumnRenamed("auc", "val_auc").select(*aucs.columns))
    rank = F.row_number().over(Window.partitionBy(*KEY).orderBy(F.col("val_auc").desc_nulls_last(), "_place"))
    compared = aucs.withColumn("best", rank == 1).join(counts, KEY)
    compared = materialize(compared.select(*KEY, "candidate", "training_samples", "val_auc", "best"), "compared")
    stores = learning.model_stores(spark, data_dir)
    stores |= {name: stores[name] + "_compared" for name in ("index", "models")}
    best = compared.where("best").select(*KEY, "candidate")
    if own:
        learning.save_each_product(fitted.join(best, [*KEY, "candidate"], "left_semi").drop("candidate", "_place"), stores)
    if brought:
        chosen = {(r["provider"], r["product_id"]): r["candidate"] for r in best.collect()}
        learning.save_models(spark, [fit for name in fits for fit in fits[name] if chosen[fit.provider, fit.product_id] == name], stores)
    return compared


def drift(evaluations: DataFrame) -> DataFrame:
    """The change in validation AUC from each model version to the product's next evaluated one.

    A version's latest evaluation counts, also where it has no AUC.  Rows
    without a version name no model and are left out.
    """
    latest = F.max_by("val_auc", F.struct("evaluated_at", "evaluation_id"))
    auc = F.when(~F.isnan("val_auc"), F.col("val_auc")).alias("val_auc")
    versions = evaluations.where(F.col("model_version").isNotNull()).groupBy(*KEY, "model_version")
    versions = versions.agg(latest.alias("val_auc")).select(*KEY, "model_version", auc)
    earlier = Window.partitionBy(*KEY).orderBy("model_version")
    compared = versions.select(
        *KEY, "model_version", F.lag("model_version").over(earlier).alias("previous_version"), "val_auc",
        F.lag("val_auc").over(earlier).alias("previous_val_auc"),
    )
    return compared.where(F.col("previous_version").isNotNull()).withColumn(
        "auc_change", F.col("val_auc") - F.col("previous_val_auc")
    )


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's change in validation AUC between consecutive model versions."""
    return drift(read_table(spark, data_dir, "model_evaluations"))
