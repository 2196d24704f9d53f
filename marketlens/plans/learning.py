"""Learning jobs: train, save, score and evaluate per-product classifiers."""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from marketlens.operators import KEY
from marketlens.operators import bucket as B
from marketlens.operators import forests as R
from marketlens.operators import grouped_models as A
from marketlens.operators import ingest as G
from marketlens.operators import metrics as X
from marketlens.operators import models as M
from marketlens.operators import tasks as T
from marketlens.session import ship_python_package, storage_for
from marketlens.sources.stored import append_new, materialize, path_exists, read_appended, write_versioned
from marketlens.sources.tables import read_table

INDEX_SCHEMA = StructType(
    [
        StructField("provider", StringType()),
        StructField("product_id", StringType()),
        StructField("version", IntegerType()),
        StructField("model_path", StringType()),
        StructField("saved_at", TimestampType()),
    ]
)


def model_stores(spark: SparkSession, data_dir: str) -> dict[str, str]:
    base = storage_for(spark, data_dir, "models")
    return {
        "models": base + "/saved",
        "forests": base + "/forests",
        "index": base + "/index",
        "reports": base + "/training_reports",
        "events": base + "/training_events",
        "predictions": base + "/predictions",
        "prediction_reports": base + "/prediction_reports",
        "unscored": base + "/products_without_model",
        "tasks": base + "/task_ledger",
    }


def _binary_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.binary_samples(B.read_libsvm(read_table(spark, data_dir, "bucket_lines"))).select(*B.LIBSVM_COLUMNS)


def labelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary-labelled train and validation samples with feature vectors."""
    return M.with_vectors(_binary_samples(spark, data_dir))


def stored_samples(samples: DataFrame) -> DataFrame:
    """Store the parsed samples once, a folder per product, so that fits and scoring read only their product's rows."""
    return materialize(samples.hint("rebalance", F.col(M.PRODUCT_COL)), "samples", [M.PRODUCT_COL])


# ---------------------------------------------------------------- model index


def read_index(spark: SparkSession, stores: dict[str, str]) -> DataFrame:
    return read_appended(spark, stores["index"], INDEX_SCHEMA)


def save_forests(spark: SparkSession, forests: DataFrame, stores: dict[str, str]) -> DataFrame:
    """Save the forests of one run, each product's as its next version, and return their rows of the index."""
    run = uuid.uuid4().hex
    forests.write.partitionBy(*KEY).parquet(f"{stores['forests']}/run={run}")
    before = read_index(spark, stores).groupBy(*KEY).agg(F.max("version").alias("last"))
    path = F.format_string(f"{stores['forests']}/run={run}/provider=%s/product_id=%s", *KEY)
    rows = materialize(
        forests.select(*KEY).distinct().join(before, KEY, "left").select(
            *KEY, (F.coalesce("last", F.lit(0)) + 1).cast("int").alias("version"), path.alias("model_path"),
            F.current_timestamp().alias("saved_at"),
        ),
        "index_rows",
    )
    rows.write.mode("append").parquet(stores["index"])
    return rows


def saved_forests(spark: SparkSession, stores: dict[str, str]) -> DataFrame:
    """All saved forests with their ``version``."""
    run = F.regexp_extract("model_path", "/run=([0-9a-f]+)/", 1)
    index = read_index(spark, stores).select(*KEY, "version", run.alias("run"))
    if not path_exists(spark, stores["forests"]):
        return spark.createDataFrame([], R.FOREST_SCHEMA + ", version int")
    saved = spark.read.schema(R.FOREST_SCHEMA + ", run string").parquet(stores["forests"])
    return saved.join(index, [*KEY, "run"]).drop("run")


def latest_forests(spark: SparkSession, stores: dict[str, str]) -> DataFrame:
    """Each product's forest of the highest version."""
    latest = read_index(spark, stores).groupBy(*KEY).agg(F.max("version").alias("version"))
    return saved_forests(spark, stores).join(latest, [*KEY, "version"]).drop("version")


def save_models(spark: SparkSession, fits: list[M.FitResult], stores: dict[str, str]) -> dict[tuple[str, str], tuple[int, str]]:
    """Save each fitted model under the next version of its product; record it in the index."""
    current = {
        (r["provider"], r["product_id"]): r["version"]
        for r in read_index(spark, stores).groupBy(*KEY).agg(F.max("version").alias("version")).collect()
    }
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def save_one(f: M.FitResult) -> tuple:
        version = current.get((f.provider, f.product_id), 0) + 1
        path = f"{stores['models']}/{f.provider}/{f.product_id}/v{version:04d}-{uuid.uuid4().hex[:8]}"
        f.model.write().save(path)
        return (f.provider, f.product_id, version, path, now)

    with ThreadPoolExecutor(max_workers=M.FIT_THREADS) as pool:
        rows = list(pool.map(save_one, fits))
    saved = {(r[0], r[1]): (r[2], r[3]) for r in rows}
    if rows:
        spark.createDataFrame(rows, INDEX_SCHEMA).write.mode("append").parquet(stores["index"])
    return saved


def load_forest(spark: SparkSession, stores: dict[str, str], provider: str, product_id: str, version: int | None = None) -> DataFrame:
    """A product's forest: the given version, or the latest; unknown ones raise."""
    own = read_index(spark, stores).where((F.col("provider") == provider) & (F.col("product_id") == product_id))
    found = own.where(F.lit(True) if version is None else F.col("version") == version).agg(F.max("version")).first()[0]
    if found is None:
        raise LookupError(f"No saved model for {provider}/{product_id} version {version}")
    return saved_forests(spark, stores).where(
        (F.col("provider") == provider) & (F.col("product_id") == product_id) & (F.col("version") == found)
    ).drop("version")


# ------------------------------------------------------------------ training


def _scored(samples: DataFrame, forests: DataFrame) -> DataFrame:
    return R.score_forests(samples, forests).withColumn("prediction", X.classify(F.col("score")))


def train_models_job(spark: SparkSession, data_dir: str, correlation_id: str | None = None) -> DataFrame:
    """Fit, evaluate, save and report one random forest per product.

    All forests grow in the same passes over the samples, so each product's
    training time is that of the whole run.
    """
    ship_python_package(spark)
    stores = model_stores(spark, data_dir)
    samples = materialize(_binary_samples(spark, data_dir), "samples")
    started = time.time()
    forests = R.train_forests(samples.where(F.col("dataset") == "train"))
    seconds = time.time() - started
    saved = save_forests(spark, forests, stores)
    evaluated = M.evaluation(materialize(_scored(samples, forests), "scored"))
    hyper = F.create_map(*[x for k, v in M.FOREST_REPORTED.items() for x in (F.lit(k), F.lit(v))])
    report = saved.join(evaluated, KEY, "left").select(
        *KEY,
        F.lit(correlation_id).cast("string").alias("correlation_id"),
        F.lit(seconds).alias("training_time_seconds"),
        "train_accuracy",
        "val_accuracy",
        "train_auc",
        "val_auc",
        M.confusion_struct().alias("confusion_matrix"),
        hyper.alias("hyperparameters"),
        "model_path",
        F.lit(None).cast("int").alias("best_iteration"),
        F.lit(len(M.ORDER_FEATURES)).cast("int").alias("feature_count"),
        F.coalesce(F.col("training_samples"), F.lit(0)).cast("bigint").alias("training_samples"),
        F.coalesce(F.col("validation_samples"), F.lit(0)).cast("bigint").alias("validation_samples"),
    )
    report = materialize(report, "training_report")
    write_versioned(report, stores["reports"], "json", KEY)
    events = report.select(
        *KEY,
        "correlation_id",
        F.lit("completed").alias("status"),
        F.lit("training_completion").alias("event_type"),
        "model_path",
        (F.col("training_time_seconds") * 1000).cast("bigint").alias("training_time_ms"),
        F.col("val_accuracy").alias("accuracy"),
        F.lit(uuid.uuid4().hex).alias("job_id"),
    )
    events.write.mode("append").parquet(stores["events"])
    return report


def _ensure_models(spark: SparkSession, data_dir: str, stores: dict[str, str]) -> None:
    if not path_exists(spark, stores["index"]):
        train_models_job(spark, data_dir)


def save_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model index: one row per saved model version."""
    stores = model_stores(spark, data_dir)
    _ensure_models(spark, data_dir, stores)
    return read_index(spark, stores)


def _list_unscored(samples: DataFrame, forests: DataFrame, stores: dict[str, str]) -> None:
    """Store the products that have samples but no model, so that their absence from the scores is explained."""
    without = samples.select(*KEY).distinct().join(forests.select(*KEY).distinct(), KEY, "left_anti")
    write_versioned(without, stores["unscored"])


def score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sample with its product's latest model."""
    ship_python_package(spark)
    stores = model_stores(spark, data_dir)
    _ensure_models(spark, data_dir, stores)
    samples, forests = materialize(_binary_samples(spark, data_dir), "samples"), latest_forests(spark, stores)
    _list_unscored(samples, forests, stores)
    return _scored(samples, forests).select("object_key", "line_no", *KEY, "dataset", "label", "score", "prediction")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each order feature in every product's latest model."""
    stores = model_stores(spark, data_dir)
    _ensure_models(spark, data_dir, stores)
    return R.forest_importances(latest_forests(spark, stores))


def predict_models_job(spark: SparkSession, data_dir: str, correlation_id: str | None = None) -> DataFrame:
    """Re-score validation samples with each product's latest model and report."""
    ship_python_package(spark)
    stores = model_stores(spark, data_dir)
    _ensure_models(spark, data_dir, stores)
    validation = materialize(_binary_samples(spark, data_dir).where(F.col("dataset") == "validation"), "samples")
    forests = latest_forests(spark, stores)
    _list_unscored(validation, forests, stores)
    scored = _scored(validation, forests)
    predictions = scored.select("object_key", "line_no", *KEY, "label", "score", "prediction")
    written = spark.read.parquet(write_versioned(predictions, stores["predictions"]))
    acc = X.accuracy(written, KEY)
    auc = X.roc_auc(written, KEY)
    conf = X.confusion_matrix(written, KEY)
    report = acc.join(auc, KEY).join(conf, KEY).select(
        *KEY,
        F.lit(correlation_id).cast("string").alias("correlation_id"),
        "accuracy",
        "auc",
        M.confusion_struct().alias("confusion_matrix"),
        F.col("samples").cast("bigint").alias("sample_count"),
    )
    report = report.cache()
    write_versioned(report, stores["prediction_reports"], "json", KEY)
    return report


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest per product (100 trees, depth 6, seed 42) with validation AUC."""
    ship_python_package(spark)
    samples = materialize(_binary_samples(spark, data_dir), "samples")
    forests = R.train_forests(samples.where(F.col("dataset") == "train"))
    ev = M.evaluation(materialize(_scored(samples, forests), "scored"))
    return ev.where(F.col("training_samples").isNotNull()).select(
        *KEY,
        F.lit(100).alias("num_trees"),
        F.lit(6).alias("max_depth"),
        F.col("training_samples").cast("bigint").alias("training_samples"),
        F.coalesce(F.col("validation_samples"), F.lit(0)).cast("bigint").alias("validation_samples"),
        "val_auc",
    )


def _one_per_product(samples: DataFrame, kind: str, params: dict[str, str], stop_early: bool) -> DataFrame:
    """Requests for one model of each product with train samples; hyperparameters that no model takes raise ValueError."""
    A.Settings.of(params, kind)
    return samples.where(F.col("dataset") == "train").select(*KEY).distinct().select(
        F.concat_ws("/", *KEY).alias("request"), *KEY, F.lit(kind).alias("kind"), F.lit(json.dumps(params)).alias("settings"),
        F.lit(stop_early).alias("stop_early"),
    )


def _folder_name(name: str) -> F.Column:
    """A folder name that shows the product, for a model with the unique ``name``."""
    return F.concat(F.regexp_replace(F.concat_ws("_", *KEY), "[^A-Za-z0-9_-]", "-"), F.lit("-"), F.substring(F.sha1(name), 1, 16))


def _index_models(spark: SparkSession, models: DataFrame, order: list[str], stores: dict[str, str]) -> None:
    """Record saved models (product, model_path), each product's as its next versions in the given order."""
    before = read_index(spark, stores).groupBy(*KEY).agg(F.max("version").alias("last"))
    place = F.row_number().over(Window.partitionBy(*KEY).orderBy(*order))
    versions = models.withColumn("place", place).join(before, KEY, "left").select(
        *KEY, (F.coalesce("last", F.lit(0)) + F.col("place")).cast("int").alias("version"), "model_path",
        F.current_timestamp().alias("saved_at"),
    )
    materialize(versions, "index_rows").write.mode("append").parquet(stores["index"])


def save_each_product(fitted: DataFrame, stores: dict[str, str]) -> None:
    """Save models fitted together and record them in the index."""
    fitted = materialize(fitted.withColumn("saved_as", _folder_name("request")), "chosen_models")
    saved = A.save_grouped(fitted, f"{stores['models']}/run={uuid.uuid4().hex}")
    _index_models(fitted.sparkSession, fitted.select(*KEY, "saved_as").join(saved, "saved_as"), ["model_path"], stores)


def train_boosted_trees(spark: SparkSession, data_dir: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """Boosted trees per product with AUC-based early stopping on validation rows."""
    ship_python_package(spark)
    samples = materialize(_binary_samples(spark, data_dir), "samples")
    fitted = A.fit_models(samples, _one_per_product(samples, M.BOOSTED_TREES, M.effective_hyperparameters(overrides), True))
    auc = F.when(F.col("best_iteration").isNotNull(), F.col("val_auc")).alias("val_auc")
    return fitted.select(*KEY, "rounds", "best_iteration", "training_samples", auc)


def train_per_product(
    spark: SparkSession,
    data_dir: str,
    model_class: str = M.RANDOM_FOREST,
    overrides: dict[str, str] | None = None,
) -> DataFrame:
    """Fit a chosen estimator per product with default hyperparameters plus overrides."""
    ship_python_package(spark)
    stores = model_stores(spark, data_dir)
    samples = materialize(_binary_samples(spark, data_dir), "samples")
    params = M.effective_hyperparameters(overrides)
    kind = M.BOOSTED_TREES if model_class == M.BOOSTED_TREES else M.RANDOM_FOREST
    fitted = A.fit_models(samples, _one_per_product(samples, kind, params, False)).withColumn("saved_as", _folder_name("request"))
    saved = A.save_grouped(fitted, f"{stores['models']}-{model_class}/run={uuid.uuid4().hex}")
    hyper = F.create_map(*[x for k, v in sorted(params.items()) for x in (F.lit(k), F.lit(v))])
    return fitted.select("saved_as", *KEY, "training_samples").join(saved, "saved_as").select(
        *KEY, F.lit(model_class).alias("model_class"), hyper.alias("hyperparameters"), "training_samples", "model_path"
    )


def train_pooled_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One random forest over all products, with provider and product as categories."""
    samples = stored_samples(labelled_samples(spark, data_dir))
    n_cats = samples.select(F.countDistinct("provider", "product_id")).first()[0]
    indexers = [
        StringIndexer(inputCol=c, outputCol=c + "_idx", handleInvalid="keep") for c in ("provider", "product_id")
    ]
    assembler = VectorAssembler(inputCols=[M.FEATURES_COL, "provider_idx", "product_id_idx"], outputCol="pooled_fv")
    forest = RandomForestClassifier(
        featuresCol="pooled_fv", labelCol=M.LABEL_COL, numTrees=100, maxDepth=6, seed=42, maxBins=max(32, n_cats + 2)
    )
    model = Pipeline(stages=[*indexers, assembler, forest]).fit(samples.where(F.col("dataset") == "train"))
    validation = samples.where(F.col("dataset") == "validation")
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(validation).withColumn("score", vector_to_array("probability")[1])
    scored = scored.withColumn("prediction", X.classify(F.col("score")))
    acc = X.accuracy(scored, KEY)
    auc = X.roc_auc(scored, KEY)
    return acc.join(auc, KEY).select(
        *KEY,
        F.col("samples").cast("bigint").alias("validation_samples"),
        F.col("accuracy").alias("val_accuracy"),
        F.col("auc").alias("val_auc"),
    )


# -------------------------------------------------------------- task queue


def dispatched_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.dispatch(G.first_deliveries(read_table(spark, data_dir, "task_messages")))


def task_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and route every task message; record accepted tasks once, dead-letter the rest."""
    stores = model_stores(spark, data_dir)
    dispatched = dispatched_tasks(spark, data_dir)
    accepted = dispatched.where(F.col("status_code") == 200).select(
        *T.DISPATCH_COLUMNS, F.lit("pending").alias("state")
    )
    append_new(accepted, stores["tasks"], ["message_id"])
    rejected = dispatched.where(F.col("status_code") != 200).select(
        F.lit("task").alias("queue"),
        "message_id",
        F.col("received_at").alias("first_received_at"),
        "body",
        "status_code",
        "reason",
    )
    append_new(rejected, storage_for(spark, data_dir, "dead_letters"), ["queue", "message_id"], ["queue"])
    return dispatched.select(*T.DISPATCH_COLUMNS)


REQUESTED_SCHEMA = (
    "message_id string, provider string, product_id string, model_class string, hyperparameters map<string,string>, "
    "training_samples bigint, model_path string, val_auc double, correlation_id string, status string, "
    "training_time_ms bigint, error string"
)


def requested_stores(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Stores of the models that training tasks ask for."""
    stores = model_stores(spark, data_dir)
    return stores | {name: stores[name] + "_requested" for name in ("index", "models", "events")}


def _requested(tasks: DataFrame) -> DataFrame:
    """Training tasks with the hyperparameters in effect and the name of the model that they ask for.

    Tasks that agree in product, kind and every hyperparameter that matters
    to it ask for the same model.
    """
    own = F.coalesce("hyperparameters", F.create_map().cast("map<string,string>"))
    defaults = F.create_map(*[F.lit(x) for pair in M.DEFAULT_HYPERPARAMETERS.items() for x in pair])
    effective = F.map_concat(F.map_filter(defaults, lambda k, _: ~F.map_contains_key(own, k)), own)
    boosted = F.coalesce(F.col("model_class") == M.BOOSTED_TREES, F.lit(False))
    known = F.array(*[F.lit(x) for x in A.HYPERPARAMETERS])
    matters = F.map_filter("hyperparameters", lambda k, _: F.array_contains(known, k) & (boosted | (k != "learning_rate")))
    settings = F.to_json(F.map_from_entries(F.array_sort(F.map_entries(matters))))
    tasks = tasks.withColumn("hyperparameters", effective).withColumn("settings", settings)
    tasks = tasks.withColumn("kind", F.when(boosted, M.BOOSTED_TREES).otherwise(M.RANDOM_FOREST))
    return tasks.withColumn("request", F.sha1(F.to_json(F.struct(*KEY, "kind", "settings"))))


def train_requested_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model each accepted training task asks for.

    Tasks that ask for the same model share one fit and its saved files, each
    under a version of its own.  Messages that have a completion event are not
    trained again.  Hyperparameters that no model can be fitted with give an
    event with the error and no model.  These models have an index of their
    own, so scoring jobs go on using those of the regular training job.
    """
    ship_python_package(spark)
    stores = requested_stores(spark, data_dir)
    tasks = (
        dispatched_tasks(spark, data_dir)
        .where((F.col("status_code") == 200) & (F.col("action") == "train"))
        .select("message_id", "received_at", *KEY, "correlation_id", "model_class", "hyperparameters")
        .join(read_appended(spark, stores["events"], REQUESTED_SCHEMA).select("message_id"), "message_id", "left_anti")
    )
    tasks = materialize(_requested(tasks), "training_tasks")
    if not tasks.isEmpty():
        samples = materialize(_binary_samples(spark, data_dir), "samples")
        requests = tasks.select("request", *KEY, "kind", "settings").distinct().withColumn("stop_early", F.lit(True))
        fitted = A.fit_models(samples, requests).withColumn("saved_as", _folder_name("request"))
        saved = A.save_grouped(fitted.where(F.col("error").isNull()), f"{stores['models']}/run={uuid.uuid4().hex}")
        results = fitted.select("request", "saved_as", "training_samples", "val_auc", "seconds", "error").join(saved, "saved_as", "left")
        events = materialize(tasks.join(results, "request"), "trained_tasks")
        # Versions follow the order in which the tasks came in.
        _index_models(spark, events.where(F.col("model_path").isNotNull()), ["received_at", "message_id"], stores)
        events.select(
            "message_id", *KEY, F.coalesce("model_class", F.lit(M.RANDOM_FOREST)).alias("model_class"), "hyperparameters",
            "training_samples", "model_path", "val_auc", "correlation_id",
            F.when(F.col("error").isNull(), "completed").otherwise("failed").alias("status"),
            F.when(F.col("error").isNull(), (F.col("seconds") * 1000).cast("bigint")).alias("training_time_ms"), "error",
        ).write.mode("append").parquet(stores["events"])
    events = read_appended(spark, stores["events"], REQUESTED_SCHEMA)
    return events.drop("correlation_id", "status", "training_time_ms", "error")
