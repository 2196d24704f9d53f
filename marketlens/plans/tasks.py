"""Running the tasks of the processing queue: conversions, training and predictions."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import KEY
from marketlens.operators import grouped_models as A
from marketlens.operators import metrics as X
from marketlens.plans import bucket, learning
from marketlens.session import storage_for
from marketlens.sources.stored import append_new, materialize, read_appended, write_versioned

MODEL_NOT_FOUND = "Model not found"
PREDICTION_SCHEMA = (
    "object_key string, line_no int, provider string, product_id string, label int, score double, prediction int, version int"
)


def requested_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The models trained for tasks, numbered 1, 2, ... per product in the order that the tasks came in."""
    trained = learning.train_requested_models(spark, data_dir).where(F.col("model_path").isNotNull())
    arrived = learning.dispatched_tasks(spark, data_dir).select("message_id", "received_at")
    order = Window.partitionBy(*KEY).orderBy("received_at", "message_id")
    return trained.join(arrived, "message_id").select(*KEY, F.row_number().over(order).alias("version"), "model_path")


def predict_requested_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each prediction task's product with the model version it asks for, or else the latest.

    A version is asked for as ``v1``, ``v2`` and so on.  Each model in use
    scores its product's validation samples once, however many tasks ask for
    it.  Predictions are stored per task and sample.
    """
    versions = requested_versions(spark, data_dir)
    latest = F.max("version").over(Window.partitionBy(*KEY)) == F.col("version")
    names = F.array_compact(F.array(F.concat(F.lit("v"), "version"), F.when(latest, "")))
    named = versions.withColumn("_names", names).select(*KEY, "version", "model_path", F.explode("_names").alias("_wanted"))
    tasks = learning.dispatched_tasks(spark, data_dir).where((F.col("status_code") == 200) & (F.col("action") == "predict"))
    tasks = tasks.select("message_id", "correlation_id", *KEY, F.coalesce("model_version", F.lit("")).alias("_wanted"))
    requests = materialize(tasks.join(named, [*KEY, "_wanted"], "left").drop("_wanted"), "prediction_requests")

    models = requests.where(F.col("version").isNotNull()).select(*KEY, "version", "model_path").distinct()
    scored = spark.createDataFrame([], PREDICTION_SCHEMA)
    if not models.isEmpty():
        samples = learning.labelled_samples(spark, data_dir).where(F.col("dataset") == "validation")
        used = models.select(*KEY, F.col("model_path").alias("request")).distinct()
        saved = A.saved_grouped(spark, learning.requested_stores(spark, data_dir)["models"])
        saved = saved.drop("request", *KEY).withColumnRenamed("model_path", "request").join(used.select("request"), "request", "left_semi")
        # Versions that share a saved model share its scores.
        found = A.score_models(samples.join(used, KEY), saved).withColumnRenamed("request", "model_path")
        found = found.withColumn("prediction", X.classify(F.col("score"))).join(models, [*KEY, "model_path"])
        scored = materialize(found.select(*scored.columns), "scored")
    key = [*KEY, "version"]
    predictions = requests.select("message_id", *key).join(scored, key)
    write_versioned(predictions, storage_for(spark, data_dir, "task_runs", "predictions"), partition_by=KEY)
    metrics = X.accuracy(scored, key).join(X.roc_auc(scored, key).select(*key, "auc"), key)
    return requests.join(metrics, key, "left").select(
        "message_id",
        "correlation_id",
        *KEY,
        "version",
        F.coalesce("samples", F.lit(0)).cast("bigint").alias("sample_count"),
        "accuracy",
        "auc",
        F.when(F.col("version").isNull(), MODEL_NOT_FOUND).alias("error"),
    )


RUN_SCHEMA = (
    "message_id string, action string, provider string, product_id string, correlation_id string, status string, "
    "items bigint, error string, milliseconds bigint"
)
RESULT_COLUMNS = ["message_id", "action", *KEY, "correlation_id", "status", "items", "error"]


def _line_counts(converted: DataFrame) -> DataFrame:
    return converted.groupBy(*KEY).agg(F.count(F.lit(1)).alias("items"))


def run_tasks(spark: SparkSession, data_dir: str, order_files: str) -> DataFrame:
    """Run every accepted task once and report how each ended.

    Tasks of one kind run together.  ``items`` counts the samples or lines a
    task worked on; a task without any has failed, with the reason in
    ``error``.  A task's completion event is stored when its kind is done,
    and tasks that have one do not run again.  ``order_files`` is the folder
    of order CSV files that conversion tasks for orders work on.
    """
    events = storage_for(spark, data_dir, "task_runs", "events")
    accepted = learning.dispatched_tasks(spark, data_dir).where(F.col("status_code") == 200)
    accepted = accepted.select("message_id", "action", "data_type", "correlation_id", *KEY)
    todo = materialize(accepted.join(read_appended(spark, events, RUN_SCHEMA), "message_id", "left_anti"), "tasks")

    def train(tasks: DataFrame) -> DataFrame:
        learning.train_requested_models(spark, data_dir)
        store = learning.requested_stores(spark, data_dir)["events"]
        trained = read_appended(spark, store, learning.REQUESTED_SCHEMA)
        items = F.when(F.col("model_path").isNotNull(), F.col("training_samples"))
        return tasks.join(trained.select("message_id", items.alias("items"), "error"), "message_id", "left")

    def convert(tasks: DataFrame, lines: DataFrame) -> DataFrame:
        return tasks.join(_line_counts(lines), KEY, "left").withColumn("error", F.lit("No lines to convert"))

    def convert_candles(tasks: DataFrame) -> DataFrame:
        return convert(tasks, bucket.convert_csv_to_libsvm(spark, data_dir, products=tasks.select(*KEY).distinct()))

    def convert_orders(tasks: DataFrame) -> DataFrame:
        output = storage_for(spark, data_dir, "converted_orders")
        return convert(tasks, bucket.convert_order_csv(spark, order_files, output, tasks.select(*KEY).distinct()))

    def predict(tasks: DataFrame) -> DataFrame:
        error = F.coalesce("error", F.lit("No validation samples")).alias("error")
        predicted = predict_requested_models(spark, data_dir)
        return tasks.join(predicted.select("message_id", F.col("sample_count").alias("items"), error), "message_id", "left")

    # Predictions come last, as they use the models that the training tasks save.
    kinds = [("convert", "candle", convert_candles), ("convert", "order", convert_orders), ("train", None, train), ("predict", None, predict)]
    for action, data_type, run in kinds:
        tasks = todo.where((F.col("action") == action) & F.col("data_type").eqNullSafe(F.lit(data_type)))
        if tasks.isEmpty():
            continue
        started = time.time()
        ended = materialize(run(tasks).withColumn("items", F.coalesce("items", F.lit(0)).cast("bigint")), "ended_tasks")
        done = F.col("items") > 0
        ended = ended.withColumn("status", F.when(done, "completed").otherwise("failed"))
        ended = ended.withColumn("error", F.when(~done, F.col("error")))
        took = F.lit(int((time.time() - started) * 1000)).cast("bigint")
        append_new(ended.select(*RESULT_COLUMNS, took.alias("milliseconds")), events, ["message_id"])
    return read_appended(spark, events, RUN_SCHEMA).select(*RESULT_COLUMNS)
