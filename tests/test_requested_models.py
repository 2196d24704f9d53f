"""Tasks of the processing queue: run once, with models saved as reported and used as asked for."""

import json

from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import functions as F

from marketlens.operators import metrics, models
from marketlens.plans import bucket, learning, tasks


def write_tables(spark, source, folder, bodies):
    """Tables with made-up task messages ``bodies``; returns the samples' largest product."""
    # At the smallest scale no product has both sets: half of each product's training lines become validation lines.
    lines = spark.read.parquet(f"{source}/bucket_lines.parquet").where("object_key like '%/train/%'")
    moved = F.when(F.col("line_no") % 2 == 0, F.replace("object_key", F.lit("/train/"), F.lit("/validation/")))
    lines.withColumn("object_key", F.coalesce(moved, "object_key")).write.parquet(f"{folder}/bucket_lines.parquet")
    samples = learning.labelled_samples(spark, folder)
    largest = samples.groupBy("provider", "product_id").count().orderBy(F.desc("count")).first()
    product = {"provider": largest["provider"], "product_id": largest["product_id"]}
    template = spark.read.parquet(f"{source}/task_messages.parquet")
    sent = template.select("sent_at", "received_at").where("sent_at is not null and received_at is not null").limit(1)
    rows = [(k, json.dumps(product | v)) for k, v in bodies.items()]
    messages = spark.createDataFrame(rows, "message_id string, body string")
    messages.crossJoin(sent).select(*template.columns).write.parquet(f"{folder}/task_messages.parquet")
    return product


def validation_auc(spark, folder, product, path):
    """The AUC of a saved model on its product's validation samples."""
    model = DefaultParamsReader.loadParamsInstance(path, spark.sparkContext)
    rows = models.product_rows(learning.labelled_samples(spark, folder), **product).where(F.col("dataset") == "validation")
    return metrics.roc_auc(models.class1_score(model, rows), ["provider", "product_id"]).first()["auc"]


def test_each_task_is_trained_once_and_saves_the_reported_model(spark, sf0001, tmp_path):
    few = {"n_estimators": "14", "max_depth": "3"}
    # A boosted model, and a product that has no samples.
    product = write_tables(spark, sf0001, str(tmp_path), {
        "m1": {"action": "train", "correlation_id": "c1", "model_class": "boosted_trees", "hyperparameters": few},
        "m2": {"provider": "NOWHERE", "product_id": "A-B", "action": "train", "correlation_id": "c2"},
    })
    first = {r["message_id"]: r for r in learning.train_requested_models(spark, str(tmp_path)).collect()}
    again = {r["message_id"]: r for r in learning.train_requested_models(spark, str(tmp_path)).collect()}
    assert first == again
    assert (first["m2"]["training_samples"], first["m2"]["model_path"], first["m2"]["val_auc"]) == (0, None, None)

    assert first["m1"]["val_auc"] is not None
    assert abs(validation_auc(spark, str(tmp_path), product, first["m1"]["model_path"]) - first["m1"]["val_auc"]) < 1e-9


def test_accepted_tasks_run_once_with_the_model_version_they_ask_for(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    train = {"action": "train", "correlation_id": "c"}
    predict = {"action": "predict", "correlation_id": "c"}
    product = write_tables(spark, sf0001, folder, {
        "t1": train | {"hyperparameters": {"n_estimators": "3", "max_depth": "1"}},
        "t2": train | {"hyperparameters": {"n_estimators": "9", "max_depth": "5"}},
        "t3": train | {"hyperparameters": {"max_depth": "deep"}},
        "p1": predict, "p2": predict | {"model_version": "v1"}, "p3": predict | {"model_version": "v3"},
        "c1": {"action": "convert", "correlation_id": "c"},
        "c2": {"action": "convert", "correlation_id": "c", "data_type": "candle"},
        "x": {"action": "unknown", "correlation_id": "c"},
    })
    # Two made-up orders, the first with a comma, a quote and a line break in one field.
    orders = tmp_path / "orders" / f"provider={product['provider']}" / f"product_id={product['product_id']}" / "message_id=m"
    orders.mkdir(parents=True)
    (orders / "orders.csv").write_text('1.5,"a,""b\nc",,4,5,6,7,8,SELL\n1,2,3,4,5,6,7,NaN,HOLD\n')
    lines = bucket.convert_order_csv(spark, str(tmp_path / "orders"), str(tmp_path / "converted"))
    assert [tuple(r) for r in lines.select("message_id", "line_no", "libsvm").orderBy("line_no").collect()] == [
        ("m", 1, "1 1:1.5 2:0 3:0 4:4 5:5 6:6 7:7 8:8"), ("m", 2, "0 1:1 2:2 3:3 4:4 5:5 6:6 7:7 8:0")
    ]

    ended = {r["message_id"]: r for r in tasks.run_tasks(spark, folder, str(tmp_path / "orders")).collect()}
    assert {k for k, r in ended.items() if r["status"] == "completed"} == {"t1", "t2", "p1", "p2", "c1"}
    assert {k for k, r in ended.items() if r["error"]} == {"t3", "p3", "c2"}
    assert ended["c1"]["items"] == 2 and ended["p1"]["items"] == ended["p2"]["items"] > 0
    paths = {r["message_id"]: r["model_path"] for r in learning.train_requested_models(spark, folder).collect()}
    predicted = {r["message_id"]: r for r in tasks.predict_requested_models(spark, folder).collect()}
    for request, version, trained in (("p1", 2, "t2"), ("p2", 1, "t1")):
        assert predicted[request]["version"] == version
        assert abs(predicted[request]["auc"] - validation_auc(spark, folder, product, paths[trained])) < 1e-9
    assert (predicted["p3"]["version"], predicted["p3"]["sample_count"]) == (None, 0)
    again = {r["message_id"]: r for r in tasks.run_tasks(spark, folder, str(tmp_path / "orders")).collect()}
    assert again == ended


def test_converted_files_are_written_by_several_tasks(spark, tmp_path):
    # Made-up candle lines, one in each of 40 objects.
    line = F.lit("1746057600,1.0,2.0,1.5,1.7,3.0")
    key = F.format_string("HARBOR/BTC-USD/historical/%d.csv", "id")
    objects = spark.range(40).select(key.alias("object_key"), F.lit(1).alias("line_no"), line.alias("line"), F.current_timestamp().alias("last_modified"))
    objects.write.parquet(str(tmp_path / "bucket_lines.parquet"))
    bucket.convert_csv_to_libsvm(spark, str(tmp_path), str(tmp_path / "converted"))
    files = [path.name for path in (tmp_path / "converted").rglob("part-*")]
    assert len(files) == 40 and len({name.split("-")[1] for name in files}) > 1
