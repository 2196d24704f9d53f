"""Forecast whether each product's next hourly candle rises, learned from its candle history."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import KEY
from marketlens.operators import candles as C
from marketlens.operators import indicators as I
from marketlens.operators import metrics as X
from marketlens.operators import models as M
from marketlens.session import storage_for
from marketlens.sources.stored import materialize, write_versioned
from marketlens.sources.tables import read_table

PRICES = ["rolling_avg", "ema", "bollinger_upper", "bollinger_lower"]
MOVES = ["gain", "loss", "price_change"]


def _features() -> Column:
    """A candle's indicators relative to its close, so that one model fits products of any price.

    The hyperbolic tangent leaves small shares as they are and bounds extreme
    ones.  Indicators that a candle does not have yet are neutral.
    """
    prices = [F.tanh(F.try_divide(F.col(c), F.col("close")) - 1) for c in PRICES]
    moves = [F.tanh(F.try_divide(F.col(c), F.col("close"))) for c in MOVES]
    others = [F.col("rsi") / 100 - 0.5, F.signum("volume_change")]
    return F.array(*[F.coalesce(c, F.lit(0.0)) for c in prices + moves + others])


def trend_samples(series: DataFrame, as_of: int) -> DataFrame:
    """Each candle's features, with ``label`` 1 where the product's next candle rises and 0 where it does not.

    ``series`` holds indicators and ``open`` of candles before ``as_of``.
    Candles whose next one starts on the last day are for validation.  A
    product's newest candle has neither label nor dataset.
    """
    later = F.lead(F.struct("start", "open", "close")).over(Window.partitionBy(*KEY).orderBy("start"))
    rises = F.coalesce(F.col("_next.close") > F.col("_next.open"), F.lit(False)).cast("int")
    dataset = F.when(F.col("_next.start") >= as_of - C.DAY_SECONDS, "validation").otherwise("train")
    known = F.col("_next").isNotNull()
    return series.withColumn("_next", later).select(
        *KEY, "start", F.when(known, rises).alias("label"), F.when(known, dataset).alias("dataset"), _features().alias("features")
    )


def trend_forecast(spark: SparkSession, data_dir: str, as_of: int = C.DEFAULT_AS_OF) -> DataFrame:
    """Learn from all products' candles, check on the last day, and score every product's newest candle.

    One logistic regression serves all products, so a product with a short
    history is scored as well.  The labelled samples are stored as a table
    and the model is saved.
    """
    raw = read_table(spark, data_dir, "exchange_candles").where(F.col("granularity") == C.DEFAULT_GRANULARITY)
    typed = C.typed_candles(raw).where(F.col("start") < as_of).repartition(*KEY)
    series = I.indicator_series(C.latest_fetch(typed, [*KEY, "granularity", "start"]), keep=("open",))
    rows = materialize(trend_samples(series, as_of), "trend_rows")
    write_versioned(rows.where(F.col("label").isNotNull()), storage_for(spark, data_dir, "forecast", "samples"))
    rows = rows.withColumn(M.FEATURES_COL, array_to_vector("features")).withColumn(M.LABEL_COL, F.col("label").cast("double"))
    train = rows.where(F.col("dataset") == "train")
    if train.isEmpty():
        scored = rows.withColumn("score", F.lit(None).cast("double"))
    else:
        regression = LogisticRegression(featuresCol=M.FEATURES_COL, labelCol=M.LABEL_COL, family="binomial")
        model = regression.fit(train)
        model.write().save(storage_for(spark, data_dir, "forecast", "models", uuid.uuid4().hex))
        scored = M.class1_score(model, rows)
    scored = materialize(scored.select(*KEY, "start", "dataset", "label", "score"), "trend_scores")
    products = scored.groupBy(*KEY).agg(
        F.max("start").alias("last_start"),
        F.count_if(F.col("dataset") == "train").alias("training_samples"),
        F.count_if(F.col("dataset") == "validation").alias("validation_samples"),
        F.max_by("score", "start").alias("score"),
    )
    auc = X.roc_auc(scored.where(F.col("dataset") == "validation"), KEY).select(*KEY, F.col("auc").alias("val_auc"))
    return products.join(auc, KEY, "left").select(
        *KEY, "last_start", "training_samples", "validation_samples", "val_auc", "score"
    )
