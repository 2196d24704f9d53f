"""Classification metrics per product and dataset, as aggregates.

Scores are thresholded strictly above 0.5.  AUC is exact: samples are
first reduced to one row per distinct score (positives and negatives),
then each positive earns the negatives below its score plus half of the
tied ones.  The approximate variant caps the per-group work at a fixed
number of score bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.sequence import running_total
from marketlens.sources.stored import materialize

THRESHOLD = 0.5
APPROX_BINS = 1000


def classify(score: Column) -> Column:
    """1 when the score is strictly above one half, else 0."""
    return F.when(score > F.lit(THRESHOLD), 1).otherwise(0).cast("int")


def fills_score(features: Column) -> Column:
    """Stand-in score from the number of fills (feature 6), clipped to 0..10, over 10."""
    return F.least(F.greatest(features[5], F.lit(0.0)), F.lit(10.0)) / F.lit(10.0)


def accuracy(scored: DataFrame, keys: list[str]) -> DataFrame:
    hit = (F.col("prediction") == F.col("label")).cast("double")
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("samples"), F.avg(hit).alias("accuracy"))


def confusion_counts() -> list[Column]:
    label, pred = F.col("label"), F.col("prediction")
    return [
        F.count_if((label == 1) & (pred == 1)).alias("true_positive"),
        F.count_if((label == 0) & (pred == 0)).alias("true_negative"),
        F.count_if((label == 0) & (pred == 1)).alias("false_positive"),
        F.count_if((label == 1) & (pred == 0)).alias("false_negative"),
    ]


def confusion_matrix(scored: DataFrame, keys: list[str]) -> DataFrame:
    return scored.groupBy(*keys).agg(*confusion_counts())


def _auc_from_levels(levels: DataFrame, keys: list[str], level: str, distributed: bool = True) -> DataFrame:
    """AUC from rows ``(keys, level, pos, neg)`` with one row per distinct level.

    The negatives below each level are a running total per group; computed
    over range partitions, a group with very many distinct scores never sits
    in one task.  Small, bounded level tables use a plain window.
    """
    if distributed:
        with_total = running_total(levels, keys, level, "neg", "_upto")
        below = F.col("_upto") - F.col("neg")
    else:
        w = Window.partitionBy(*keys).orderBy(level).rowsBetween(Window.unboundedPreceding, -1)
        with_total = levels
        below = F.coalesce(F.sum("neg").over(w), F.lit(0))
    credited = with_total.withColumn("_credit", F.col("pos") * (below + F.col("neg") / F.lit(2.0)))
    agg = credited.groupBy(*keys).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum("_credit").alias("_credit")
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    auc = F.when(both, F.col("_credit") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(
        *keys,
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
        auc.alias("auc"),
    )


def _score_levels(scored: DataFrame, keys: list[str]) -> DataFrame:
    return scored.groupBy(*keys, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )


def roc_auc(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Exact ROC AUC per group, ties counting half; NULL without both classes."""
    return _auc_from_levels(_score_levels(scored, keys), keys, "score")


def roc_auc_approx(scored: DataFrame, keys: list[str], bins: int = APPROX_BINS) -> DataFrame:
    """ROC AUC from about ``bins`` score levels per group.

    Groups with at most ``bins`` distinct scores keep them all (exact).  In
    larger ones, a positive sample is credited with the negative ones scored
    below it, so neighbouring scores are folded as long as the negatives
    below them grow by a small share, which bounds the relative error
    whatever the scores look like.  A score with many negatives of its own
    stays apart.  The window per group has one row for each level.
    """
    levels = materialize(_score_levels(scored, keys), "levels")
    stats = levels.groupBy(*keys).agg(F.count(F.lit(1)).alias("_distinct"), F.sum("neg").alias("_all"))
    levels = running_total(levels, keys, "score", "neg", "_upto").join(stats, keys)
    below = F.col("_upto") - F.col("neg")
    step = F.log(F.col("_all") + 1) / F.lit(bins)  # logarithm of the growth within a level
    heavy = F.col("neg") > below * (F.exp(step) - 1)
    fold = F.when(below > 0, 2 * F.floor(F.log(below.cast("double")) / step)).otherwise(F.lit(-2)) + heavy.cast("int")
    levels = levels.withColumn("_level", F.when(F.col("_distinct") <= bins, F.col("score")).otherwise(fold.cast("double")))
    folded = levels.groupBy(*keys, "_level").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return _auc_from_levels(folded, keys, "_level", distributed=False)
