"""Log search by the words of the query text: an inverted index with BM25 scores.

The index holds one entry per word and log, with the score that the word adds.
An exact answer needs few of the entries:

1. Some word of a query gives k logs at least its k-th highest score.  The
   best k logs therefore score no less than that, the query's threshold.
2. Words are sorted by the most they can add.  Logs that only hold words whose
   maxima together stay below the threshold cannot be among the best, so
   frequent words alone bring no log into play.
3. Nor can a log in which a word adds less than the threshold leaves to all the
   others.  Entries are stored by level of score, and a query reads the levels
   that can matter.

The few logs left are scored in full, through the index as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.search import DEFAULT_TOP_K, HIT_COLUMNS
from marketlens.sources.stored import materialize

# Runs of letters, marks and digits of any script.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"
# BM25 settings: how fast repeats of a word saturate, and how much a log's length counts.
SATURATION = 1.2
LENGTH_SHARE = 0.75
# Scores of one level differ by less than this factor.
LEVEL_FACTOR = 1.25
# Bounds are sums of doubles; logs this close to a threshold are scored in full.
ROUNDING = 1e-9


def words(text: str) -> Column:
    """The lower-cased words of a text column, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), F.lit(0))


def _level(score: Column) -> Column:
    return F.floor(F.log(score) / F.log(F.lit(LEVEL_FACTOR))).cast("int")


def word_index(logs: DataFrame) -> DataFrame:
    """(word, level, log_id, score): what each word adds to the score of each log that holds it.

    Rows that share a log_id are copies.  Logs without words have no entry.
    """
    held = logs.groupBy("log_id").agg(F.first("content").alias("content")).select("log_id", words("content").alias("words"))
    held = materialize(held.where(F.size("words") > 0), "log_words")
    total = held.agg(F.count(F.lit(1)).alias("logs"), F.avg(F.size("words")).alias("length")).first()
    counts = held.select("log_id", F.size("words").alias("length"), F.explode("words").alias("word"))
    entries = materialize(counts.groupBy("word", "log_id", "length").agg(F.count(F.lit(1)).alias("times")), "log_word_counts")
    rare = entries.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    weight = F.log(1 + (total["logs"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    relative = F.col("length") / F.lit(total["length"] or 1.0)
    slowed = F.col("times") + SATURATION * (1 - LENGTH_SHARE) + SATURATION * LENGTH_SHARE * relative
    score = weight * (SATURATION + 1) * F.col("times") / slowed
    return entries.join(rare, "word").select("word", "log_id", score.alias("score")).withColumn("level", _level(F.col("score")))


def candidate_logs(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """(query_id, log_id) of all logs that may be among a query's best; ``wanted`` holds (query_id, k, word)."""
    most_wanted = wanted.agg(F.max("k")).first()[0] or 0
    by_score = Window.partitionBy("word").orderBy(F.desc("score"))
    asked = wanted.select("word").distinct()
    best = index.join(asked, "word", "left_semi").withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= most_wanted)
    best = materialize(best.select("word", "place", "score"), "best_scores")
    highest = best.where("place = 1").select("word", F.col("score").alias("most"))
    kth = best.select("word", F.col("place").alias("k"), F.col("score").alias("kth"))
    query = Window.partitionBy("query_id")
    bounded = (
        wanted.join(highest, "word")
        .join(kth, ["word", "k"], "left")
        .withColumn("threshold", F.coalesce(F.max("kth").over(query), F.lit(0.0)) * (1 - ROUNDING))
        .withColumn("together", F.sum("most").over(query.orderBy("most", "word").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("least", F.col("threshold") - (F.sum("most").over(query) - F.col("most")) * (1 + ROUNDING))
    )
    needed = bounded.where(F.col("together") * (1 + ROUNDING) >= F.col("threshold"))
    # No level lies more than this far below the highest one that a positive score can have.
    lowest = index.agg(F.min("level")).first()[0] or 0
    start = F.when(F.col("least") > 0, F.greatest(_level(F.col("least")), F.lit(lowest))).otherwise(F.lit(lowest))
    levels = F.sequence(F.least(start, _level(F.col("most"))), _level(F.col("most")))
    read = needed.select("query_id", "word", F.explode(levels).alias("level"))
    return read.join(index, ["word", "level"]).select("query_id", "log_id").distinct()


def search_log_text(logs: DataFrame, queries: DataFrame, default_k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k logs whose words match each query text best, ranked from 1; ties go by log_id.

    Only logs that share a word with the query are returned.  Case,
    punctuation and repeated words of the query do not matter.
    """
    index = materialize(word_index(logs), "word_index", ["level"])
    k = F.coalesce("top_k", F.lit(default_k))
    wanted = queries.where(k > 0).select("query_id", k.alias("k"), F.explode(F.array_distinct(words("query_text"))).alias("word"))
    wanted = materialize(wanted, "query_words")
    found = candidate_logs(index, wanted)
    scores = found.join(wanted, "query_id").join(index, ["word", "log_id"]).groupBy("query_id", "k", "log_id").agg(F.sum("score").alias("score"))
    ranked = scores.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "log_id")))
    texts = logs.groupBy("log_id").agg(F.first("content").alias("content"))
    return ranked.where(F.col("rank") <= F.col("k")).join(texts, "log_id").select(*HIT_COLUMNS)
