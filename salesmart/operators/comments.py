"""What customers write in their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.market import without_accents
from salesmart.operators.specs import SILVER_REVIEWS_SQL

SCORES = ("1", "2", "3", "4", "5")


def review_phrases(reviews: DataFrame) -> DataFrame:
    """Every word and pair of successive words in review comments, with the number of reviews that
    hold it and the mean of their scores.

    A word is a run of letters and digits; case and accents don't matter. A review counts once for
    a phrase, however often it repeats it. Reviews without a comment or a score from 1 to 5 are
    left out. Phrases are counted before the shuffle, so a very common one costs a row per task.
    """
    scored = reviews.where(F.col("review_comment_message").isNotNull() & F.col("review_score").isin(*SCORES))
    plain = F.lower(without_accents(F.col("review_comment_message")))
    words = scored.select(F.col("review_score").cast("int").alias("score"), F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)).alias("words"))
    others = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("words", 1, others), F.slice("words", 2, others), lambda a, b: F.concat_ws(" ", a, b))
    phrases = words.select("score", F.explode(F.array_distinct(F.concat("words", pairs))).alias("phrase"))
    return phrases.groupBy("phrase").agg(F.count("*").alias("review_count"), F.avg("score").alias("mean_score"))


REVIEW_PHRASES_SQL = rf"""
WITH comments AS (
  SELECT CAST(review_score AS INTEGER) AS score,
         regexp_extract_all(lower(strip_accents(review_comment_message)), '[\p{{L}}\p{{Nd}}]+') AS words
  FROM ({SILVER_REVIEWS_SQL}) r
  WHERE review_comment_message IS NOT NULL AND review_score IN ('1', '2', '3', '4', '5')
), phrases AS (
  SELECT score, unnest(list_distinct(list_concat(words, [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]))) AS phrase
  FROM comments
)
SELECT phrase, count(*) AS review_count, avg(score) AS mean_score FROM phrases GROUP BY phrase"""
