"""An exact histogram of document lengths in tokens, with totals for every context limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import Scratch
from salesmart.llm.tokens import token_count

_BLOCK = 4096


def length_histogram(docs: DataFrame, tokenizer_path: str, end_tokens: int = 1) -> DataFrame:
    """One row per document length that occurs, with what a context limit of that length means.

    ``n_tokens``: the length, ``end_tokens`` included; ``documents``: how many have it;
    ``share_at_most``: the part of all documents that are no longer, so the p-quantile of the
    lengths is the first row whose share reaches p; ``documents_longer``: those a limit of
    ``n_tokens`` cuts; ``tokens_kept``: all tokens left if every document is cut there;
    ``tokens_total``: all tokens. For a limit between two rows, add ``documents_longer`` of the
    lower row per further token. Null texts count as empty ones; an empty table gives no row.

    Suffix sums run within blocks of lengths, and each block adds the totals of the blocks
    above it, so no task gets the whole histogram.
    """
    lengths = docs.select(token_count(tokenizer_path, end_tokens)("text").alias("n_tokens"))
    counted = lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    exact = Scratch(docs.sparkSession, "lengths").save(
        counted.withColumn("block", F.floor(F.col("n_tokens") / _BLOCK)), "histogram"
    )
    tokens = F.col("n_tokens") * F.col("documents")
    blocks = exact.groupBy("block").agg(F.sum("documents").alias("documents"), F.sum(tokens).alias("tokens"))
    higher = (
        exact.select("block").distinct().alias("own").join(blocks.alias("other"), F.col("other.block") >= F.col("own.block"), "left")
        .groupBy("own.block")
        .agg(
            *[F.coalesce(F.sum(F.when(F.col("other.block") > F.col("own.block"), F.col(f"other.{c}"))), F.lit(0)).alias(f"{c}_above")
              for c in ("documents", "tokens")],
        )
    )
    whole = exact.agg(F.sum("documents").alias("all_documents"), F.sum(tokens).alias("tokens_total"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = exact.join(higher, "block").select(
        "n_tokens",
        "documents",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("documents_above")).alias("documents_longer"),
        (F.coalesce(F.sum(tokens).over(longer), F.lit(0)) + F.col("tokens_above")).alias("tokens_longer"),
    )
    return summed.crossJoin(F.broadcast(whole)).select(
        "n_tokens",
        "documents",
        "documents_longer",
        (1 - F.col("documents_longer") / F.col("all_documents")).alias("share_at_most"),
        (F.col("tokens_total") - F.col("tokens_longer") + F.col("n_tokens") * F.col("documents_longer")).alias("tokens_kept"),
        "tokens_total",
    )
