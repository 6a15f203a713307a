"""From raw documents to packed training sequences, stage by stage.

Toxic documents go, one document of each group of near-duplicates stays, documents with
benchmark items go, personal data is replaced, and what is left is packed into sequences. Every
stage's result is written before the next one starts, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontaminate, jobs, packing, pii, simhash, toxicity
from salesmart.llm.storage import Scratch, unused


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score under 0.7. The labels of the held-out third are not used."""
    model = jobs.toxicity_model(docs, jobs.table(spark, folder, "labels"))
    return docs.where(toxicity.score("text", model) < 0.7)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates. Of repeated rows one
    stays. Documents without an id stand for no group; those with equal texts become one."""
    found = simhash.near_duplicates(docs, shingle_words=4, radius=4)
    kept_id = unused("kept_id", docs)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(kept_id)).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col(kept_id)), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item, not even a slightly edited one."""
    return decontaminate.drop_contaminated(docs, jobs.table(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without emails, addresses, cards, phone numbers and words that disclose them."""
    return pii.sanitise(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1024 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer("byte_bpe_50k.json"), capacity=1024, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; gives the last one's result."""
    scratch, docs = Scratch(spark, "corpus"), jobs.table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, folder), f"stage-{number}")
    return docs
