"""The operators applied to the tables of a folder. Each job takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    bit_planes, decontaminate, minhash, packing, pii, repeated_text, simhash, token_alignment, token_lengths, token_store, toxicity, vector_graph, warc,
)
from salesmart.llm.storage import Scratch

TRAINING_TEXTS = 20_000
"""Labelled documents the toxicity model is trained on, at most."""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the entities, all spans."""
    found = pii.with_personal_spans(table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("pii_spans")

    def written(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in pii.KINDS]
    entities = F.filter(spans, lambda s: s["rank"] < len(pii.KINDS))
    return found.select("doc_id", *counts, F.sha2(written(entities), 256).alias("base_sha256"), written(spans).alias("spans"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, by a third of all ids."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    labels = labels.where(~held_out(F.col("doc_id")))
    return toxicity.fit(toxicity.labelled_sample(docs, labels, TRAINING_TEXTS))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the held-out labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", toxicity.score("text", toxicity_model(docs, table(spark, folder, "labels"))).alias("score"))
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """What each context limit keeps and cuts of the corpus, from exact token counts."""
    return token_lengths.length_histogram(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents, also with a few edits."""
    return decontaminate.find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces, packed into sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), capacity=1024, end_id=2)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and digest in the token files, as read back from them."""
    target = Scratch(spark, "tokens").root
    index = token_store.write_tokens(table(spark, folder, "documents"), target, tokenizer("word_bpe_49k.json"), end_id=2)
    return token_store.read_tokens(index)


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record as read back from the archives it was written to."""
    index = warc.write_archives(table(spark, folder, "pages"), Scratch(spark, "archives").root)
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur elsewhere too."""
    cut = repeated_text.remove_repeated(table(spark, folder, "documents"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The MinHash fingerprint of every document, next to that of an edited copy whose last third
    is the beginning of the next document, how alike the fingerprints are, and the group of
    near-duplicates that the document belongs to. Rows that share an id share the group."""
    docs = table(spark, folder, "documents")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    compared = (
        rows.select(
            "doc_id", minhash.text_key("text").alias("text_key"), F.length("text").cast("long").alias("n_chars"),
            minhash.compare_with_next("text", "next_text").alias("found"),
        ).select("doc_id", "text_key", "n_chars", "found.*")
        for rows in minhash.next_texts_in_turns(docs, ranges, minhash.TURNS)
    )
    found = Scratch(spark, "fingerprints").save_in_turns(compared, "compared")
    groups = minhash.near_duplicates(docs, marked=found).groupBy(F.col("doc_id").alias("_id")).agg(F.min("component_id").alias("component_id"))
    return found.join(groups, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", "n_chars", "edited_sha256", F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next", "component_id",
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two vocabularies cut every document, and how well their tokens correspond."""
    return token_alignment.align(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster around one of 16 centroids, after three rounds."""
    return bit_planes.cluster(table(spark, folder, "embeddings"), clusters=16, rounds=3)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = table(spark, folder, "embeddings")
    return vector_graph.nearest_vectors(rows, rows.where("vec_id % 100 = 0"), count=10)
