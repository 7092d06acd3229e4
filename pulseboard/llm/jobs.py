"""Ready-made jobs over the ``documents`` and ``embeddings`` tables: job(spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm import (
    block_naming, divergence, fm_index, nearest, packing, pieces, quality, resampling, shuffling, simhash, suffix_array, tokens,
    training_order,
)
from pulseboard.llm.common import checkpointed, documents, one_per_id, texts
from pulseboard.session import job_dir

SHARDS = 24
# The least score of a document that counts as good.
GOOD = 0.7


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    docs = documents(spark, folder)
    sums = texts(docs).select("doc_id", F.sha2(block_naming.normalised(F.col("text")), 256).alias("text_sha256"))
    return block_naming.exact_duplicates(docs).join(sums, "doc_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits or fewer."""
    found = simhash.near_duplicates(documents(spark, folder))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def shuffled_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in 24 shuffled shards, and return where each lies and would lie with one shard more."""
    docs = texts(documents(spark, folder)).withColumn("size", F.octet_length("text") + F.lit(8).cast("long"))
    dealt = shuffling.shuffled_shards(docs, "doc_id", F.col("size"), SHARDS)
    written = shuffling.write_shards(dealt, job_dir(spark, "shuffled_shards"))
    return written.select("doc_id", "size", F.crc32("text").alias("text_crc32"), F.lit("key").alias("law"), "shard",
                          "slot", shuffling.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))


def packed(docs: DataFrame) -> DataFrame:
    """Every document's tokens placed in sequences of at most 2048."""
    counted = checkpointed(packing.token_counts(texts(docs), tokens.vocabulary()))
    placed = packing.packed(counted).join(counted.select("doc_id", "crcs"), "doc_id")
    return placed.withColumn("ids_crc32", F.get("crcs", F.col("piece"))).drop("crcs")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table in packed sequences."""
    return packed(documents(spark, folder))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digests of every document's SentencePiece ids and of the text they decode to."""
    return pieces.round_trip_digests(texts(documents(spark, folder)), pieces.model_file())


def quality_model(docs: DataFrame, folder: str) -> quality.Model:
    """The classifier learnt from ``docs`` and the labels in ``folder``, a quarter of which is held out."""
    labels = docs.sparkSession.read.parquet(f"{folder}/labels.parquet").filter(~held_out())
    return quality.fit(docs, labels.select("doc_id", F.col("quality").cast("int").alias("label")))


def held_out() -> Column:
    """Whether a document is kept from learning, to measure accuracy on."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = texts(documents(spark, folder))
    scores = quality.scored(docs, quality_model(docs, folder))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings that repeat in the corpus."""
    cut = suffix_array.without_repeated_bytes(documents(spark, folder))
    return cut.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without sequences of 35 words that repeat in the corpus."""
    cut = fm_index.without_repeated_words(documents(spark, folder))
    return cut.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return nearest.nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), lambda vec_id: vec_id % 20 == 0)


def training_order_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids in shuffled training order, and return where each sequence went."""
    return training_order.write_shards(texts(documents(spark, folder)), job_dir(spark, "training_order"), tokens.vocabulary())


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a twentieth of the documents so that they resemble the ``benchmark`` texts."""
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    scores = resampling.scored(texts(documents(spark, folder)), target)
    return resampling.drawn(scores, share=5, min_words=20).select("doc_id", "n_features", "weight", "score", "rank")


def source_vocabulary_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in vocabulary, and by which terms."""
    return divergence.source_divergence(one_per_id(documents(spark, folder)))
