"""From raw documents to packed training sequences.

Each stage works on what its predecessor kept: documents of poor quality go, then exact
copies, then near copies, then passages that repeat between documents; what is left is
packed into token sequences. Rows without an id are dropped, a null text counts as empty, and
an empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm import block_naming, jobs, packing, quality, simhash, suffix_array, tokens
from pulseboard.llm.common import documents, one_per_id, texts
from pulseboard.session import job_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them if no label is there to learn from."""
    model = jobs.quality_model(texts(docs), sf_dir)
    if not model.trained:
        return docs
    return quality.scored(docs, model).filter(F.col("score") >= jobs.GOOD).select(*docs.columns)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact copies; of rows that share an id, one stays."""
    docs = one_per_id(docs)
    kept = block_naming.exact_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    kept = simhash.near_duplicates(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without byte strings that occur elsewhere too; a document left empty goes.

    A cut can split a character; its remains are dropped.
    """
    cut = suffix_array.without_repeated_bytes(docs, whole_characters=True)
    cut = cut.select("doc_id", F.col("kept").cast("string").alias("new_text")).filter("new_text <> ''")
    return (docs.drop("text").join(cut, "doc_id").withColumnRenamed("new_text", "text")
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of at most 2048."""
    return jobs.packed(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact duplicates", one_of_equal_texts),
    ("near duplicates", one_of_similar_texts),
    ("repeated passages", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each result written and read again."""
    docs, out = documents(spark, sf_dir), job_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
