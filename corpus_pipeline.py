"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input data directory. Every stage except the last
preserves its input columns. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, struct

from reelrank.llm import jaccard, mixing, packing, secret_scan, toxicity
from reelrank.llm.corpus import read_table
from reelrank.runtime import freeing_shuffles, scratch_path, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`. Null text is treated as empty."""
    model = toxicity.train(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest `doc_id`) per group of exact or near duplicates. Texts with no words are all kept."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.Similarity(shingle_words=5, threshold=0.8)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text and recompute `n_chars`. No rows are dropped, and null text stays null."""
    redacted_df = secret_scan.redact(
        docs, secret_scan.train(secret_scan.generate_training_samples(docs))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, balancing sources, languages and topics. A null source or language is its own group."""
    profiled = mixing.profile_documents(
        docs.select("doc_id", "text", "source", "lang", struct("*").alias("given"))
    )
    return mixing.sample(profiled, mixing.fit(profiled)).select("given.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into one row per chunk, with its token ids and position. Null text yields only a separator."""
    return packing.pack(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared scratch directory, so losing an executor recomputes
    at most part of one stage. A stage's own temporary files are cleaned up when it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark), freeing_shuffles(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs
