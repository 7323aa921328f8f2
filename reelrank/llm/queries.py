"""Jobs that run the corpus operators on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    log2,
    octet_length,
    sha2,
    size,
    transform,
)

from reelrank.llm import (
    fingerprints,
    jaccard,
    main_text,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    repeats,
    secret_scan,
    toxicity,
)
from reelrank.llm.corpus import read_table, text_or_empty


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sketch of each document for estimating resemblance and containment."""
    return fingerprints.fingerprint(read_table(spark, data_dir, "documents")).select(
        "doc_id", "sketch"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which documents to keep using count-based heuristics and a calibrated n-gram model."""
    docs = read_table(spark, data_dir, "documents")
    assessed_df = quality_rules.assess(
        docs, quality_rules.train(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assessed_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "probability", "grade"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return a manifest of piece positions."""
    return packing.with_checksums(
        packing.pack(read_table(spark, data_dir, "documents"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page."""
    pages = main_text.extract(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and report removal statistics per document.

    `n_passage_words` counts the words in repeated passages of at least 50 words, which may be too short for removal.
    """
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    n_words = aggregate(
        "word_spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return repeats.remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_words=repeats.MIN_WORDS
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        n_words.alias("n_passage_words"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets detected in each document, with counts and a digest of the pattern-based findings only."""
    docs = read_table(spark, data_dir, "documents")
    scanned_df = secret_scan.scan(
        docs, secret_scan.train(secret_scan.generate_training_samples(docs))
    )
    pattern_kinds = secret_scan.KINDS[:-1]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_secrets(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of one of five fixed folds for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    scored_df = toxicity.score(
        docs,
        toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out)),
    )
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _predicted_label(),
        "threshold",
        "rejected",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out the labels of one of three fixed folds for evaluation.

    The only metadata feature is the document's bucketed size, to avoid penalising any language or source.
    """
    size_bucket = floor(log2(coalesce("n_chars", length(text_or_empty())) + 1))
    docs = read_table(spark, data_dir, "documents").withColumn(
        "size_class", size_bucket
    )
    held_out = _fold_id(3) == 1
    model = quality_classifier.train(
        docs, read_table(spark, data_dir, "labels").where(~held_out), ["size_class"]
    )
    return quality_classifier.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", _predicted_label()
    )


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the corpus, rebalanced by source, language and topic, and report each sampling probability."""
    docs = mixing.profile_documents(read_table(spark, data_dir, "documents"))
    sampled_df = mixing.sample_mixture(docs, mixing.fit(docs))
    return sampled_df.selectExpr(
        "doc_id",
        *mixing.DIMENSIONS,
        "n_tokens",
        "rate AS probability",
        "n_copies > 0 AS kept",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by Jaccard similarity of at least 0.85 on four-word shingles."""
    return jaccard.find_connected_components(
        read_table(spark, data_dir, "documents"), jaccard.Similarity(4, 0.85)
    )


JOBS = {
    job.__name__: job
    for job in (
        page_texts,
        quality_verdicts,
        quality_scores,
        toxicity_scores,
        secret_findings,
        document_fingerprints,
        near_duplicate_components,
        repeated_passages,
        mixture_draws,
        packed_pieces,
    )
}


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _predicted_label() -> Column:
    return (col("score") >= 0.5).cast("int").alias("predicted")
