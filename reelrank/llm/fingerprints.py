"""Scaled MinHash sketches of documents (FracMinHash; Irber et al., 2022).

A sketch retains every shingle hash in the lowest `1 / scale` of the hash range. All documents sample the same
shingles, so sketch size grows with the text, the union of sketches equals the sketch of the union, and containment
can be estimated between texts of very different lengths. Fixed-size sketches have none of these properties.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    conv,
    count,
    explode,
    explode_outer,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from reelrank.llm.kernels.ragged import Ragged
from reelrank.llm.kernels.text import map_slices, hash_shingles
from reelrank.operators.joins import skew_join

SHINGLE_WORDS = 5
SCALE = 8

_HEX_DIGITS = 16


def sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's sketch as a sorted array with about one hash per `scale` distinct shingles.

    ASCII case and whitespace differences are ignored. Null or empty text produces an empty sketch, and very short
    text may as well.
    """
    max_hash = _max_hash_for_scale(scale)

    def sketch_slice(texts: pa.Array) -> pa.Array:
        shingles = hash_shingles(texts, shingle_words)
        hashes = (shingles.values >> 1).view(np.int64)
        return (
            Ragged(hashes, shingles.sizes)
            .where(hashes <= max_hash)
            .distinct()
            .to_lists()
        )

    @arrow_udf("array<bigint>")
    def scaled_sketch(texts: pa.Array) -> pa.Array:
        return map_slices(sketch_slice, texts)

    return scaled_sketch(text)


def fingerprint(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a `sketch` column to the documents. Does not shuffle."""
    return docs.withColumn("sketch", sketch("text", scale, shingle_words))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from two sketches. Returns 1 for equal sketches, including empty ones."""
    overlap = size(array_intersect(left, right))
    return when(left == right, 1.0).otherwise(
        overlap / (size(left) + size(right) - overlap)
    )


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of `query` shingles that also occur in `reference`. Returns null if `query` is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def merge(left: Column, right: Column) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def rescale(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to a coarser scale without rereading the text. Only same-scale sketches are comparable."""
    return F.filter(hashes, lambda value: value <= _max_hash_for_scale(scale))


def merge_sketches(sketches_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge sketches by `keys`, or globally. Returns one row per group and `hash`, as merged sketches are unbounded."""
    return sketches_df.select(*keys, explode("sketch").alias("hash")).distinct()


def estimate_corpus_containment(
    sketches_df: DataFrame, corpus_sketch_df: DataFrame
) -> DataFrame:
    """Estimate each document's containment in a corpus, given the corpus sketch from `merge_sketches`.

    Returns one `doc_id, containment` row per `doc_id`. Containment is null for an empty sketch.
    """
    doc_hashes = sketches_df.select("doc_id", explode_outer("sketch").alias("hash"))
    corpus_hashes = (
        corpus_sketch_df.select("hash").distinct().withColumn("known", lit(True))
    )
    joined_df = skew_join(doc_hashes, corpus_hashes, "hash", "left")
    return joined_df.groupBy("doc_id").agg(
        try_divide(count("known"), count("hash")).alias("containment")
    )


def to_hex(hashes: Column) -> Column:
    """Serialize a sketch to a hex string with 16 digits per hash."""
    return lower(
        array_join(
            transform(hashes, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0")), ""
        )
    )


def from_hex(text: Column) -> Column:
    """Deserialize a sketch from a hex string produced by `to_hex`."""
    hex_hashes = regexp_extract_all(text, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hex_hashes, lambda hex_hash: conv(hex_hash, 16, 10).cast("bigint"))


def _max_hash_for_scale(scale: int) -> int:
    if scale < 1:
        raise ValueError("scale must be at least 1")
    return 2**63 // scale - 1
