"""Exact substring deduplication using suffix arrays (based on Lee et al., 2022).

Suffixes with a common prefix of `min_bytes` are adjacent in a suffix array. A global array is not required: any
partitioning of the suffixes works as long as it co-locates those that share such a prefix.

1. Split texts into segments so that identical windows get the same anchor. Only offsets and hashes are shuffled.
2. Drop anchors that occur once, as their suffixes cannot match. Deduplicate identical segments to sort each only once.
3. Lengthen hot anchors (those with too many distinct segments) until every group fits in a task.
4. For each shard of anchors, build a suffix array bucket by bucket with a difference cover and compare neighbours.

Word-level repeats are found the same way, using one code per word instead of bytes.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from reelrank.kernels import arrays
from reelrank.llm.corpus import unique_column_name, text_or_empty, with_struct_fields
from reelrank.llm.kernels.ragged import Ragged, is_repeated
from reelrank.llm.kernels.segments import Bytes, Segments, Symbols, Words
from reelrank.llm.kernels.suffix_array import SuffixSorter
from reelrank.llm.kernels.text import map_slices, mix64, iter_slices
from reelrank.operators.joins import MAX_BROADCAST_ROWS, skew_join
from reelrank.runtime import (
    freeing_shuffles,
    materialize,
    materialize_with_metrics,
    rolling_scratch,
    task_count,
)

MIN_BYTES = 400
MIN_WORDS = 50
SHARD_BYTES = 2 * 2**20
MAX_VARIANTS = 4_096

_KEY_COLUMNS = ["doc", "text_hash"]
_SEGMENTS_DDL = "doc bigint, text_hash bigint, anchor bigint, digest binary, start int, size int, lead int"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_SPANS_DDL = "array<struct<start int, end int>>"
_REMOVAL_RESULT_TYPE = pa.struct([("spans", _SPANS_TYPE), ("kept_bytes", pa.binary())])


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_variants: int = MAX_VARIANTS,
    min_words: int | None = None,
) -> DataFrame:
    """Add `spans`, the maximal UTF-8 byte ranges covered by repeats, and `kept_bytes`, the text without them.

    A byte is removed if it falls in a window of `min_bytes` bytes that also occurs elsewhere in the input, including
    in the same text. All occurrences are removed, even the first, so duplicate rows lose their entire text. Matches
    never cross document boundaries, and null, empty or shorter texts are left intact. `doc_id` may be null or
    non-unique.

    Byte-level matching misses passages of many short words and passages with different line breaks. If `min_words` is
    set, an additional `word_spans` column holds the maximal word index ranges covered by repeats of at least that many
    words, ignoring whitespace differences. These spans are reported but not removed.

    `max_variants` only affects how the work is partitioned, not the result.
    """
    texts = docs.select(*_key_expressions(), "text").toDF(*_KEY_COLUMNS, "text")
    with freeing_shuffles(docs.sparkSession):
        spans_df = _find_repeated_spans(texts, Bytes, min_bytes, max_variants)
        if min_words is not None:
            word_spans = arrow_udf(_maximal, _SPANS_DDL)("spans").alias("word_spans")
            word_spans_df = _find_repeated_spans(
                texts, Words, min_words, max_variants
            ).select(*_KEY_COLUMNS, word_spans)
            spans_df = spans_df.join(word_spans_df, _KEY_COLUMNS, "full")
    doc_col, hash_col, spans_col, *word_span_cols = temp_cols = [
        unique_column_name(docs, name) for name in spans_df.columns
    ]
    join_condition = (_key_expressions()[0] == col(doc_col)) & (
        _key_expressions()[1] == col(hash_col)
    )
    remove_spans_udf = arrow_udf(_cut, f"spans {_SPANS_DDL}, kept_bytes binary")
    result_df = with_struct_fields(
        docs.join(spans_df.toDF(*temp_cols), join_condition, "left"),
        remove_spans_udf("text", spans_col),
    )
    if word_span_cols:
        result_df = result_df.withColumn(
            "word_spans", coalesce(*word_span_cols, array().cast(_SPANS_DDL))
        )
    return result_df.drop(*temp_cols)


def decode_kept_bytes() -> Column:
    """Decode `kept_bytes` as UTF-8, replacing partial characters left at span boundaries with U+FFFD."""
    return make_valid_utf8(col("kept_bytes").cast("string"))


def _key_expressions() -> list[Column]:
    return [coalesce(col("doc_id").cast("bigint"), lit(0)), xxhash64(text_or_empty())]


def _find_repeated_spans(
    texts: DataFrame, unit: type[Symbols], window: int, max_variants: int
) -> DataFrame:
    """Return the repeated `spans`, which may overlap, for each text that contains repeats."""
    segments, variants = _find_segments_and_variants(texts, unit, window, max_variants)
    variant_texts = _join_texts(
        variants, texts, "start", "size", "anchor", "digest", "copies"
    )
    bodies = variant_texts.mapInArrow(
        partial(_bodies, unit=unit),
        "anchor bigint, digest binary, copies bigint, body binary",
    )
    bodies, metrics = materialize_with_metrics(
        bodies, n_bytes=zeroifnull(F.sum(octet_length("body")))
    )

    n_tasks = task_count(texts.sparkSession, metrics["n_bytes"], 4 * SHARD_BYTES)
    shard_id = pmod("anchor", max(n_tasks, math.ceil(metrics["n_bytes"] / SHARD_BYTES)))
    shards = (
        bodies.withColumn("shard", shard_id)
        .repartition(n_tasks, "shard")
        .groupBy("shard")
    )

    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        return _find_repeated_ranges(shard, unit.dtype, window)

    repeated_ranges = shards.applyInArrow(
        find_shard_repeats, "anchor bigint, digest binary, first int, last int"
    )
    span = struct(
        (col("start") + col("first")).alias("start"),
        expr(f"start + last + {window} AS end"),
    )
    matched_segments = skew_join(segments, repeated_ranges, ["anchor", "digest"])
    return materialize(
        matched_segments.groupBy(_KEY_COLUMNS).agg(
            sort_array(collect_set(span)).alias("spans")
        )
    )


def _find_segments_and_variants(
    texts: DataFrame, unit: type[Symbols], window: int, max_variants: int
) -> tuple[DataFrame, DataFrame]:
    """Return the segments with a repeated anchor, and their variants (deduplicated by content, counted in `copies`).

    Refinement always terminates: at zero slack an anchor covers the whole window, so it has exactly one variant.
    """
    max_slack = window - max(8, window // 4)
    if max_slack < 0:
        raise ValueError(f"min_{unit.__name__.lower()} must be at least 8")
    levels = []
    segments = texts.mapInArrow(
        partial(_first_segments, unit=unit, window=window, slack=max_slack),
        _SEGMENTS_DDL,
    )
    for next_slack in (math.isqrt(max_slack), 0, None):
        segments, variants = _filter_by_repeated_anchors(segments)
        hot_anchors = (
            variants.groupBy("anchor")
            .count()
            .where(col("count") > max_variants)
            .select("anchor")
        )
        if next_slack is None or (hot_anchors := materialize(hot_anchors)).isEmpty():
            levels.append((segments, variants))
            break
        levels.append(
            tuple(
                skew_join(df, hot_anchors, "anchor", "left_anti")
                for df in (segments, variants)
            )
        )
        hot_texts = _join_texts(
            skew_join(segments, hot_anchors, "anchor", "left_semi"),
            texts,
            "start",
            "size",
            "lead",
        )
        segments = hot_texts.mapInArrow(
            partial(_finer_segments, unit=unit, window=window, slack=next_slack),
            _SEGMENTS_DDL,
        )
    return tuple(reduce(DataFrame.unionByName, dfs) for dfs in zip(*levels))


def _filter_by_repeated_anchors(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the segments whose anchor occurs more than once, and their distinct variants.

    Most anchors are unique, so the unfiltered table is large and is released immediately after filtering.
    """
    with rolling_scratch(segments.sparkSession, keep=1) as store:
        all_segments = store(segments)
        repeated_anchors = (
            all_segments.groupBy("anchor").count().where("count > 1").select("anchor")
        )
        segments = materialize(
            skew_join(all_segments, repeated_anchors, "anchor", "left_semi")
        )
    representative = F.min(struct(*_KEY_COLUMNS, "start", "size")).alias("example")
    variants = segments.groupBy("anchor", "digest").agg(
        count("*").alias("copies"), representative
    )
    return segments, materialize(
        variants.select("anchor", "digest", "copies", "example.*")
    )


def _join_texts(segments: DataFrame, texts: DataFrame, *fields: str) -> DataFrame:
    """Inner-join each text to its list of segments.

    If few texts have segments, prefilter with a broadcast semi-join to avoid shuffling the rest.
    """
    segment_lists = materialize(
        segments.groupBy(_KEY_COLUMNS).agg(
            collect_set(struct(*fields)).alias("segments")
        )
    )
    if segment_lists.count() <= MAX_BROADCAST_ROWS:
        texts = texts.join(broadcast(segment_lists.select("doc")), "doc", "left_semi")
    return texts.join(segment_lists, _KEY_COLUMNS)


def _iter_symbol_batches(
    batches: Iterator[pa.RecordBatch], unit: type[Symbols]
) -> Iterator[tuple[pa.RecordBatch, Symbols]]:
    return (
        (batch[rows], unit(batch["text"][rows]))
        for batch in batches
        for rows in iter_slices(batch["text"])
    )


def _to_record_batch(
    batch: pa.RecordBatch, texts: Symbols, segments: Segments, window: int, slack: int
) -> pa.RecordBatch:
    rows, columns = segments.describe(texts, window, slack)
    return pa.record_batch(
        {name: batch[name].take(rows) for name in _KEY_COLUMNS} | columns
    )


def _flatten_segments(
    batch: pa.RecordBatch, texts: Symbols
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return the batch's flattened segments, their start offsets in the symbol buffer, and their sizes."""
    segments = pa.RecordBatch.from_struct_array(batch["segments"].flatten())
    starts = (
        np.repeat(texts.symbols.starts, arrays.lengths(batch["segments"]))
        + segments["start"].to_numpy()
    )
    return segments, starts, segments["size"].to_numpy().astype(np.int64)


def _first_segments(
    batches: Iterator[pa.RecordBatch], unit: type[Symbols], window: int, slack: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in _iter_symbol_batches(batches, unit):
        yield _to_record_batch(
            batch, texts, Segments.by_minimisers(texts, window, slack), window, slack
        )


def _finer_segments(
    batches: Iterator[pa.RecordBatch], unit: type[Symbols], window: int, slack: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in _iter_symbol_batches(batches, unit):
        segments, starts, sizes = _flatten_segments(batch, texts)
        coarse_segments = Segments(
            starts, starts + segments["lead"].to_numpy(), sizes - window + 1
        )
        yield _to_record_batch(
            batch, texts, coarse_segments.refined(slack), window, slack
        )


def _bodies(
    batches: Iterator[pa.RecordBatch], unit: type[Symbols]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in _iter_symbol_batches(batches, unit):
        segments, starts, sizes = _flatten_segments(batch, texts)
        byte_ranges = (
            unit.dtype.itemsize * np.column_stack([starts, starts + sizes])
        ).tolist()
        bodies = [texts.raw[start:end] for start, end in byte_ranges]
        yield segments.select(["anchor", "digest", "copies"]).append_column(
            "body", pa.array(bodies, pa.binary())
        )


def _find_repeated_ranges(shard: pa.Table, dtype: np.dtype, window: int) -> pa.Table:
    """Return the offsets of the `first` and `last` repeated window in each segment that contains repeats.

    All windows in a segment overlap, so the two offsets describe one contiguous range.
    """
    bodies = Ragged.from_binary(shard["body"], dtype)
    n_windows = bodies.sizes - window + 1
    suffixes = Ragged(arrays.concat_ranges(bodies.starts, n_windows), n_windows)
    is_repeat = np.repeat(shard["copies"].to_numpy() > 1, n_windows)
    is_candidate = is_repeated(
        _window_checksums(bodies.values, suffixes.values, window)
    )
    if is_candidate.any():
        is_repeat[is_candidate] |= _find_repeats_by_suffix_array(
            bodies.values, suffixes.where(is_candidate), window
        )
    rows, first_pos, last_pos = _suffix_bounds_by_segment(suffixes.where(is_repeat))
    result = shard.select(["anchor", "digest"]).take(rows)
    for name, positions in (("first", first_pos), ("last", last_pos)):
        result = result.append_column(
            name, pa.array(positions - bodies.starts[rows], pa.int32())
        )
    return result


def _window_checksums(
    symbols: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Compute a rolling checksum of each window's symbol bigrams. Windows with a unique checksum can skip sorting."""
    prefix_sums = np.zeros(len(symbols), np.uint64)
    np.cumsum(
        mix64(symbols[:-1].astype(np.uint64) << 32 | symbols[1:]), out=prefix_sums[1:]
    )
    return prefix_sums[starts + window - 1] - prefix_sums[starts]


def _find_repeats_by_suffix_array(
    symbols: np.ndarray, suffixes: Ragged, window: int
) -> np.ndarray:
    """Flag suffixes that share their first `window` symbols, using a suffix array of only the ranges they cover."""
    rows, first_pos, last_pos = _suffix_bounds_by_segment(suffixes)
    substrings = Ragged(
        symbols[arrays.concat_ranges(first_pos, last_pos + window - first_pos)],
        last_pos + window - first_pos,
    )
    starts = suffixes.values + np.repeat(
        substrings.starts - first_pos, suffixes.sizes[rows]
    )
    return SuffixSorter(substrings.values.view(np.uint8)).repeats(
        starts * symbols.itemsize, window * symbols.itemsize
    )


def _suffix_bounds_by_segment(
    suffixes: Ragged,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of segments with at least one suffix, and the first and last suffix position in each."""
    rows = np.flatnonzero(suffixes.sizes)
    row_starts = suffixes.starts[rows]
    return (
        rows,
        suffixes.values[row_starts],
        suffixes.values[row_starts + suffixes.sizes[rows] - 1],
    )


def _merged(overlapping: list[dict[str, int]] | None) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for span in overlapping or ():
        start, end = (
            merged.pop()
            if merged and span["start"] <= merged[-1][1]
            else (span["start"], 0)
        )
        merged.append((start, max(end, span["end"])))
    return merged


def _maximal(spans: pa.Array) -> pa.Array:
    return pa.array(
        [_merged(overlapping.as_py()) for overlapping in spans], _SPANS_TYPE
    )


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return map_slices(_cut_slice, texts, spans)


def _cut_slice(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for text, merged in zip(
        texts.cast(pa.binary()).fill_null(b"").to_pylist(),
        map(_merged, spans.to_pylist()),
    ):
        bounds = [0, *(offset for span in merged for offset in span), len(text)]
        results.append(
            (
                merged,
                b"".join(
                    text[start:end] for start, end in zip(bounds[0::2], bounds[1::2])
                ),
            )
        )
    return pa.array(results, _REMOVAL_RESULT_TYPE)
