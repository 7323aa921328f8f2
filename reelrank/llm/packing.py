"""Pack tokenised documents into fixed-length training sequences using sum-of-squares bin packing.

The algorithm is online, so each partition is tokenised and packed in a single pass by the task that reads it. Neither
text nor tokens are shuffled, and a dominant source causes no skew, as it is split across tasks like any other input.
"""

import itertools
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from reelrank.llm.kernels.ragged import Ragged
from reelrank.llm.kernels.sum_of_squares import SumOfSquaresPacker, Piece, Window
from reelrank.llm.kernels.text import iter_slices
from reelrank.llm.kernels.tokens import CachingEncoder

SEQUENCE_LENGTH = 1024
SEPARATOR_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_PADDING = 8
MAX_OPEN_TOKENS = 2**24

_BYTES_PER_ID = 4
_TEXT_CHUNK_BYTES = 8 * 2**20
_WINDOWS_PER_BATCH = 1024
_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    length: int = SEQUENCE_LENGTH,
    separator_id: int = SEPARATOR_ID,
    max_padding: int = MAX_PADDING,
) -> DataFrame:
    """Pack documents, returning one row per piece: `doc_id, start, length, doc_tokens, sequence_id, offset, ids`.

    Each document is encoded as its token ids followed by the separator, so a null or empty text yields only the
    separator. `ids` holds little-endian uint32 values, and each token belongs to exactly one piece. Every input row
    is packed, including duplicates and rows with a null `doc_id`. Other columns are dropped.

    Documents longer than a sequence are split. Open sequences are flushed at the end of a partition, or when their
    total capacity exceeds `MAX_OPEN_TOKENS`. Those that would need more than `max_padding` are then filled from the
    others, which splits a few more documents; `max_padding=length` disables this. Sequence ids are unique but not
    consecutive.

    `tokenizer_path` is a `tokenizers` file, read on the driver. It defaults to `TOKENIZER_FILE` in `$TOKENIZER_DIR`.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def iter_packed_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[Window]:
        encoder = CachingEncoder(tokenizer_broadcast.value)
        packer = SumOfSquaresPacker(length)
        for batch in batches:
            for document in _tokenize_batch(batch, encoder, separator_id):
                yield from packer.add(document)
                if packer.n_open * length > MAX_OPEN_TOKENS:
                    yield from packer.close(max_padding)
        yield from packer.close(max_padding)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            first_sequence_id = first_batch["partition"][0].as_py() << 32
            indexed_windows = enumerate(
                iter_packed_windows(itertools.chain([first_batch], batches)),
                first_sequence_id,
            )
            while windows := list(
                itertools.islice(indexed_windows, _WINDOWS_PER_BATCH)
            ):
                yield _to_record_batch(windows)
                pa.default_memory_pool().release_unused()
        # Spark reuses this Python worker, which would otherwise retain the memory of the encoder's word cache.
        pa.default_memory_pool().release_unused()

    # Sort so that packing is deterministic across task retries, even if the input comes from a shuffle.
    sorted_df = docs.select(col("doc_id").cast("bigint"), "text").sortWithinPartitions(
        "doc_id", "text"
    )
    schema = ", ".join(f"`{name}` bigint" for name in _NUMERIC_COLUMNS) + ", ids binary"
    return sorted_df.withColumn("partition", spark_partition_id()).mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, padding_id: int = SEPARATOR_ID
) -> DataFrame:
    """Return one training-ready row per sequence, with padded `ids`, `n_tokens`, `doc_ids` and their `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped_df = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(padding_id.to_bytes(_BYTES_PER_ID, "little"))
    return grouped_df.select(
        "sequence_id",
        rpad(concatenated_ids, _BYTES_PER_ID * length, padding).alias("ids"),
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace `ids` with an `ids_crc32` checksum, producing a manifest for verifying training shards."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _tokenize_batch(
    batch: pa.RecordBatch, encoder: CachingEncoder, separator_id: int
) -> Iterator[Piece]:
    separator = np.array([separator_id], np.uint32)
    for rows in iter_slices(batch["text"], _TEXT_CHUNK_BYTES):
        encoded = encoder.encode(batch["text"][rows])
        for doc_id, ids in zip(
            batch["doc_id"][rows].to_pylist(),
            np.split(encoded.values, encoded.starts[1:]),
        ):
            yield Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, separator]))


def _to_record_batch(windows: list[tuple[int, Window]]) -> pa.RecordBatch:
    rows, ids = [], []
    for sequence_id, window in windows:
        offset = 0
        for piece in window:
            rows.append(
                (
                    piece.doc_id,
                    piece.start,
                    len(piece.ids),
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                )
            )
            ids.append(piece.ids)
            offset += len(piece.ids)
    columns = {
        name: pa.array(values, pa.int64())
        for name, values in zip(_NUMERIC_COLUMNS, zip(*rows))
    }
    columns["ids"] = Ragged(
        np.concatenate(ids).astype("<u4", copy=False), np.asarray(columns["length"])
    ).to_binary()
    return pa.record_batch(columns)
