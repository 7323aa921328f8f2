"""Ingestion ledger that tracks files by name and content hash so that each is loaded exactly once."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
    xxhash64,
)

from reelrank.operators.joins import skew_join
from reelrank.runtime import run_concurrently, materialize
from reelrank.sources.table import Table

_FILE_KEY = ["file_name", "content_hash"]

Output = tuple[Table, Callable[[DataFrame], DataFrame]]


def ingest_new_files(
    lines: DataFrame, ledger: Table, outputs: Sequence[Output]
) -> None:
    """Append the transformed lines of new files to each output table. Files are keyed by name and content hash.

    New `line_id` values are offset if needed to exceed all previous ones. Each file is recorded in the ledger
    before its lines are written and marked as loaded afterwards, so an interrupted load is safe to retry.
    """
    known_files = ledger.read()
    incoming_files = _summarize_files(lines).join(
        known_files.drop("last_line_id"), _FILE_KEY, "left"
    )
    incoming_files = materialize(incoming_files.where("is_loaded IS NOT TRUE"))
    is_new = col("id_shift").isNull()
    n_pending, n_started, min_new_id = incoming_files.agg(
        count("*"), count_if(~is_new), F.min(when(is_new, col("first_id")))
    ).first()
    if not n_pending:
        return
    max_known_id = (
        known_files.agg(F.max("last_line_id")).first()[0] if ledger.exists() else None
    )
    id_offset = coalesce(
        "id_shift",
        lit(
            0
            if None in (max_known_id, min_new_id)
            else max(0, max_known_id + 1 - min_new_id)
        ),
    )
    ledger_columns = {
        "id_shift": id_offset,
        "last_line_id": col("last_id") + id_offset,
        "is_loaded": lit(False),
    }
    pending_files = ledger.upsert(incoming_files.withColumns(ledger_columns))

    def load_table(table: Table, transform: Callable[[DataFrame], DataFrame]) -> None:
        files_to_load = (
            pending_files.join(
                table.read().select(_FILE_KEY).distinct(), _FILE_KEY, "left_anti"
            )
            if n_started
            else pending_files
        )
        table.append(
            skew_join(transform(lines), files_to_load, "file_name").withColumn(
                "line_id", expr("line_id + id_shift")
            )
        )

    run_concurrently(
        lines.sparkSession, *(partial(load_table, *output) for output in outputs)
    )
    ledger.upsert(pending_files.withColumn("is_loaded", lit(True)))


def _summarize_files(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(
        bit_xor(xxhash64("line_no", "raw_line")).alias("content_hash"),
        F.min("line_id").alias("first_id"),
        F.max("line_id").alias("last_id"),
    )
