"""Tests for table and model storage under reruns, retries and failed writes."""

import json
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, md5, raise_error, when

from reelrank.model import FactorModel
from reelrank.sources import files
from reelrank.sources.models import ModelError, ModelRegistry
from reelrank.sources.table import Table, TableSpec
from tests.support import assert_rows_equal, create_df

TABLE_SPEC = TableSpec("things", "id bigint, value string", ("id",))


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, TABLE_SPEC.schema, values)


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, out_dir, rows):
    table = Table(spark, out_dir, TABLE_SPEC, compaction_interval=3)
    expected = {}
    assert_rows_equal(table.read(), [])
    for batch_id in range(6):
        updates = {batch_id % 2: f"step {batch_id}", 10 + batch_id: None}
        table.upsert(rows(*updates.items()), f"stream.{batch_id}")
        expected |= updates

    assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(table.read(matching=spark.range(1, 3)), [(1, "step 5")])
    assert len(table.superseded()) == 4


def test_retried_write_is_idempotent_and_can_read_previous_version(
    spark, out_dir, rows
):
    table = Table(spark, out_dir, TABLE_SPEC, compaction_interval=1)
    table.upsert(rows((1, "old")), "stream.0")
    table.upsert(rows((1, "new")), "stream.1")

    assert_rows_equal(table.upsert(rows((1, "again")), "stream.1"), [(1, "new")])
    assert_rows_equal(table.read(), [(1, "new")])
    assert_rows_equal(table.read(before="stream.1"), [(1, "old")])
    assert_rows_equal(
        table.upsert(rows((1, "other")), "another-stream.1"), [(1, "other")]
    )


def test_failed_write_leaves_previous_version_readable(spark, out_dir, rows):
    table = Table(spark, out_dir, TABLE_SPEC)
    table.replace(rows((1, "old")))

    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).withColumn(
                "value", when(col("id") == 8, raise_error("stop"))
            ),
            "job.1",
        )

    assert_rows_equal(table.read(), [(1, "old")])
    table.replace(rows((2, "new")), "job.1")
    assert_rows_equal(table.read(), [(2, "new")])


def test_key_lookup_scan_size_does_not_scale_with_table_size(
    spark, tmp_path, monkeypatch, rows
):
    monkeypatch.setattr("reelrank.sources.table.BUCKET_BYTES", 60_000)

    def measure_lookup_bytes(n_rows):
        table = Table(
            spark, str(tmp_path / str(n_rows)), TABLE_SPEC, compaction_interval=1
        )
        table.replace(
            spark.range(n_rows).withColumn("value", md5(col("id").cast("string")))
        )
        table.upsert(rows((3, "compacted")))
        table.append(rows((4, "recent")))
        matched_df = table.read(matching=spark.range(3, 5))
        assert_rows_equal(matched_df, [(3, "compacted"), (4, "recent")])
        assert (
            table.read().count() == n_rows
            and table.read(matching=spark.range(0)).isEmpty()
        )
        return sum(files.size_in_bytes(spark, path) for path in matched_df.inputFiles())

    assert measure_lookup_bytes(160_000) < 2.5 * measure_lookup_bytes(8_000)


def test_latest_version_lookup_lists_only_latest_version_group(
    spark, out_dir, monkeypatch, rows
):
    monkeypatch.setattr("reelrank.sources.versions.SHELF_VERSIONS", 3)
    table = Table(spark, out_dir, TABLE_SPEC)
    for i in range(7):
        table.replace(rows((i, None)))

    with mock.patch.object(
        files, "glob_backwards", wraps=files.glob_backwards
    ) as glob_spy:
        assert_rows_equal(table.read(), [(6, None)])

    patterns = [
        call.args[1].partition("things/")[2] for call in glob_spy.call_args_list
    ]
    assert (
        patterns == ["shelf-*", "shelf-000002/v[0-9]*"] and len(table.superseded()) == 6
    )


def _make_factor_model(spark, weight):
    return FactorModel(
        create_df(spark, "user_factors", [(2**40, [weight])]),
        create_df(spark, "item_factors", [(1, [1.0])]),
        1,
    )


def test_overwriting_tag_preserves_other_tags_and_promoted_model(spark, out_dir):
    registry = ModelRegistry(spark, out_dir)
    registry.promote(registry.save(_make_factor_model(spark, 1.0), "a"))
    registry.save(_make_factor_model(spark, 2.0), "b")
    registry.save(_make_factor_model(spark, 3.0), "a")

    loaded_models = (registry.load("a"), registry.load("b"), registry.current().load())
    assert [model.users.first().features for model in loaded_models] == [
        [3.0],
        [2.0],
        [1.0],
    ]


def test_load_rejects_invalid_or_incomplete_model(spark, out_dir):
    registry = ModelRegistry(spark, out_dir)
    saved_model = registry.save(_make_factor_model(spark, 1.0), "a")

    with pytest.raises(ModelError, match="no complete model"):
        registry.load("b")
    with pytest.raises(ModelError, match="rank 1, not 10"):
        registry.load("a", rank=10)
    with pytest.raises(ValueError, match="must start with"):
        registry.load("../a")
    Path(saved_model.path, ".manifest.json.crc").unlink()
    Path(saved_model.path, "manifest.json").write_text(
        json.dumps(saved_model.manifest | {"n_items": 2})
    )
    with pytest.raises(ModelError, match="1 item vectors instead of 2"):
        registry.load("a")
