"""Test reruns in the same workspace, and jobs run with only their required input tables."""

from pathlib import Path
from unittest import mock

import pytest

from reelrank.jobs import JOBS
from reelrank.plans import audience
from reelrank.sources import files
from reelrank.workspace import Workspace
from tests.support import assert_rows_equal, collect_sorted_rows, write_inputs


@pytest.fixture
def run(spark, tmp_path, out_dir):
    """Return a function that runs a job on the input tables in the test's temporary directory."""
    return lambda name, **options: collect_sorted_rows(
        JOBS[name](spark, str(tmp_path), out_dir=out_dir, **options)
    )


@pytest.mark.parametrize(
    ("name", "needed", "options"),
    [
        ("neighbor_index_drift", "item_factors item_similarities", {}),
        (
            "movie_coverage_audit",
            "item_factors item_similarities ratings rating_events movies",
            {},
        ),
        ("stream_online_fold_in", "item_factors rating_events", {}),
        ("stream_index_hot_swap", "item_factors item_similarities rating_events", {}),
    ],
)
def test_job_reads_only_required_factor_tables(
    run, tables, tmp_path, name, needed, options
):
    write_inputs(tmp_path, **{table: tables[table] for table in needed.split()})
    assert run(name, **options)


def test_each_delivery_is_merged_into_audience_summaries_exactly_once(
    spark, run, tmp_path, out_dir
):
    # February is delivered before January and redelivered after it. The line "bad" is deliberately malformed.
    deliveries = [
        ("feb", "2,1,5,0"),
        ("jan", "3,2,1,1704067200"),
        ("feb", "9,1,5,0"),
        ("mar", "bad"),
    ]
    delivery_rows = [
        (
            10 * delivery_number + line_number,
            delivery_number,
            name,
            "ratings",
            "ratings.csv",
            line_number,
            text,
        )
        for delivery_number, (name, line) in enumerate(deliveries, 1)
        for line_number, text in enumerate(["header", line], 1)
    ]
    write_inputs(
        tmp_path,
        ratings=[(1, 1, 2.0, 1704067199), (1, 1, 2.0, 1704067199), (None, 1, 2.0, 1)],
        movies=[(1, "A", "War")],
        file_lines=[(1, "ratings", "ratings.csv", 2, "1,1,2,1704067200")],
        later_file_lines=delivery_rows,
    )
    expected = [
        ("War", "2023", 2, 0, 1, 2.0),
        ("War", "2024", 1, 1, 1, 2.0),
        ("War", "unknown", 1, 1, 1, 5.0),
        ("War", "all", 4, 2, 2, 2.0),
        *(("(no genres listed)", period, 1, 1, 1, 1.0) for period in ("2024", "all")),
    ]
    assert_rows_equal(run("genre_audience_update"), expected)

    write_inputs(tmp_path, ratings=[])
    Path(tmp_path, "apr.csv").write_text("header\n4,1,5,0")
    with mock.patch.object(
        files, "write_text", side_effect=OSError("simulated stop")
    ), pytest.raises(OSError):
        run("genre_audience_update", source=str(tmp_path / "apr.csv"), delivery="apr")

    assert_rows_equal(run("genre_audience_update"), expected)
    merged_deliveries = audience.AudienceSummaries(
        Workspace(spark, tmp_path, out_dir)
    ).deliveries()
    assert merged_deliveries == [audience.FIRST_DELIVERY, "feb", "jan", "mar"]
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantine/audience/*/*")
    assert_rows_equal(
        quarantined_df.select("delivery", "raw_line", "reason"),
        [("mar", "bad", "field_count")],
    )
