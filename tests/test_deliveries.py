"""Test the outputs and rerun behaviour of the ingest, export and serving jobs."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, inline, lit, substring_index

from reelrank.functions import packing
from reelrank.functions.text import format_plain_decimal, format_trimmed_decimal
from reelrank.operators import popularity
from reelrank.plans import audits, exports, nearline, offline
from reelrank.sources import feeds
from reelrank.workspace import Workspace
from tests import brute_force
from tests.odd_rows import MOVIE, USER
from tests.support import assert_rows_equal, create_df, query, collect_sorted_rows


@pytest.fixture
def workspace(spark, data_dir, out_dir):
    return Workspace(spark, data_dir, out_dir)


@pytest.fixture
def run(spark, data_dir, out_dir):
    return lambda job, **options: collect_sorted_rows(
        job(spark, data_dir, out_dir=out_dir, **options)
    )


def _read_output_lines(directory):
    return [
        line
        for part_file in sorted(Path(directory).glob("*/part-*"))
        for line in part_file.read_text().splitlines()
    ]


def test_lines_are_numbered_across_splits_and_files(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 100,
            "spark.sql.files.openCostInBytes": 10,
        }
    )
    lines_by_file = {"a.csv": [f"line {i}\r" for i in range(60)], "b.csv": ["", "last"]}
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())

    lines_df = feeds.read_lines(spark, str(tmp_path)).withColumn(
        "file_name", substring_index("file_name", "/", -1)
    )

    numbered_lines = [
        (name, i, line)
        for name, lines in lines_by_file.items()
        for i, line in enumerate(lines, 1)
    ]
    assert_rows_equal(
        lines_df, [(i, *line) for i, line in enumerate(numbered_lines, 1)]
    )


@pytest.mark.parametrize(
    "job", [offline.publish_offline_cache, nearline.nearline_cache_export]
)
def test_publishing_is_idempotent(run, workspace, job):
    first_run_rows = run(job)
    run(job)
    assert_rows_equal(workspace.store_entries(), [row[:2] for row in first_run_rows])


def test_publishes_only_users_in_range(run):
    rows = run(offline.publish_offline_cache, first_user=USER, last_user=USER + 5)
    assert [key for key, _, outcome in rows if outcome != "kept"] == [
        f"{USER}_offline",
        f"{USER + 1}_offline",
    ]


def test_rerun_skips_filled_cache_misses(run):
    first_run_rows = run(offline.fill_offline_cache_misses)
    assert_rows_equal(
        run(offline.fill_offline_cache_misses),
        [row for row in first_run_rows if row[2] is None],
    )


def test_event_lines_are_exported_in_order(run, out_dir):
    rows = run(exports.event_lines_export)
    assert _read_output_lines(f"{out_dir}/event_lines") == [
        line for _, line in sorted(rows)
    ]


def test_lookups_are_json_keyed_by_movie(run, out_dir):
    run(exports.catalog_lookup_export)
    assert {str(MOVIE): "0000001"} in map(
        json.loads, _read_output_lines(f"{out_dir}/lookups/links")
    )


def test_packed_scores_round_trip_exactly(spark):
    rng = np.random.default_rng(0)
    scores = [
        0.0,
        5e-324,
        -1.7e308,
        *(rng.normal(size=200) * 10.0 ** rng.integers(-12, 12, 200)).tolist(),
    ]
    lists_df = create_df(
        spark,
        "ids array<bigint>, scores array<double>",
        [(range(len(scores)), scores), ([], [])],
    )

    unpacked_df = lists_df.select(
        inline(
            packing.parse_scored_entries(packing.pack_scored(col("ids"), col("scores")))
        )
    )

    assert_rows_equal(unpacked_df, enumerate(scores), tolerance=0)


def test_numbers_are_formatted_without_scientific_notation(spark):
    formatted_df = spark.range(1).select(
        format_trimmed_decimal(lit(1e40)),
        format_trimmed_decimal(lit(-1e-9)),
        format_plain_decimal(lit(2e-7)),
    )
    assert [
        text.rstrip("0") if "." in text else text for text in formatted_df.first()
    ] == ["1" + "0" * 40, "0", "0.0000002"]


def test_audience_estimates_are_within_tolerance(run, data_dir):
    reference_sql = """
        SELECT genre, coalesce(span, 'all'), count(DISTINCT user_id), list(rating)
        FROM (
            SELECT user_id, rating, unnest(coalesce(nullif(named, []), ['(no genres listed)'])) AS genre,
                if(epoch_s BETWEEN 1 AND 4102444799, year(make_timestamp(epoch_s * 1000000))::TEXT, 'unknown') AS span
            FROM ratings LEFT JOIN (
                SELECT item_id, list_filter(list_distinct(string_split(genres, '|')), lambda g: g <> '') AS named
                FROM movies
            ) USING (item_id)
            WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
        )
        GROUP BY genre, ROLLUP (span)
    """
    expected_by_group = {row[:2]: row[2:] for row in query(data_dir, reference_sql)}

    rows = run(audits.approx_genre_audience)

    assert {row[:2] for row in rows} == expected_by_group.keys()
    for genre, period, n_ratings, est_users, est_median in rows:
        n_users, ratings = expected_by_group[genre, period]
        assert (
            n_ratings == len(ratings)
            and abs(est_users - n_users) <= max(2, 0.05 * n_users)
            and est_median in ratings
        )
        assert (
            max(
                np.mean(np.array(ratings) < est_median),
                np.mean(np.array(ratings) > est_median),
            )
            <= 0.51
        )


def test_merges_sketches_from_two_deliveries(spark, tables):
    ratings = brute_force.valid_ratings(tables["ratings"])
    delivery_dfs = [
        create_df(spark, "ratings", [(*row, None) for row in ratings[start::2]])
        for start in (0, 1)
    ]
    first_sketches_df, second_sketches_df = (
        popularity.build_audience_sketches(df, create_df(spark, "movies", []))
        for df in delivery_dfs
    )

    estimate = popularity.estimate_audience(
        popularity.merge_sketches(first_sketches_df.union(second_sketches_df))
    ).first()

    assert (estimate.n_ratings, estimate.est_users) == (
        len(ratings),
        len({row[0] for row in ratings}),
    )
