"""End-to-end tests for the recommendation tiers and the CLI."""

import os

import pytest
from pyspark.sql.functions import col, inline

from reelrank import cli
from reelrank.definitions import get_sql_definition
from reelrank.functions import packing
from reelrank.jobs import JOBS, STREAMS
from reelrank.workspace import Workspace
from tests import brute_force
from tests.support import (
    assert_matches_definition,
    assert_rows_equal,
    query,
    write_inputs,
)


def _read_nearline_entries(store):
    entries = inline(packing.parse_scored_entries(col("cache_value")))
    return (
        store.nearline.read()
        .where("line_id IS NOT NULL")
        .select(packing.parse_key_user_id(col("cache_key")), entries)
    )


@pytest.mark.parametrize(("command", "names"), [("run", JOBS), ("follow", STREAMS)])
def test_every_job_has_a_command(capsys, command, names):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert set(names) <= set(capsys.readouterr().out.split())


def test_cli_passes_options_to_job(spark, data_dir, out_dir):
    cli.main(
        [
            "run",
            "nearline_recommend",
            "--data-dir",
            data_dir,
            "--no-exclude-rated",
            "--result-dir",
            out_dir,
        ]
    )
    assert_matches_definition(
        JOBS["nearline_keep_rated"], spark.read.parquet(out_dir), data_dir
    )


def test_text_stream_processes_files_in_modification_time_order(
    spark, tables, tmp_path, out_dir
):
    events = [
        event
        for event in brute_force.valid_events(tables["rating_events"])
        if 0.5 <= event[3] <= 5
    ]
    input_dir = write_inputs(
        tmp_path / "in", item_similarities=tables["item_similarities"]
    )
    (tmp_path / "live").mkdir()
    for i, filename in enumerate(["z.txt", "m.txt", "a.txt"]):
        file_events = events[i * len(events) // 3 : (i + 1) * len(events) // 3]
        (tmp_path / "live" / filename).write_text(
            "".join(
                f"{user} {item} {rating}\n" for _, user, item, rating in file_events
            )
        )
        os.utime(tmp_path / "live" / filename, (1_700_000_000 + i,) * 2)

    path_args = [
        "--data-dir",
        input_dir,
        "--out-dir",
        out_dir,
        "--lines",
        str(tmp_path / "live"),
    ]
    cli.main(
        ["follow", "feedback_recommender", *path_args, "--trigger", "available-now"]
    )

    expected = brute_force.replay_feedback(
        brute_force.neighbor_lists(tables["item_similarities"]), events
    )
    assert_rows_equal(
        _read_nearline_entries(Workspace(spark, input_dir, out_dir).store()),
        [row[:3] for row in expected],
    )


def test_event_stream_writes_to_serving_store(
    spark, data_dir, tables, tmp_path, out_dir
):
    events_dir = write_inputs(tmp_path / "live", rating_events=tables["rating_events"])

    path_args = ["--data-dir", data_dir, "--out-dir", out_dir, "--events", events_dir]
    cli.main(
        [
            "follow",
            "nearline_recommender",
            *path_args,
            "--serve",
            "--trigger",
            "available-now",
        ]
    )

    expected = query(data_dir, get_sql_definition(JOBS["stream_nearline_recommender"]))
    actual_df = _read_nearline_entries(Workspace(spark, data_dir, out_dir).store())
    assert_rows_equal(
        actual_df, [(user, item, score) for user, _, item, score, _ in expected]
    )
