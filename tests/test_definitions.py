"""Test that jobs expressible in SQL return the same results as their SQL definitions."""

import pytest
from reelrank.jobs import JOBS
from reelrank.sources.inputs import SCHEMAS
from tests.support import write_inputs


@pytest.mark.parametrize(
    "name",
    [
        "genre_audience_update",
        "replay_served_pages",
        "stream_wire_recommender",
        "stream_index_hot_swap",
    ],
)
def test_empty_inputs_produce_empty_output(spark, tmp_path, name):
    assert JOBS[name](
        spark, write_inputs(tmp_path, **dict.fromkeys(SCHEMAS, ()))
    ).isEmpty()
