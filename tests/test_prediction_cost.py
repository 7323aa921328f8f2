"""Test that prediction avoids sorting user-item pairs, so a skewed user key cannot exhaust a task's memory."""

import pytest

from reelrank.model import FactorModel
from reelrank.operators import recommend
from tests.support import assert_rows_equal


@pytest.mark.parametrize("n_vectors", [100, 600_000])
def test_predict_joins_pairs_to_factors_without_sorting(
    spark, configure, capsys, n_vectors
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    user_factors_df = spark.range(n_vectors).selectExpr(
        "id AS user_id", "array(double(id)) AS features"
    )
    item_factors_df = spark.range(5).selectExpr(
        "id AS item_id", "array(double(id)) AS features"
    )
    pairs_df = spark.range(3, 6).selectExpr("2L AS user_id", "id AS item_id")

    predictions_df = recommend.predict(
        pairs_df, FactorModel(user_factors_df, item_factors_df, 1)
    )

    predictions_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert_rows_equal(
        predictions_df,
        [(2, 3, 6.0, True, True), (2, 4, 8.0, True, True), (2, 5, None, True, False)],
    )
