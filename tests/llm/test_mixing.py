"""Tests comparing raking with a manually calculated table, and sampled mixtures with their targets."""

import random
from collections import Counter

import pytest

from reelrank.llm import mixing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

SCHEMA = (
    "doc_id bigint, text string, source string, lang string, topic int, n_tokens bigint"
)
TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 1, "de": 1},
    "topic": {"0": 3, "1": 1},
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Create a corpus skewed towards one source, with language and topic correlated with source."""
    rng, rows = random.Random(0), []
    for doc_id in range(30_000):
        source = rng.choices(["web", "books", None, "spam"], [7, 1, 1, 1])[0]
        lang = rng.choices(["en", "de"], [3, 1] if source == "web" else [1, 1])[0]
        rows.append(
            (
                doc_id,
                None,
                source,
                lang,
                int(rng.random() < 0.3 + 0.3 * (lang == "de")),
                rng.randint(1, 200),
            )
        )
    return create_df(spark, SCHEMA, rows)


def test_two_by_two_raking_matches_manual_calculation(spark):
    """Raking preserves the odds ratio of 4, so uniform margins give cells in the ratio 2 : 1 : 1 : 2."""
    cells = [("a", "x", 400), ("a", "y", 100), ("b", "x", 100), ("b", "y", 100)]
    docs = create_df(
        spark,
        SCHEMA,
        [
            (n, "", source, lang, 0, tokens)
            for n, (source, lang, tokens) in enumerate(cells)
        ],
    )
    rows = collect_by_id(
        mixing.sample_mixture(docs, mixing.fit(docs, token_share=120 / 700, exponent=0))
    )
    assert [rows[n].rate for n in range(4)] == pytest.approx(
        [40 / 400, 20 / 100, 20 / 100, 40 / 100], abs=1e-5
    )


def test_sample_matches_all_target_margins(corpus):
    mixture = mixing.fit(corpus, TARGETS, token_share=0.25)
    sampled_rows = mixing.sample(corpus, mixture).collect()
    assert mixture.miss() < 1e-5 and {row.epoch for row in sampled_rows} == {0}
    token_budget = 0.25 * mixture.margins["lang"].available.sum()
    for dimension, weights in TARGETS.items():
        shares = Counter()
        for row in sampled_rows:
            shares[None if row[dimension] is None else str(row[dimension])] += (
                row.n_tokens / token_budget
            )
        expected_shares = {
            key: weight / sum(weights.values()) for key, weight in weights.items()
        }
        assert shares == pytest.approx(expected_shares, abs=0.02)
    assert sorted(sampled_rows) == sorted(
        mixing.sample(corpus.repartition(7), mixture).collect()
    )


def test_underrepresented_source_is_fully_sampled_or_oversampled(corpus):
    targets = {"source": {"web": 1, "books": 1}}
    single_epoch_margin = mixing.fit(corpus, targets, ["source"]).margins["source"]
    books_index = single_epoch_margin.values.index("books")
    assert single_epoch_margin.expected[books_index] == pytest.approx(
        single_epoch_margin.available[books_index]
    )
    assert single_epoch_margin.expected.sum() == pytest.approx(
        single_epoch_margin.available.sum() / 2
    )

    oversampled_df = mixing.sample(
        corpus, mixing.fit(corpus, targets, ["source"], max_epochs=4)
    )
    tokens_by_source = dict(oversampled_df.groupBy("source").sum("n_tokens").collect())
    assert tokens_by_source["books"] == pytest.approx(tokens_by_source["web"], rel=0.05)


def test_distributed_raking_matches_local_factors(corpus, monkeypatch):
    local_mixture = mixing.fit(corpus, TARGETS, token_share=0.25, max_sweeps=2)
    monkeypatch.setattr(mixing, "MAX_LOCAL_CELLS", 0)
    for name, margin in mixing.fit(
        corpus, TARGETS, token_share=0.25, max_sweeps=2
    ).margins.items():
        assert margin.values == local_mixture.margins[name].values
        assert margin.factors == pytest.approx(local_mixture.margins[name].factors)


def test_infeasible_targets_are_reported(spark, caplog):
    docs = create_df(
        spark, SCHEMA, [(0, "", "a", "x", 0, 100), (1, "", "b", "y", 0, 100)]
    )
    mixture = mixing.fit(docs, {"source": {"a": 3, "b": 1}, "lang": {"x": 1, "y": 3}})
    assert mixture.miss() == pytest.approx(0.5) and "cannot all be met" in caplog.text


def test_handles_nulls_duplicate_rows_and_extra_columns(spark):
    rows = [
        (None,) * 6,
        (1, "x", "a", None, 0, 5),
        (1, "x", "a", None, 0, 5),
        (2, "y", "a", "en", None, None),
    ]
    docs = with_conflicting_columns(create_df(spark, SCHEMA, rows))
    sampled_df = mixing.sample_mixture(docs, mixing.fit(docs))
    assert (
        sampled_df.columns == [*docs.columns, "n_copies"]
        and len(set(collect_sorted_rows(sampled_df))) == 3
    )
    assert [row.rate for row in sampled_df.where("doc_id = 1").collect()] == [0.5, 0.5]


def test_assigns_topics_by_vocabulary(spark):
    texts = [prose(seed, 400) for seed in range(80)]
    rows = collect_by_id(
        mixing.profile_documents(
            create_documents_df(
                spark,
                [
                    *texts,
                    *(replace_random_words(text, 0, 1) for text in texts),
                    *EDGE_CASE_TEXTS,
                ],
            )
        )
    )
    assert {rows[n].topic for n in range(80)} == set(range(8)) and rows[
        0
    ].n_tokens == 400
    assert sum(rows[n].topic == rows[n + 80].topic for n in range(80)) >= 65
    assert (rows[160].n_tokens, rows[160].topic) == (0, 0)
