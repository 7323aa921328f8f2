"""Tests for the three classifiers on held-out data, and for their underlying features and calculations."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from reelrank.llm import quality_classifier, quality_rules, queries, toxicity
from reelrank.llm.kernels import convolution
from reelrank.llm.kernels.learning import Calibration, sigmoid
from reelrank.llm.labelled import SampleLimits, draw_sample
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
# Synthetic placeholders for insults.
INSULTS = ["zorgling", "zorgler", "blarfy", "blarfed"]


def junk(seed):
    """Generate synthetic low-quality text by appending symbols to each word."""
    return "".join(
        word + random.Random(seed).choice(["$$$ ", " | ", "!! "])
        for word in prose(seed).split()
    )


def insulting(seed, n_words=120, insults=INSULTS):
    rng = random.Random(seed)
    words = prose(seed, n_words).split(" ")
    for insult in rng.choices(insults, k=2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    """Return interleaved clean, low-quality and toxic documents, with some null, duplicate, invalid and orphan labels."""
    texts = [(prose, junk, insulting)[doc_id % 3](doc_id) for doc_id in range(300)]
    label_rows = [
        (doc_id, int(doc_id % 3 != 1), int(doc_id % 3 == 2)) for doc_id in range(300)
    ]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [
            *label_rows,
            label_rows[0],
            (3, None, None),
            (6, 7, 7),
            (None, 1, 1),
            (999, 0, 1),
        ],
    )
    return (
        create_documents_df(spark, texts).withColumn(
            "lang", expr("if(doc_id % 2 = 0, 'aa', null)")
        ),
        labels,
    )


def test_text_counts_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(
            rng.choices(
                ["a ", "b ", "é ", "#", "\n", "\r\n", " "], k=rng.randrange(300)
            )
        )
        for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        f"{prose(1)} {prose(2)} {prose(1)}",
        prose(3, 60_000) * 2,
        prose(4),
        prose(4),
    ]
    actual = dict(
        create_documents_df(spark, texts)
        .select("doc_id", quality_rules.text_counts("text"))
        .collect()
    )
    assert [tuple(actual[doc_id]) for doc_id in range(len(texts))] == list(
        map(brute_force.text_counts, texts)
    )


def test_quality_rules_keep_unseen_prose_and_reject_low_quality_text(spark, labelled):
    good_texts = [prose(seed, 20 + seed % 300) for seed in range(1000, 1040)]
    bad_texts = list(map(junk, range(2000, 2040)))
    boundary_text = " ".join(
        f"w{number}" for number in [*range(15), *range(100, 170), *range(15)]
    )
    texts = [
        *good_texts,
        *bad_texts,
        *EDGE_CASE_TEXTS,
        prose(1, 19),
        boundary_text.replace("w100 ", ""),
        boundary_text,
    ]
    docs = with_conflicting_columns(create_documents_df(spark, texts)).withColumn(
        "kept", lit("stale")
    )
    rows = collect_by_id(quality_rules.assess(docs, quality_rules.train(*labelled)))
    assert [rows[i].kept for i in range(len(texts) - 1)] == [
        i < 40 for i in range(len(texts) - 1)
    ]
    assert [rows[i].grade for i in range(40, len(texts) - 1)] == ["low"] * 40 + [
        "failed"
    ] * (len(EDGE_CASE_TEXTS) + 2)
    assert not rows[len(texts) - 1].base_failed and rows[0]["_record_0"] == "mine"


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 4, 20_000)
    calibration = Calibration.fitted(
        logits,
        (rng.random(len(logits)) < sigmoid(0.5 * logits - 1)).astype(int),
        prior_shift=2,
    )
    assert (calibration.slope, calibration.offset) == pytest.approx((0.5, 1), abs=0.06)


def test_sample_respects_limits_and_is_independent_of_partitioning(labelled):
    docs, labels = labelled
    row_limited = draw_sample(docs, labels, "toxic", SampleLimits(40, 10**9), seed=0)
    assert (
        row_limited.labels.tolist().count(1)
        == row_limited.labels.tolist().count(0)
        == 20
    )
    assert row_limited.prior_shift == pytest.approx(np.log(101 / 201))
    assert (
        draw_sample(
            docs.repartition(5), labels, "toxic", SampleLimits(40, 10**9), seed=0
        ).texts
        == row_limited.texts
    )
    byte_limited = draw_sample(docs, labels, "toxic", SampleLimits(40, 16_000), seed=0)
    assert 15_000 < sum(map(len, byte_limited.texts.to_pylist())) <= 16_000


def test_linear_time_scoring_matches_pairwise_sum():
    rows = quality_classifier.features(
        pa.array([prose(1, 30), None, junk(2)]), pa.array([[7, -9], [], [7]])
    )
    rng = np.random.default_rng(0)
    n_slots = rows.slots.values.max() + 1
    model = quality_classifier.FactorisationMachine(
        np.ones(1), rng.normal(size=n_slots), rng.normal(size=(n_slots, 4))
    )
    for row_index, logit in enumerate(model.logits(rows)):
        row = rows.take(np.array([row_index]))
        entries = list(zip(row.slots.values, row.values.astype(float)))
        pairwise_sum = sum(
            a @ b
            for a, b in itertools.combinations(
                [model.factors[i] * x for i, x in entries], 2
            )
        )
        assert logit == pytest.approx(
            1 + sum(model.weights[i] * x for i, x in entries) + pairwise_sum
        )


def test_factorisation_machine_learns_feature_interactions(spark):
    """Symbols indicate high quality in code and low quality in essays, so neither text nor kind is predictive alone."""
    rows = [
        (n, (prose, junk)[n % 2](n), ("essay", None)[n // 2 % 2]) for n in range(800)
    ]
    docs = create_df(spark, "doc_id bigint, text string, kind string", rows)
    labels = create_df(
        spark, LABELS_SCHEMA, [(n, int(n % 2 == n // 2 % 2), 0) for n in range(600)]
    )
    model = quality_classifier.train(docs, labels, ["kind"])
    scores = collect_by_id(
        quality_classifier.score(with_conflicting_columns(docs), model)
    )
    assert (
        np.mean(
            [(scores[n].score >= 0.5) == (n % 2 == n // 2 % 2) for n in range(600, 800)]
        )
        >= 0.97
    )
    edge_case_docs = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, prose(1, 100_000)]
    ).withColumn("kind", lit("unseen"))
    assert all(
        0 <= row.score <= 1
        for row in quality_classifier.score(edge_case_docs, model).collect()
    )


def test_detects_toxicity_at_any_position_and_in_unseen_inflections(spark, labelled):
    model = toxicity.train(*labelled)
    long_text = prose(1, 100_000)
    toxic = [
        *map(insulting, range(1000, 1020)),
        f"{long_text} zorgling",
        "«ZORGLER»!",
        insulting(5, insults=["zorglish"]),
    ]
    clean = [*map(prose, range(2000, 2020)), long_text, *EDGE_CASE_TEXTS]
    docs = create_documents_df(spark, toxic + clean).withColumn(
        "lang", expr("array('aa', 'zz', null)[int(doc_id % 3)]")
    )
    docs = with_conflicting_columns(docs)
    rows = collect_by_id(toxicity.score(docs, model))
    assert [rows[doc_id].rejected for doc_id in sorted(rows)] == [True] * len(toxic) + [
        False
    ] * len(clean)
    assert collect_sorted_rows(toxicity.drop_toxic(docs, model)) == collect_sorted_rows(
        docs.where(docs.doc_id >= len(toxic))
    )


def test_wide_convolution_filters_capture_word_order():
    def make_text(n):
        return f"{prose(n, 5)} {('zorg blarf', 'blarf zorg')[n % 2]} {prose(-n - 1, 5)}"

    network = convolution.fit(
        pa.array(map(make_text, range(600))), np.arange(600) % 2, epochs=30, seed=0
    )
    assert (
        np.mean(
            (network.logits(pa.array(map(make_text, range(600, 800)))) > 0)
            == np.arange(200) % 2
        )
        >= 0.95
    )


def test_fits_and_applies_per_language_thresholds(spark, labelled, monkeypatch):
    score_rows = [
        ("low", 0.1, 0),
        ("low", 0.3, 1),
        ("high", 0.7, 0),
        ("high", 0.9, 1),
        ("fine", 0.2, 0),
        (None, 0.9, 0),
    ]
    scored_df = create_df(
        spark,
        "lang string, score double, label int",
        score_rows * 50 + [("rare", 0.1, 1)],
    )
    assert toxicity.fit_min_cost_thresholds(scored_df, miss_cost=2) == {
        "low": 0.2891,
        "high": 0.7109,
    }

    monkeypatch.setattr(toxicity, "MAX_BROADCAST_LABELS", 0)
    trained_model = toxicity.train(*labelled)
    strict_model = toxicity.ToxicityModel(
        trained_model.network, trained_model.calibration, {"aa": 0.0}
    )
    docs = create_df(
        spark, "text string, lang string", [(prose(7), "aa"), (prose(7), "bb")]
    )
    first, second = toxicity.score(docs, strict_model).orderBy("lang").collect()
    assert (
        first.score == pytest.approx(second.score)
        and first.rejected
        and not second.rejected
    )


def test_models_trained_without_labels_are_neutral(spark, labelled):
    docs = labelled[0].limit(9)
    labels = labelled[1].limit(0)
    assert {
        row.probability
        for row in quality_rules.assess(
            docs, quality_rules.train(docs, labels)
        ).collect()
    } == {0.5}
    model = quality_classifier.train(docs, labels)
    assert {row.score for row in quality_classifier.score(docs, model).collect()} == {
        0.5
    }
    assert toxicity.drop_toxic(docs, toxicity.train(docs, labels)).count() == 9


@pytest.mark.parametrize(
    "job, label, accuracy",
    [
        (queries.toxicity_scores, "toxic", 0.97),
        (queries.quality_scores, "quality", 0.99),
    ],
)
def test_held_out_accuracy_on_sample_data(spark, samples, job, label, accuracy):
    scores = collect_by_id(job(spark, str(samples / "sf0.1")))
    held_out = [
        row
        for row in read_sample_rows(samples, "labels", "sf0.1")
        if scores[row["doc_id"]].held_out
    ]
    assert (
        np.mean([scores[row["doc_id"]].predicted == row[label] for row in held_out])
        >= accuracy
    )


@pytest.mark.parametrize("job", [queries.toxicity_scores, queries.quality_scores])
def test_scores_ignore_held_out_labels_language_and_source(
    spark, samples, tmp_path, job
):
    before = collect_by_id(job(spark, str(samples / "sf0.001")))
    docs = [
        (row | {"lang": "xx", "source": None}).values()
        for row in read_sample_rows(samples, "documents", "sf0.001")
    ]
    labels = [
        tuple(row.values()) for row in read_sample_rows(samples, "labels", "sf0.001")
    ]
    flipped_labels = [
        (n, 1 - quality, 1 - toxic) if before[n].held_out else (n, quality, toxic)
        for n, quality, toxic in labels
    ]
    after = collect_by_id(
        job(spark, write_corpus(tmp_path, documents=docs, labels=flipped_labels))
    )
    assert {n: row.score for n, row in after.items()} == {
        n: row.score for n, row in before.items()
    }
