"""Tests comparing scaled sketches with exact shingle sets."""

import pytest
from pyspark.sql.functions import col

from reelrank.llm import fingerprints
from tests.llm.brute_force import shingle_set
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df


def build_sketch_pair(spark, left_text, right_text):
    pair_df = create_df(spark, "left string, right string", [(left_text, right_text)])
    return pair_df.select(
        fingerprints.sketch("left").alias("left"),
        fingerprints.sketch("right").alias("right"),
    )


def test_scale_one_keeps_all_shingles_and_larger_scales_keep_lowest_hashes(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 100_000)]
    rows = fingerprints.fingerprint(
        create_documents_df(spark, texts), scale=1
    ).withColumns(
        {
            "rescaled": fingerprints.rescale(col("sketch"), 8),
            "direct": fingerprints.sketch("text"),
        }
    )
    rows = collect_by_id(
        rows.withColumn(
            "read_back", fingerprints.from_hex(fingerprints.to_hex(col("direct")))
        )
    )
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        assert len(row.sketch) == len(shingle_set(text, 5))
        assert (
            row.direct
            == row.rescaled
            == row.read_back
            == sorted(h for h in row.sketch if h < 2**60)
        )
    assert len(row.direct) == pytest.approx(len(row.sketch) / 8, rel=0.05)


def test_containment_detects_passage_in_much_longer_text(spark):
    passage = prose(1, 1000)
    left, right = col("left"), col("right")
    metrics = [
        fingerprints.estimate_containment(left, right),
        fingerprints.estimate_jaccard(left, right),
    ]

    containment, jaccard = (
        build_sketch_pair(spark, passage, f"{prose(2, 50_000)} {passage}")
        .select(metrics)
        .first()
    )
    assert containment == 1 and jaccard == pytest.approx(1 / 51, abs=0.006)
    partial_containment, _ = (
        build_sketch_pair(spark, f"{passage} {prose(3, 1000)}", passage)
        .select(metrics)
        .first()
    )
    assert partial_containment == pytest.approx(0.5, abs=0.1)
    assert tuple(build_sketch_pair(spark, None, "").select(metrics).first()) == (
        None,
        1,
    )


def test_merged_sketches_equal_sketch_of_full_text(spark):
    words = prose(1, 900).split()
    halves_df = build_sketch_pair(spark, " ".join(words[:504]), " ".join(words[500:]))
    merged = halves_df.select(fingerprints.merge(col("left"), col("right"))).first()[0]
    assert merged == build_sketch_pair(spark, " ".join(words), None).first().left


def test_estimates_corpus_containment(spark):
    corpus = fingerprints.merge_sketches(
        fingerprints.fingerprint(
            create_documents_df(spark, [prose(1, 900), prose(2, 900)] * 2)
        )
    )
    query_docs = fingerprints.fingerprint(
        create_documents_df(spark, [prose(1, 900), prose(3, 900), None])
    )
    assert dict(
        fingerprints.estimate_corpus_containment(query_docs, corpus).collect()
    ) == {0: 1, 1: 0, 2: None}


def test_preserves_duplicate_rows_and_extra_columns(spark):
    docs = create_df(
        spark, "doc_id bigint, text string, sketch int", [(None, prose(1), 5)] * 2
    )
    first, second = fingerprints.fingerprint(with_conflicting_columns(docs)).collect()
    assert first == second and first.sketch and first["a.b"] == "mine"
