"""Tests comparing the Jaccard similarity join with a brute-force all-pairs reference."""

import random

import duckdb
import pytest

from reelrank.definitions import get_sql_definition
from reelrank.llm import jaccard, queries
from reelrank.llm.jaccard import Similarity
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows


def make_near_duplicate_texts():
    """Generate duplicates, near duplicates around the thresholds, a long edit chain and texts sharing boilerplate."""
    edit_chain = [prose(2, 200)]
    for seed in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 3))
    near_duplicates = [
        replace_random_words(prose(1, 200), seed, 1 + seed % 7)
        for seed in range(100, 190)
    ]
    boilerplate = [
        f"{prose(3, 150)} {prose(seed, seed % 40)}" for seed in range(200, 260)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *near_duplicates,
        *boilerplate,
        *[prose(4)] * 30,
        *map(prose, range(300, 330)),
    ]
    random.Random(0).shuffle(texts)
    return texts


def assert_matches_brute_force(spark, texts, similarity):
    shingle_counts = [
        len(brute_force.shingle_set(text, similarity.shingle_words)) for text in texts
    ]
    components = brute_force.connected_components(
        texts, similarity.shingle_words, similarity.threshold
    )
    assert_rows_equal(
        jaccard.find_connected_components(
            create_documents_df(spark, texts), similarity
        ),
        zip(range(len(texts)), shingle_counts, components),
    )


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(4, 0.85), Similarity(3, 1.0, n_orders=1)]
)
def test_connected_components_match_brute_force(spark, similarity):
    assert_matches_brute_force(spark, make_near_duplicate_texts(), similarity)


def test_small_buckets_blocks_and_tiles_do_not_affect_results(
    spark, monkeypatch, configure
):
    limits = {
        "BUCKET_TEXT_BYTES": 20_000,
        "TILE_SHINGLES": 9_000,
        "BLOCK_SETS": 5,
        "PAIRS_PER_POSTING": 0,
    }
    for name, value in (limits | {"LEADERS": (1, 3)}).items():
        monkeypatch.setattr(jaccard, name, value)
    monkeypatch.setattr("reelrank.operators.joins.MAX_BROADCAST_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_brute_force(spark, make_near_duplicate_texts(), Similarity(4, 0.85))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{number}" for number in range(23)]
    long_text = prose(1, 60_000)
    texts = [" ".join(words), " ".join(words[:20]), " ".join(words[4:])]
    texts += [
        long_text,
        replace_random_words(long_text, 0, 50),
        long_text + prose(2, 20_000),
    ]
    assert brute_force.connected_components(texts, 4, 0.85) == [0, 0, 2, 3, 3, 5]
    assert_matches_brute_force(spark, texts, Similarity(4, 0.85))


def test_finds_all_similar_pairs_with_small_vocabulary(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdefghijkl", k=rng.randrange(14))) for _ in range(250)
    ]
    pairs, members = jaccard.similar_pairs(
        create_documents_df(spark, texts), Similarity(1, 0.6, n_orders=4)
    )
    set_id_by_doc = dict(members.collect())
    expected_pairs = brute_force.links(texts, 1, 0.6).items()
    assert_rows_equal(
        pairs,
        {
            (*sorted([set_id_by_doc[a], set_id_by_doc[b]]), score)
            for (a, b), score in expected_pairs
            if score < 1
        },
    )
    assert all(
        (set_id_by_doc[a] == set_id_by_doc[b]) == (score == 1)
        for (a, b), score in expected_pairs
    )


def test_deduplication_keeps_one_row_per_component(spark):
    expected_rows = [
        (1, prose(1)),
        (1, prose(2)),
        (3, prose(3)),
        (None, prose(4)),
        (7, prose(5)),
        (8, None),
        (9, ""),
        (10, ""),
    ]
    duplicate_rows = [
        (2, replace_random_words(prose(1), 0, 1)),
        (3, prose(3)),
        (None, prose(4)),
        (None, prose(5)),
        (11, prose(2).upper()),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", expected_rows + duplicate_rows)
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected_rows)


def test_matches_sql_definition_on_sample_data(spark, samples):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(samples / "sf0.01" / "documents.parquet")
        ).create_view("documents")
        expected = connection.sql(
            get_sql_definition(queries.near_duplicate_components)
        ).fetchall()
    assert_rows_equal(
        collect_sorted_rows(
            queries.near_duplicate_components(spark, str(samples / "sf0.01"))
        ),
        expected,
    )
