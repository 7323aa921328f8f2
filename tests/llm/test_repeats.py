"""Tests comparing suffix sorting with a naive sort, and repeated span removal with brute-force window counting."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import queries, repeats
from reelrank.llm.kernels.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    replace_random_words,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df


def assert_removal_matches_brute_force(spark, texts, min_bytes, **options):
    rows = collect_by_id(
        repeats.remove_repeated_spans(
            create_documents_df(spark, texts), min_bytes, **options
        )
    )
    actual = [
        (list(map(tuple, rows[doc_id].spans)), rows[doc_id].kept_bytes)
        for doc_id in range(len(texts))
    ]
    assert actual == brute_force.cut_repeats(texts, min_bytes)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab\0é", min_size=1, max_size=5), st.integers(1, 90)),
        min_size=1,
        max_size=4,
    )
)
def test_concatenated_buckets_equal_suffix_array(runs):
    data = "".join(pattern * count for pattern, count in runs).encode() * 2
    buckets = list(
        SuffixSorter(np.frombuffer(data, np.uint8), bucket_size=50).sorted_buckets(
            np.arange(len(data))
        )
    )
    assert max(map(len, buckets)) <= 50
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(data)), key=lambda offset: data[offset:]
    )


def test_removes_only_repeats_that_reach_min_bytes(spark):
    passage = prose(1, 300)[:400]
    short_passage = prose(2, 300)[:399]
    split_passage = prose(3, 300)[:600]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(seed)}{sep}{passage}{sep}{short_passage}{sep}"
            for seed, sep in ((4, "1"), (5, "2"))
        ),
        passage,
        split_passage,
        split_passage[:300],
        split_passage[300:],
        f"{prose(6)}1{prose(7)}2{prose(6)}",
        f"é{prose(8)}é",
        f"©{prose(8)}è",
        prose(9, 60_000),
        replace_random_words(prose(9, 60_000), 0, 500),
    ]
    assert_removal_matches_brute_force(spark, texts, 400)


@pytest.mark.parametrize("min_bytes", [8, 40, 400])
def test_splitting_skewed_anchors_does_not_affect_results(spark, min_bytes):
    rng = random.Random(0)
    texts = [
        f"{prose(seed, 40)} {prose(1000)[seed:]} {prose(-seed, 40)}"
        for seed in range(1, 40)
    ]
    texts += [replace_random_words(prose(2000, 300), seed, 2) for seed in range(40)]
    texts += ["".join(rng.choices("ab", [30, 1], k=900)) for _ in range(10)]
    assert_removal_matches_brute_force(spark, texts, min_bytes, max_variants=2)


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (1, prose(2)),
        (None, f"é{prose(3)}"),
        (None, f"©{prose(3)}"),
        (0, prose(4)),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )
    deduplicated_df = repeats.remove_repeated_spans(docs)
    assert deduplicated_df.columns == [*docs.columns, "kept_bytes"]
    decoded_df = deduplicated_df.where("text_hash = 'mine'").select(
        repeats.decode_kept_bytes()
    )
    assert sorted(row[0] for row in decoded_df.collect()) == sorted(
        ["", "", prose(2), "\ufffd", "\ufffd", prose(4)]
    )


def test_matches_brute_force_on_sample_data(spark, samples):
    docs = read_sample_rows(samples, "documents", "sf0.001")
    actual = collect_by_id(queries.repeated_passages(spark, str(samples / "sf0.001")))
    texts = [doc["text"] for doc in docs]
    repeated_word_counts = [
        sum(end - start for start, end in spans)
        for spans in brute_force.repeated_word_spans(texts, 50)
    ]
    for doc, (spans, kept_bytes), n_repeated_words in zip(
        docs, brute_force.cut_repeats(texts, 400), repeated_word_counts
    ):
        n_bytes = len(doc["text"].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert actual[doc["doc_id"]][1:] == (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            digest,
            n_repeated_words,
        )


@pytest.mark.parametrize("max_variants", [repeats.MAX_VARIANTS, 2])
def test_flags_repeated_word_spans_regardless_of_byte_length(spark, max_variants):
    # Use short synthetic words so that a 50-word span stays well below the byte threshold for removal.
    passage, short_passage, long_passage = (
        [f"{prefix}{i}" for i in range(n)]
        for prefix, n in (("é", 50), ("b", 49), ("c", 80))
    )
    texts = [
        *(
            f"{prose(seed)} {sep.join(passage)} {seed} {sep.join(short_passage)}"
            for seed, sep in ((1, " "), (2, "\n\t"))
        ),
        *(
            f"{prose(seed, 20)} {' '.join(long_passage[seed:])} {prose(seed + 50, 20)}"
            for seed in range(3, 35)
        ),
        " ".join(passage[:25]),
        " ".join(passage[25:]),
        *EDGE_CASE_TEXTS,
    ]

    rows = collect_by_id(
        repeats.remove_repeated_spans(
            create_documents_df(spark, texts), max_variants=max_variants, min_words=50
        )
    )

    actual = [rows[doc_id] for doc_id in range(len(texts))]
    assert [(row.spans, list(map(tuple, row.word_spans))) for row in actual[:2]] == [
        ([], [(120, 170)])
    ] * 2
    assert [
        list(map(tuple, row.word_spans)) for row in actual
    ] == brute_force.repeated_word_spans(texts, 50)
    assert [
        (list(map(tuple, row.spans)), row.kept_bytes) for row in actual
    ] == brute_force.cut_repeats(texts, 400)


def test_unique_segments_are_not_left_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.glob("*/**/part-*.parquet"))
    # Use random hex strings so that no span repeats.
    texts = [random.Random(seed).randbytes(1_000).hex() for seed in range(5)]

    assert_removal_matches_brute_force(spark, texts, 400)

    new_files = set(checkpoint_dir.glob("*/**/part-*.parquet")) - existing_files
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 0
