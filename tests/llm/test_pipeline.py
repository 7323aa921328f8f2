"""Tests for the pipeline stages on a synthetic corpus, and for every job on empty and edge-case tables."""

import pytest

import corpus_pipeline
from reelrank.llm.__main__ import main
from reelrank.llm.corpus import SCHEMAS, read_table
from reelrank.llm.queries import JOBS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_random_words,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df


def document(doc_id, text):
    lang = ("en", "de", None)[doc_id % 3]
    source = ("web", "web", "web", "books", None)[doc_id % 5]
    return doc_id, text, lang, source, len(text or "")


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a synthetic corpus: toxic (IDs 0-59) and clean (60-299) documents, then duplicates, a secret and edge cases."""
    texts = [
        f"{prose(n, 50)} zorgling {prose(-n - 1, 50)}" if n < 60 else prose(1000 + n)
        for n in range(300)
    ]
    texts += [
        texts[100],
        replace_random_words(texts[101], 0, 1),
        f"{prose(2000)} password=made-up-1234 end",
        *EDGE_CASE_TEXTS,
    ]
    labels = [(n, 1, int(n < 60)) for n in range(0, 300, 2)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        corpus_dir,
        documents=list(map(document, range(len(texts)), texts)),
        labels=labels,
    )


def test_each_stage_transforms_previous_stage_output(spark, planted):
    docs = with_conflicting_columns(read_table(spark, planted, "documents"))
    stage_outputs = []
    input_rows = collect_by_id(docs)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, planted)
        assert result.dtypes == docs.dtypes
        docs = spark.createDataFrame(result.toArrow())
        stage_outputs.append(collect_by_id(docs))
    non_toxic, deduplicated, redacted, mixed = stage_outputs

    assert non_toxic == {n: row for n, row in input_rows.items() if n >= 60}
    assert non_toxic.keys() - deduplicated.keys() == {
        300,
        301,
        303 + EDGE_CASE_TEXTS.index("one two three"),
    }
    assert {n for n in deduplicated if redacted[n].text != deduplicated[n].text} == {
        302,
        303 + EDGE_CASE_TEXTS.index("a" * 3000),
    }
    assert redacted[302].text == f"{prose(2000)} [REDACTED] end" and redacted[
        302
    ].n_chars == len(redacted[302].text)
    assert mixed.items() < redacted.items() and 0.35 < len(mixed) / len(redacted) < 0.65
    assert collect_by_id(corpus_pipeline.run(spark, planted)).keys() == mixed.keys()


@pytest.mark.parametrize("job", [*JOBS.values(), corpus_pipeline.run])
def test_empty_tables_produce_empty_results(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("job", JOBS.values())
def test_jobs_preserve_row_count_with_null_and_duplicate_rows(spark, tmp_path, job):
    docs = [(None,) * 5, *[document(1, prose(1))] * 2]
    pages = [(None,) * 3, *[(1, "u", "<p>x")] * 2]
    labels = [(None,) * 3, (1, 1, 0)]
    assert (
        job(spark, write_corpus(tmp_path, documents=docs, pages=pages, labels=labels))
        .toArrow()
        .num_rows
        == 3
    )


def test_stages_handle_all_null_row(spark, planted):
    docs = create_df(spark, SCHEMAS["documents"], [(None,) * 5])
    assert [
        len(stage(spark, docs, planted).collect())
        for _, stage in corpus_pipeline.STAGES[:3]
    ] == [1, 1, 1]
    assert len(corpus_pipeline.mix_sources(spark, docs, planted).collect()) <= 1
    assert corpus_pipeline.pack_sequences(spark, docs, planted).first().doc_tokens == 1


def test_cli_writes_result(spark, planted, out_dir):
    main(["secret_findings", "--data-dir", planted, "--result-dir", out_dir])
    assert spark.read.parquet(out_dir).where("n_assign = 1").first().doc_id == 302
