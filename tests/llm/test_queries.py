"""Tests for the report queries (against reference SQL and on empty tables) and the corpus pipeline."""

import random

import pytest

import corpus_pipeline
from barcast.llm import queries, queries_sql
from barcast.session import create_small_dataframe
from barcast.sinks.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    add_conflicting_columns,
    replace_random_words,
    random_words,
)
from tests.support import assert_same_rows, to_records, run_sql

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
SQL_BY_QUERY = {
    queries.warc_round_trip: queries_sql.WARC_ROUND_TRIP,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.boilerplate_removal: queries_sql.BOILERPLATE_REMOVAL,
    queries.embedding_duplicates: queries_sql.EMBEDDING_DUPLICATES,
}

pytestmark = pytest.mark.usefixtures("tokenizer_named")


def write_corpus(spark, corpus_dir, **tables):
    for name, rows in tables.items():
        create_small_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(
        spark, tmp_path_factory.mktemp("empty_corpus"), **dict.fromkeys(SCHEMAS, [])
    )


@pytest.mark.parametrize("report", SQL_BY_QUERY)
def test_report_matches_reference_sql(spark, sample_dir, report):
    assert_same_rows(
        report(spark, sample_dir), run_sql(sample_dir, SQL_BY_QUERY[report])
    )


@pytest.mark.parametrize(
    "report",
    [
        queries.warc_round_trip,
        queries.embedding_duplicates,
        queries.token_counts,
        corpus_pipeline.run,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, empty_corpus, report):
    assert report(spark, empty_corpus).collect() == []


def test_contamination_flags_all_verbatim_matches_and_few_other_documents(
    spark, sample_dir
):
    verbatim_match_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
    expected = {
        row["doc_id"] for row in to_records(run_sql(sample_dir, verbatim_match_sql))
    }
    actual = {
        row["doc_id"]
        for row in to_records(
            queries.benchmark_contamination(spark, sample_dir).where("contaminated")
        )
    }
    assert expected and expected <= actual and len(actual) < 1.2 * len(expected)


def test_each_pipeline_stage_drops_expected_rows_and_preserves_schema(
    spark, tmp_path, tokenizer_named
):
    rng = random.Random(1)
    vocabulary = random_words(rng, 300)

    def make_text(n_words=120):
        return " ".join(rng.choices(vocabulary, k=n_words))

    clean_texts = [make_text() for _ in range(60)]
    boilerplate = make_text()
    item = make_text(30)
    texts = [f"{boilerplate}\n{body}" for body in clean_texts] + [
        "$$$ " * rng.randint(50, 300) for _ in range(30)
    ]
    texts += [
        f" \n{boilerplate}",
        replace_random_words(rng, clean_texts[1], 1),
        f"{make_text()} {item}",
        None,
        "",
        make_text(20_000),
    ]
    labels = [(doc_id, int(not 60 <= doc_id < 90)) for doc_id in range(len(texts))]
    corpus_dir = write_corpus(spark, tmp_path, labels=labels, benchmark=[(1, item)])
    ids = [*range(len(texts)), 2, None]
    docs = add_conflicting_columns(
        documents(
            spark, [*texts, texts[2], make_text()], ids, [str(doc_id) for doc_id in ids]
        )
    )

    input_dtypes, dropped_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        remaining = to_records(docs)
        dropped_by_stage.append(
            set(ids) - {row["doc_id"] for row in remaining}.union(*dropped_by_stage)
        )
        assert docs.dtypes == input_dtypes
    assert dropped_by_stage == [set(range(60, 90)), {90}, {91}, {92}]
    assert all(
        row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        for row in remaining
    )
    text_by_id = {row["doc_id"]: row["text"] or "" for row in remaining}
    assert [text_by_id[doc_id] for doc_id in range(60)] == [texts[0], *clean_texts[1:]]

    _, reference = tokenizer_named(queries.WORD_TOKENIZER)
    tokenized_rows = to_records(corpus_pipeline.tokenize(spark, docs, corpus_dir))
    assert len(tokenized_rows) == len(remaining)
    assert all(
        row["token_ids"] == reference.encode(text_by_id[row["doc_id"]]).ids
        for row in tokenized_rows
    )
