"""Tests for boilerplate line removal. All pages are synthetic."""

from pyspark.sql import functions as F

from barcast.llm.line_dedup import remove_boilerplate_lines
from tests.llm.corpus import documents, add_conflicting_columns
from tests.support import assert_same_rows, index_by_key


def test_removes_only_lines_meeting_min_sites_from_edge_case_rows(
    spark, without_broadcasts
):
    unique_lines = [f"line {i}" for i in range(20_000)]
    cases = [
        (1, "a", "menu\nfirst\n\nlocal\n menu\r", "first\n\nlocal", 5, 2),
        (1, "a", "menu\nfirst\n\nlocal\n menu\r", "first\n\nlocal", 5, 2),
        (1, "a", "local\nmenu\nMenu", "local\nMenu", 3, 1),
        (2, "b", "menu", "", 1, 1),
        (3, "b", "local\n\n", "local\n\n", 3, 0),
        (None, None, "\nmenu\nnameless", "\nnameless", 3, 1),
        (4, "c", None, None, 0, 0),
        (5, "c", "", "", 1, 0),
        (
            6,
            "b",
            "\nmenu\n".join(unique_lines),
            "\n".join(unique_lines),
            39_999,
            19_999,
        ),
    ]
    ids, sources, texts, *_ = map(list, zip(*cases))
    cleaned = remove_boilerplate_lines(
        add_conflicting_columns(documents(spark, texts, ids, sources)), min_sites=3
    )
    expected = spark.createDataFrame(
        [
            (doc_id, *expected_values, "mine")
            for doc_id, _, _, *expected_values in cases
        ],
        "doc_id long, text string, n_lines long, n_removed long, line string",
    )
    assert_same_rows(cleaned.select(expected.columns), expected)


def test_threshold_is_exact_with_low_precision_sketches(spark):
    """Line k appears on k sites, and the sketch estimates can be off by several sites."""
    lines = F.transform(
        F.sequence(F.col("id") + 1, F.lit(400)),
        lambda n_sites: F.concat(F.lit("on "), n_sites),
    )
    docs = spark.range(400).select(
        F.col("id").alias("doc_id"),
        F.array_join(lines, "\n").alias("text"),
        F.col("id").alias("source"),
    )
    first_doc = (
        remove_boilerplate_lines(docs, min_sites=200, precision=7)
        .where("doc_id = 0")
        .first()
    )
    assert first_doc.text.split("\n") == [f"on {n_sites}" for n_sites in range(1, 200)]


def test_keep_first_preserves_lines_in_lowest_id_document(spark):
    docs = documents(
        spark, ["story\nmore", "story\nmore", "story\nown"], [7, 3, 9], ["a", "b", "c"]
    )
    cleaned = index_by_key(
        remove_boilerplate_lines(docs, min_sites=3, keep_first=True), "doc_id"
    )
    assert {doc_id: row["text"] for doc_id, row in cleaned.items()} == {
        3: "story\nmore",
        7: "more",
        9: "own",
    }
