"""PII detection: regular expressions for structured identifiers and a trained span tagger for everything else."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.batches import to_valid_utf8, iter_text_slices
from barcast.llm.span_tagger import Span, SpanTagger, fit_span_tagger
from barcast.llm.words import WordSplitter

# Groups of cue words that signal PII or appear in addresses. For other words, the tagger only sees the word shape.
CUE_GROUPS = (
    "mr mrs ms miss dr prof herr frau monsieur madame señor señora",
    "name signed regards",
    "street road avenue lane boulevard drive",
    "phone tel mobile fax call",
    "ssn passport",
    "card account iban",
    "token key secret password",
)

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = [part.lstrip("0") or "0" for part in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


# Maps each PII kind to its regex and validator. If a match fails at the start of a character run, it also fails at
# every later position in that run, so (*SKIP) jumps past it to keep the search linear.
PII_PATTERNS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]++"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}


def fit_pii_tagger(
    labelled: DataFrame, max_examples: int = 5_000, cues: Sequence[str] = CUE_GROUPS
) -> SpanTagger:
    """Train the tagger on short labelled texts, with columns ``text`` and ``spans`` of (kind, start, end).

    Offsets are in code points. At most ``max_examples`` distinct rows are sampled by hash and collected to the
    driver. Null texts are treated as empty. Null span lists, spans with null fields and out-of-bounds spans are
    ignored. If there are no valid spans, the tagger detects nothing.
    """
    examples = labelled.select(to_valid_utf8("text").alias("text"), "spans").distinct()
    rows = (
        examples.orderBy(F.xxhash64("text", "spans"))
        .limit(max_examples)
        .toArrow()
        .to_pylist()
    )

    def get_valid_spans(row: dict) -> list[Span]:
        spans = (
            Span(span["kind"], span["start"], span["end"])
            for span in row["spans"] or []
            if span
        )
        return [
            span
            for span in spans
            if None not in span and 0 <= span.start < span.end <= len(row["text"])
        ]

    return fit_span_tagger(
        [row["text"] for row in rows], [get_valid_spans(row) for row in rows], cues
    )


def find_pii(
    docs: DataFrame,
    tagger: SpanTagger,
    text_column: str = "text",
    spans_column: str = "spans",
) -> DataFrame:
    """Add or replace ``spans_column`` with the PII spans detected in the full text of each document.

    Spans are (kind, start, end) in code points, sorted by start and then by ``PII_PATTERNS`` order. Each pattern
    contributes its leftmost non-overlapping matches, excluding those that fail validation. Tagger spans are added
    only if they overlap no pattern match. Null and empty texts have no spans. All rows, including duplicates, and
    all other columns are preserved. No shuffle is required.
    """

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = WordSplitter()
        for texts in iter_text_slices(batches):
            tagger_spans = [[] for _ in range(len(texts))]
            for text_index, span in tagger.spans(splitter(texts)):
                tagger_spans[text_index].append(span)
            candidate_texts = pc.if_else(
                pc.match_substring_regex(texts, "[0-9@]"), texts, ""
            ).to_pylist()
            merged_spans = [
                _merge_spans(find_pattern_spans(text), spans)
                for text, spans in zip(candidate_texts, tagger_spans)
            ]
            yield pa.array(merged_spans, pa.list_(_SPAN_TYPE))

    return docs.withColumn(spans_column, detect_spans(to_valid_utf8(text_column)))


def find_pattern_spans(text: str) -> list[Span]:
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def _merge_spans(pattern_spans: list[Span], tagger_spans: list[Span]) -> list[Span]:
    starts = [span.start for span in pattern_spans]
    max_ends = [0, *accumulate((span.end for span in pattern_spans), max)]
    non_overlapping = [
        span
        for span in tagger_spans
        if max_ends[bisect_left(starts, span.end)] <= span.start
    ]
    return sorted(pattern_spans + non_overlapping, key=lambda span: span.start)
