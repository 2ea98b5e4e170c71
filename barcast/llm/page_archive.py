"""Write and index WARC archives of web pages, with payload deduplication."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.frames import store, uses
from barcast.llm.warc_source import read_warc, write_warc

_RECORD_ID_PREFIX = "<urn:page:"
_DIGEST_PREFIX = "sha256:"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    crawled_at: datetime | None = None,
) -> None:
    """Write one WARC record per (page_id, url, html) row to the directory ``path``.

    The payload is the UTF-8 encoded html, or empty if it is null. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the smallest id is written as a response and the rest as revisits that reference it.
    Smaller pages are always responses. Only digests are aggregated, so a payload can have any number of duplicates.

    Record ids are derived from ``page_id``, so duplicate rows produce identical records. A page with a null id is
    always a response, and one with a null url has no target URI. Other columns are ignored. ``crawled_at`` defaults
    to the current time.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page_payloads = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    page_payloads = page_payloads.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    digest_groups = page_payloads.where(
        F.length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    digest_groups = digest_groups.agg(F.min("page_id").alias("first_id"), uses())
    duplicate_digests = store(digest_groups.where("uses > 1"))

    is_revisit = F.col("page_id") > F.col("first_id")
    digest = F.lower(F.hex("digest"))
    records = duplicate_digests.attach_to(
        page_payloads, "digest", "left", spread_by=["page_id"]
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _format_record_id(
            F.coalesce(
                F.col("page_id").cast("string"), F.concat(F.lit("unknown-"), digest)
            )
        ).alias("record_id"),
        F.lit(
            f"{(crawled_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        F.make_valid_utf8("url").alias("target_uri"),
        F.concat(F.lit(_DIGEST_PREFIX), digest).alias("payload_digest"),
        F.when(is_revisit, _format_record_id(F.col("first_id"))).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.when(
            is_revisit, F.create_map(F.lit("WARC-Profile"), F.lit(_REVISIT_PROFILE))
        ).alias("headers"),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload"))
        .cast("binary")
        .alias("http_head"),
        F.when(is_revisit, None).otherwise(F.col("payload")).alias("payload"),
    )
    write_warc(records, path)


def index_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record that ``archive_pages`` wrote to ``path``.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the page id
    that a revisit references) and ``url``. Size and SHA-256 are recomputed from the stored payload. Revisits take
    both from the referenced response, or get nulls if it is missing from the archives.
    """
    is_response, is_revisit = (
        F.col("record_type") == record_type for record_type in ("response", "revisit")
    )
    common_columns = ("record_type", "record_id", "target_uri")
    responses = read_warc(spark, path, [*common_columns, "payload"]).where(is_response)
    size_and_digest = F.length("payload").cast("long").alias("payload_bytes"), F.sha2(
        "payload", 256
    ).alias("digest")
    responses = store(responses.select(*common_columns, *size_and_digest)).rows

    revisits = read_warc(
        spark, path, [*common_columns, "refers_to", "payload_digest"]
    ).where(is_revisit)
    revisits = store(
        revisits.withColumn("original", F.concat("refers_to", "payload_digest"))
    ).rows
    join_key = F.concat("record_id", F.lit(_DIGEST_PREFIX), "digest").alias("original")
    payload_metadata = responses.select(join_key, "payload_bytes", "digest").distinct()
    payload_lookup = store(
        payload_metadata.join(revisits.groupBy("original").agg(uses()), "original"),
        row_size=F.lit(5),
    )
    revisits = payload_lookup.attach_to(
        revisits, "original", "left", spread_by=["record_id"]
    )

    return responses.unionByName(revisits, allowMissingColumns=True).select(
        _parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        "record_type",
        _parse_page_id("refers_to").alias("refers_to"),
        F.col("target_uri").alias("url"),
    )


def _format_record_id(page_id: Column) -> Column:
    return F.concat(F.lit(_RECORD_ID_PREFIX), page_id, F.lit(">"))


def _parse_page_id(record_id_column: str) -> Column:
    return F.regexp_extract(
        record_id_column, f"^{_RECORD_ID_PREFIX}(-?[0-9]+)>$", 1
    ).try_cast("long")
