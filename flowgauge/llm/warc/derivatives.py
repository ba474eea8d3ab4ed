"""Convert crawled responses into linked metadata and plain-text conversion records."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.llm.warc import records as warc
from flowgauge.llm.warc.payloads import parse_payload

_PAGE_SCHEMA = (
    "text string, problem string, title string, language string,"
    " metas array<struct<name: string, content: string>>,"
    " links array<struct<element: string, url: string>>"
)
_PAGE_ARROW_TYPE = pa.struct(
    dict.fromkeys(("text", "problem", "title", "language"), pa.string())
    | {"metas": pa.list_(pa.struct(dict.fromkeys(("name", "content"), pa.string())))}
    | {"links": pa.list_(pa.struct(dict.fromkeys(("element", "url"), pa.string())))}
)


def derive_records(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Derive a `metadata` record from every response, and a `conversion` record if it has text.

    Both reference their response in `WARC-Refers-To` and copy its target URI and date. The metadata
    block is JSON with the source's original WARC and HTTP headers (including declared digests),
    the digests computed from its bytes, and the page's title, meta tags and links. The metadata
    record also references the conversion record in `WARC-Concurrent-To`. No shuffle is required.

    Returns the passthrough columns in `carry`, then `record_type, record_id, refers_to, target_uri,
    block_digest, source_payload_digest, source_intact, problem, record`, which replace passthrough
    columns of the same name. `source_intact` is false if the source's length or a declared SHA-1
    does not match, and `problem` explains why a response has no text. Other record types, nulls and
    non-WARC bytes are dropped. An empty page yields empty text, missing fields stay missing, and
    duplicate records yield duplicate rows with the same IDs.
    """
    responses = _parse_responses(
        records.select(F.struct(*carry).alias("carried"), "record")
    )
    derived = _with_parsed_pages(responses).select(
        "carried",
        "refers_to",
        "target_uri",
        "date",
        "source_payload_digest",
        "source_intact",
        "page.problem",
        F.inline(_build_derived_records()),
    )
    fields = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("target_uri"),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Concurrent-To": F.col("sibling_id"),
        "WARC-Block-Digest": F.col("block_digest"),
        "Content-Type": F.col("content_type"),
    }
    output_columns = (
        *("record_type", "record_id", "refers_to", "target_uri", "block_digest"),
        *("source_payload_digest", "source_intact", "problem", "record"),
    )
    return (
        derived.where(F.col("block").isNotNull())
        .withColumn("block_digest", warc.digest(F.col("block")))
        .withColumn("record", warc.make_record(fields, F.col("block")))
        .select(
            *(
                F.col("carried")[name].alias(name)
                for name in carry
                if name not in output_columns
            ),
            *output_columns,
        )
    )


def _split_message(
    df: DataFrame, message_col: str, prefix: str, header_length: Column
) -> DataFrame:
    """Split a message at `header_length` and add its start line, header fields and body."""
    return (
        df.withColumn("length", header_length)
        .withColumn("lines", warc.header_lines(F.col(message_col), F.col("length")))
        .select(
            "*",
            F.get("lines", 0).alias(f"{prefix}_line"),
            warc.header_fields(F.col("lines")).alias(f"{prefix}_fields"),
            F.substr(message_col, F.col("length") + 1).alias(f"{prefix}_body"),
        )
    )


def _parse_responses(records: DataFrame) -> DataFrame:
    """Parse the response records. A non-HTTP block is treated entirely as payload."""
    record = F.col("record")
    block = F.col("warc_body")
    header = F.substring(record, 1, warc.header_length(record)).cast("string")
    responses = records.where(header.rlike(r"(?is)\AWARC/.*?\nWARC-Type:\s*response\s"))
    is_http = F.startswith(block, F.lit(b"HTTP/"))
    http_length = F.when(
        is_http, F.nvl(warc.header_length(block), F.length(block))
    ).otherwise(0)
    parsed = _split_message(responses, "record", "warc", warc.header_length(record))
    return _split_message(parsed, "warc_body", "http", http_length).withColumn(
        "is_http", is_http
    )


def _with_parsed_pages(responses: DataFrame) -> DataFrame:
    @F.arrow_udf(_PAGE_SCHEMA)
    def parse_pages(
        bodies: pa.Array, content_types: pa.Array, encodings: pa.Array
    ) -> pa.Array:
        rows = zip(
            bodies, content_types.fill_null("").to_pylist(), encodings.to_pylist()
        )
        return pa.array(
            (parse_payload(body.as_py(), *headers) for body, *headers in rows),
            _PAGE_ARROW_TYPE,
        )

    def get_warc_header(name: str) -> Column:
        return warc.field(F.col("warc_fields"), name)

    def get_http_header(name: str) -> Column:
        return warc.field(F.col("http_fields"), name)

    def digest_matches(header_name: str, digest_col: str) -> Column:
        declared_digest = F.regexp_extract(
            F.upper(get_warc_header(header_name)), "^SHA1:([A-Z2-7]{32})$", 1
        )
        return F.col(digest_col).endswith(F.coalesce(declared_digest, F.lit("")))

    content_type = F.when(F.col("is_http"), get_http_header("Content-Type")).otherwise(
        get_warc_header("Content-Type")
    )
    encodings = F.concat_ws(
        ",", get_http_header("Content-Encoding"), get_http_header("Transfer-Encoding")
    )
    enriched = responses.withColumns(
        {
            "page": parse_pages("http_body", content_type, encodings),
            "refers_to": get_warc_header("WARC-Record-ID"),
            "target_uri": get_warc_header("WARC-Target-URI"),
            "date": get_warc_header("WARC-Date"),
            "source_block_digest": warc.digest(F.col("warc_body")),
            "source_payload_digest": warc.digest(F.col("http_body")),
        }
    )
    declared_length = get_warc_header("Content-Length").try_cast("int")
    source_key = F.concat_ws(
        " ", "refers_to", "target_uri", "date", "source_block_digest"
    )
    return enriched.withColumns(
        {
            "metadata_id": warc.record_id(F.concat(F.lit("metadata "), source_key)),
            "conversion_id": warc.record_id(F.concat(F.lit("conversion "), source_key)),
            "source_intact": F.length("warc_body").eqNullSafe(declared_length)
            & digest_matches("WARC-Block-Digest", "source_block_digest")
            & digest_matches("WARC-Payload-Digest", "source_payload_digest"),
        }
    )


def _build_derived_records() -> Column:
    has_text = F.col("page.text").isNotNull()
    metadata = F.struct(
        F.col("warc_line").alias("version"),
        "warc_fields",
        F.when(F.col("is_http"), F.col("http_line")).alias("status_line"),
        "http_fields",
        F.col("source_block_digest").alias("block_digest"),
        F.col("source_payload_digest").alias("payload_digest"),
        F.length("http_body").alias("payload_bytes"),
        F.col("source_intact").alias("intact"),
        F.col("page").dropFields("text").alias("page"),
    )

    def build_record_struct(
        record_type: str, content_type: str, content: Column, sibling_id: Column
    ) -> Column:
        return F.struct(
            F.lit(record_type).alias("record_type"),
            F.col(f"{record_type}_id").alias("record_id"),
            sibling_id.alias("sibling_id"),
            F.lit(content_type).alias("content_type"),
            content.cast("binary").alias("block"),
        )

    conversion_id = F.when(has_text, F.col("conversion_id"))
    return F.array(
        build_record_struct(
            "metadata", "application/json", F.to_json(metadata), conversion_id
        ),
        build_record_struct(
            "conversion", "text/plain; charset=utf-8", F.col("page.text"), F.lit(None)
        ),
    )
