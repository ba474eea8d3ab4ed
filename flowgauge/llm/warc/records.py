"""Helpers for WARC records in a binary `record` column: header, blank line and content block."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
# Delimiter written after every record in a file.
TERMINATOR = "\r\n\r\n"

_BASE_32_DIGITS = (string.digits + string.ascii_uppercase)[:32]
_BASE_32_ALPHABET = string.ascii_uppercase + "234567"


def make_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Build a record from `fields` and `block`, adding `Content-Length` and omitting null fields.

    Line breaks in values are replaced with spaces to prevent header injection.
    """
    lines = [
        F.concat(
            F.lit(f"{name}: "),
            F.replace(
                F.replace(value, *_space_replacement("\r")), *_space_replacement("\n")
            ),
        )
        for name, value in {
            **fields,
            "Content-Length": F.length(block).cast("string"),
        }.items()
    ]
    header = F.concat_ws("\r\n", F.lit(VERSION), *lines, F.lit("\r\n"))
    return F.concat(header.cast("binary"), block)


def header_length(message: Column) -> Column:
    """Return a WARC or HTTP header's length including the blank line, or null if unterminated."""
    as_text = F.decode(message, "ISO-8859-1")
    end_offsets = (
        F.nullifzero(F.instr(as_text, delimiter)) + len(delimiter) - 1
        for delimiter in ("\n\r\n", "\n\n")
    )
    return F.least(*end_offsets)


def header_lines(message: Column, length: Column) -> Column:
    """Split a header of the given length into lines, unfolding continuation lines."""
    header = F.make_valid_utf8(F.substring(message, 1, length).cast("string"))
    return F.split(F.regexp_replace(header, r"\r?\n[ \t]+", " "), r"\r?\n")


def header_fields(lines: Column) -> Column:
    """Parse the `name, value` pairs after a header's first line, keeping order and duplicates."""

    def parse_field(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return F.struct(
            F.substring_index(line, ":", 1).alias("name"), value.alias("value")
        )

    return F.transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        parse_field,
    )


def field(fields: Column, name: str) -> Column:
    """Return the first value of the field `name` (case-insensitive), or null if it is missing."""
    return F.get(
        F.filter(fields, lambda pair: F.lower(pair["name"]) == name.lower()), 0
    )["value"]


def digest(content: Column) -> Column:
    """Compute the SHA-1 digest in WARC format: `sha1:` followed by 32 Base32 characters."""

    def to_base32(hex_digest: Column) -> Column:
        chunks = (F.substring(hex_digest, start, 10) for start in range(1, 40, 10))
        digits = F.concat(*(F.lpad(F.conv(chunk, 16, 32), 8, "0") for chunk in chunks))
        return F.concat(
            F.lit("sha1:"), F.translate(digits, _BASE_32_DIGITS, _BASE_32_ALPHABET)
        )

    # Bind the hash to a lambda variable so it is computed once instead of four times.
    return F.transform(F.array(F.sha1(content)), to_base32)[0]


def record_id(name: Column) -> Column:
    """Build a record ID from a name-based UUID, so that reruns produce identical records."""
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(F.sha1(name), uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def write_archives(records: DataFrame, path: str, *, compression: str = "gzip") -> None:
    """Write one WARC file per partition to a new directory; each file is compressed as a whole."""
    lines = records.where(F.col("record").isNotNull()).select(
        F.col("record").cast("string")
    )
    lines.write.mode("errorifexists").text(
        path, compression=compression, lineSep=TERMINATOR
    )


def _space_replacement(character: str) -> tuple[Column, Column]:
    return F.lit(character), F.lit(" ")
