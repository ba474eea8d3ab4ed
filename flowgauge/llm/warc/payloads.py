"""Extract the text, title and links from an HTTP body."""

import codecs
import html
import re
import zlib

# A body that decompresses to more than this is reported as a problem instead of parsed.
MOST_INFLATED_BYTES = 2**27

_HTML_TYPES = "text/html", "application/xhtml+xml"
# Elements that start a new line of text, and the URL attribute of each linking element.
_BLOCKS = frozenset(
    """address article aside blockquote br dd details div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul
    """.split()
)
_LINKING = {
    "a": "href",
    "area": "href",
    "base": "href",
    "link": "href",
} | dict.fromkeys(
    ("audio", "frame", "iframe", "img", "script", "source", "video"), "src"
)
_ATTRIBUTES = r"""(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
# Unclosed markup matches to the end of the input, which keeps the scan linear on any input.
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
      | <(script|style|template|title)(?=[\s/>])({_ATTRIBUTES})>?(.*?)(?:</\1\s*>|\Z)
      | <(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | <[!?/][^>]*+>?
      | ([^<]++|<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE | re.ASCII)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,8})[ \t]*(?:;[^\n]*)?\r?\n")
_BEYOND_UNICODE = re.compile(r"&#\d{100,};?")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


def parse_payload(body: bytes, content_type: str, encodings: str) -> dict:
    """Return `text` (plus `title`, `language`, `metas` and `links` for HTML), or a `problem`.

    `encodings` lists the content and transfer encodings in the order in which they were applied.
    A body without a content type is treated as HTML.
    """
    media_type = content_type.partition(";")[0].strip().lower() or _HTML_TYPES[0]
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return {"problem": "not text"}
    try:
        for encoding in reversed(re.findall(r"[\w-]+", encodings.lower())):
            body = _decode_http_encoding(encoding, body)
    except (ValueError, zlib.error) as error:
        return {"problem": str(error)}
    source = _decode_text(body, content_type)
    return _parse_html(source) if media_type in _HTML_TYPES else {"text": source}


def _decode_http_encoding(encoding: str, body: bytes) -> bytes:
    if encoding == "identity":
        return body
    if encoding == "chunked":
        chunks, offset = [], 0
        while (size_match := _CHUNK_SIZE.match(body, offset)) and (
            size := int(size_match[1], 16)
        ):
            offset = size_match.end() + size
            chunks.append(body[size_match.end() : offset])
        # Some crawlers store the dechunked body but keep the original header.
        return b"".join(chunks) if chunks or size_match else body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown encoding {encoding}")
    has_header = body[:1] in (b"\x1f", b"\x78")
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS | 32 if has_header else -zlib.MAX_WBITS
    )
    decompressed = decompressor.decompress(body, MOST_INFLATED_BYTES)
    if decompressor.unconsumed_tail:
        raise ValueError("too large when inflated")
    return decompressed


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode using the charset from the byte order mark, the header or the page, in that order."""
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    for charset in bom_charsets + _CHARSET.findall(
        f"{content_type} {body[:1024].decode('latin-1')}"
    ):
        try:
            return body.decode(charset, "replace").encode(errors="replace").decode()
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")


def _parse_html(source: str) -> dict:
    page, lines = {"metas": [], "links": []}, [[]]
    tokens = _MARKUP.findall(_BEYOND_UNICODE.sub("�", source))
    for hidden_tag, hidden_attributes, hidden_content, tag, attributes, text in tokens:
        if text:
            lines[-1].append(html.unescape(text))
            continue
        name = (tag or hidden_tag).lower()
        if name.removeprefix("/") in _BLOCKS:
            lines.append([])
        elif name in _LINKING:
            if url := _parse_attributes(attributes or hidden_attributes).get(
                _LINKING[name]
            ):
                page["links"].append({"element": name, "url": url})
        elif name == "meta":
            values = _parse_attributes(attributes)
            if (
                key := values.get("name")
                or values.get("property")
                or values.get("http-equiv")
            ):
                page["metas"].append({"name": key, "content": values.get("content")})
        elif name == "title":
            page.setdefault("title", " ".join(html.unescape(hidden_content).split()))
        elif name == "html":
            page.setdefault("language", _parse_attributes(attributes).get("lang"))
    normalized_lines = (" ".join("".join(line).split()) for line in lines if line)
    return page | {"text": "\n".join(filter(None, normalized_lines))}


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(source))
    return {name.lower(): html.unescape("".join(value)) for name, *value in matches}
