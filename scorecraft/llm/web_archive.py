"""Metadata and plain-text records derived from web-archive responses."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
_TAG = re.compile(r"""<(/?[a-zA-Z][a-zA-Z0-9]*|[!?])(?:[^<>"']|"[^"<]*"|'[^'<]*')*+>|<[/!?a-zA-Z][^<>]*(?:>|\Z)""")
_BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 head header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_RESULT = pa.struct([
    ("status", pa.int32()), ("headers", pa.string()), ("content_type", pa.string()), ("payload_digest", pa.string()),
    ("title", pa.string()), ("text", pa.string()),
])


def page_text(page: str) -> str:
    """The visible text of an HTML page: one line for each block, entities resolved, spaces collapsed."""
    shown = _TAG.sub(lambda tag: "\n" if (tag[1] or "").lstrip("/").lower() in _BLOCKS else "", _HIDDEN.sub(" ", page))
    lines = (" ".join(line.split()) for line in html.unescape(shown).split("\n"))
    return "\n".join(line for line in lines if line)


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(parts)


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_response(block: bytes | None) -> dict | None:
    """Status, header lines, payload digest, title and text of one HTTP response.

    The digest is that of the payload as it was sent.  ``text`` is null when the
    content is no text or can't be unpacked; null for a null block.
    """
    if block is None:
        return None
    head, _, payload = bytes(block).partition(b"\r\n\r\n")
    first, *lines = head.decode("latin-1").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    status = re.match(r"HTTP/\S+\s+(\d{3})", first)
    kind = fields.get("content-type", "")
    out = {"status": int(status[1]) if status else None, "headers": "\r\n".join(lines), "content_type": kind or None,
           "payload_digest": _digest(payload), "title": None, "text": None}
    media = kind.partition(";")[0].strip().lower()
    if media and not media.startswith("text/") and "xhtml" not in media:
        return out
    try:
        body = _unchunked(payload) if fields.get("transfer-encoding", "").lower() == "chunked" else payload
        if fields.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
            body = zlib.decompress(body, 47)
    except (ValueError, zlib.error):
        return out
    named = _CHARSET.search(kind) or _CHARSET.search(body[:2048].decode("latin-1"))
    try:
        text = body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    if media in ("", "text/html") or "xhtml" in media:
        title = _TITLE.search(text)
        return out | {"title": " ".join(html.unescape(title[1]).split()) if title else None, "text": page_text(text)}
    return out | {"text": text}


@F.arrow_udf(from_arrow_type(_RESULT))
def _responses(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in blocks:
        yield pa.array([read_response(block.as_py()) for block in batch], _RESULT)


def _record_id(kind: str, source: Column) -> Column:
    """The same identifier whenever the record is derived again."""
    return F.regexp_replace(
        F.md5(F.concat_ws(" ", F.lit(kind), source).cast("binary")), r"^(.{8})(.{4})(.{4})(.{4})(.{12})$",
        "<urn:uuid:$1-$2-$3-$4-$5>",
    )


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata record for each response, and a conversion record for each that holds text.

    ``responses`` has record_id, target_uri, warc_date and block (the HTTP response
    as bytes).  Derived records name their source in ``refers_to`` and each other
    in ``related_to``.  The metadata block lists the source's status, title,
    payload digest and header lines; the conversion block is the page's visible
    text.  A null block gives a metadata record that says so by its lack of
    fields.  Repeated responses give repeated records; other columns are ignored.
    """
    source = responses.select("record_id", "target_uri", "warc_date", _responses("block").alias("r"))
    metadata_id = _record_id("metadata", F.col("record_id"))
    conversion_id = F.when(F.col("r.text").isNotNull(), _record_id("conversion", F.col("record_id")))
    status, title = F.col("r.status").cast("string"), F.col("r.title")
    fields = F.concat_ws(
        "\r\n",
        F.concat(F.lit("http-status: "), status),
        F.concat(F.lit("title: "), title),
        F.concat(F.lit("source-payload-digest: "), F.col("r.payload_digest")),
        F.transform(
            F.filter(F.split("r.headers", "\r\n"), lambda line: line != ""),
            lambda line: F.concat(F.lit("source-header: "), line),
        ),
    )
    metadata = F.struct(
        F.lit("metadata").alias("warc_type"), metadata_id.alias("record_id"), conversion_id.alias("related_to"),
        F.lit("application/warc-fields").alias("content_type"), fields.alias("block"),
    )
    conversion = F.struct(
        F.lit("conversion").alias("warc_type"), conversion_id.alias("record_id"), metadata_id.alias("related_to"),
        F.lit("text/plain; charset=utf-8").alias("content_type"), F.col("r.text").alias("block"),
    )
    records = F.filter(F.array(metadata, conversion), lambda record: record["record_id"].isNotNull())
    return (
        source.select(F.col("record_id").alias("refers_to"), "target_uri", "warc_date",
                      F.col("r.payload_digest").alias("source_digest"), F.explode(records).alias("d"))
        .select("d.warc_type", "d.record_id", "refers_to", "d.related_to", "target_uri", "warc_date", "d.content_type",
                "source_digest", F.octet_length("d.block").alias("content_length"),
                F.concat(F.lit("sha256:"), F.sha2(F.col("d.block").cast("binary"), 256)).alias("block_digest"), "d.block")
    )


def write_archive(records: DataFrame, path: str) -> None:
    """Write derived records as archive files (WARC 1.1) under ``path``, a new folder, one file for each partition."""
    names = {"WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
             "WARC-Related-To": "related_to", "WARC-Target-URI": "target_uri", "WARC-Date": "warc_date",
             "WARC-Source-Payload-Digest": "source_digest", "WARC-Block-Digest": "block_digest",
             "Content-Type": "content_type", "Content-Length": "content_length"}
    head = [F.concat(F.lit(f"{name}: "), F.col(column).cast("string")) for name, column in names.items()]
    record = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *head), F.lit("\r\n\r\n"), "block")
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)  # two line ends close a record
