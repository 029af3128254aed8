"""Records derived from WARC responses: linked metadata and plain-text conversions.

Every response gives a `metadata` record with its HTTP headers and source digests, and a `conversion`
record with the page's text if it is text or HTML. Text is taken from the decoded payload, digests from the
stored bytes. Both name the response in `WARC-Refers-To`. Record
ids follow from the response's id, so deriving the same response again gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DERIVED = (
    "record_id string, type string, refers_to string, target_uri string, date string, content_type string, "
    "block_digest string, content_length long, block string"
)
HIDDEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)")
BREAKS = re.compile(
    r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|"
    r"header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
)
TAGS = re.compile(r"<[/!?a-zA-Z][^>]*>")
ENDLESS_NUMBER = re.compile(r"&#[0-9]{4000,};?")  # no character, and too long for Python to read
CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
UNREAD = ("br", "zstd", "compress", "x-compress")  # codings that Python's own library cannot undo
CONTROL = re.compile(rb"[\x00-\x08\x0e-\x1a\x1c-\x1f]")  # in compressed data, but not in text stored decoded


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def html_text(page: str) -> str:
    """The text a reader sees: no scripts, styles, comments or tags, one line per block, entities decoded.

    Tags end at the last `>` of the page. What follows is text, however many tags it seems to open, so it
    is not searched for their ends.
    """
    tagged, end, rest = HIDDEN.sub("", page).replace("\n", " ").rpartition(">")
    shown = TAGS.sub("", BREAKS.sub("\n", tagged + end)) + rest
    lines = (" ".join(line.split()) for line in html.unescape(ENDLESS_NUMBER.sub("\ufffd", shown)).split("\n"))
    return "\n".join(line for line in lines if line)


def split_response(block: bytes) -> tuple[dict[str, str], str, bytes]:
    """HTTP headers by lower-case name, the header lines as sent, and the payload.

    A block that does not start with a status line is all payload.
    """
    head, blank, payload = block.partition(b"\r\n\r\n")
    if not block.startswith(b"HTTP/"):
        return {}, "", block
    lines = head.decode("latin-1").split("\r\n")[1:]
    named = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in named}, "\r\n".join(lines), payload


def unchunked(payload: bytes) -> bytes:
    """The data of a chunked payload, as far as it came; one stored without chunk sizes stays."""
    parts, at = [], 0
    while size := CHUNK.match(payload, at):
        at = size.end() + int(size[1], 16)
        parts.append(payload[size.end() : at])
        if not parts[-1]:
            break
        at += 2  # the line end after the data
    return b"".join(parts) if parts else payload


def inflated(payload: bytes, coding: str) -> bytes:
    """The data of a gzip or deflate payload, as far as it came; one stored decoded stays."""
    if coding == "deflate":
        for form in (zlib.MAX_WBITS, -zlib.MAX_WBITS):  # some servers leave out the zlib header
            member = zlib.decompressobj(form)
            try:
                data = member.decompress(payload)
            except zlib.error:
                continue
            if data or member.eof:
                return data
        return payload
    parts, rest = [], payload
    while rest.startswith(b"\x1f\x8b"):
        member = zlib.decompressobj(16 + zlib.MAX_WBITS)
        parts.append(member.decompress(rest))
        rest = member.unused_data
    return b"".join(parts) if parts else payload


def decoded(headers: dict[str, str], payload: bytes) -> bytes | None:
    """The payload without its transfer and content codings; None if it is damaged or in one of UNREAD."""
    named = f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}".lower().split(",")
    for coding in reversed([name.strip() for name in named]):
        if coding == "chunked":
            payload = unchunked(payload)
        elif coding in ("gzip", "x-gzip", "deflate"):
            try:
                payload = inflated(payload, coding)
            except zlib.error:
                return None
        elif coding in UNREAD and CONTROL.search(payload):
            return None
    return payload


def payload_text(headers: dict[str, str], payload: bytes) -> str | None:
    """The payload as plain text; None if it is neither HTML nor text, or cannot be decoded."""
    if (payload := decoded(headers, payload)) is None:
        return None
    kind = headers.get("content-type", "text/html").lower()
    charset = re.search(r"charset\s*=\s*[\"']?([\w.:-]+)", kind)
    try:
        text = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # a charset that Python does not know
        text = payload.decode("utf-8", "replace")
    if "html" in kind:
        return html_text(text)
    return text if kind.startswith("text/") else None


def _derived(kind: str, content_type: str, text: str, record_id, target_uri, date) -> tuple:
    block = text.encode("utf-8", "replace")
    own_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {record_id} {target_uri}')}>"
    return own_id, kind, record_id, target_uri, date, content_type, digest(block), len(block), block.decode()


def _derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in DERIVED.split(", ")]
    for batch in batches:
        made = []
        for record_id, uri, date, stated, block in batch.itertuples(index=False):
            headers, lines, payload = split_response(block or b"")
            fields = [f"source-payload-digest: {stated or digest(payload)}", f"source-block-digest: {digest(block or b'')}"]
            notes = "\r\n".join([*fields, *(f"http-header: {line}" for line in lines.split("\r\n") if line)]) + "\r\n"
            made.append(_derived("metadata", "application/warc-fields", notes, record_id, uri, date))
            if (text := payload_text(headers, payload)) is not None:
                made.append(_derived("conversion", "text/plain; charset=utf-8", text, record_id, uri, date))
        yield pd.DataFrame(made, columns=columns)


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of WARC responses.

    Takes record_id, target_uri, date (ISO text), payload_digest (NULL: computed) and block, the HTTP
    message as bytes; other columns are ignored. A NULL block counts as empty, and a NULL id, address
    or date stays NULL. Repeated responses give repeated records.
    """
    wanted = responses.select("record_id", "target_uri", "date", "payload_digest", "block")
    return wanted.mapInPandas(_derive, DERIVED)


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC 1.1 files, one per partition."""
    header = lambda name, column: F.coalesce(F.concat(F.lit(f"{name}: "), F.col(column).cast("string"), F.lit("\r\n")), F.lit(""))
    named = {
        "WARC-Type": "type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
        "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Block-Digest": "block_digest",
        "Content-Type": "content_type", "Content-Length": "content_length",
    }
    record = F.concat(F.lit("WARC/1.1\r\n"), *(header(*n) for n in named.items()), F.lit("\r\n"), F.col("block"))
    # A WARC record ends with two line ends, which is what the text writer puts after each row.
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
