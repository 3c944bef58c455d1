"""Finding secrets in texts, with structural confirmation of encoded keys.

Assigned passwords and tokens, cloud access ids and long hexadecimal strings
are found by pattern.  Encoded material is decoded first and reported only if
it parses: a signed token needs a JSON header that names its algorithm, a
private key needs nested lengths that fit exactly.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ridelake.llm.tables import read_documents

#: Pattern kinds first, then the kinds that are confirmed by decoding; ties in position keep this order.
KINDS = ("assign", "access", "hex", "signed_token", "key_block", "encoded_key")
PATTERN_KINDS = 3

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(ey[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----([^-]*)-----END [A-Z ]*PRIVATE KEY-----")
_ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
_OPENSSH = b"openssh-key-v1\0"
_INTEGER, _OCTETS, _OBJECT_ID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of consecutive DER elements, or None unless they fill ``data`` exactly."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def is_private_key(data: bytes) -> bool:
    """True for a DER private key (RSA, EC or wrapped with its algorithm) or an OpenSSH key."""
    if data.startswith(_OPENSSH):
        at, fields = len(_OPENSSH), 0
        while at + 4 <= len(data) and fields < 3:  # cipher, key derivation and its options
            at, fields = at + 4 + int.from_bytes(data[at : at + 4], "big"), fields + 1
        return fields == 3 and at + 4 <= len(data)
    outer = _elements(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = _elements(outer[0][1]) or []
    tags = [tag for tag, _ in inner]
    if tags[:1] != [_INTEGER]:
        return False
    if tags[1:3] == [_SEQUENCE, _OCTETS]:
        algorithm = _elements(inner[1][1]) or []
        return bool(algorithm) and algorithm[0][0] == _OBJECT_ID
    return tags[1:2] == [_OCTETS] or (len(tags) >= 9 and set(tags[:9]) == {_INTEGER})


def _decoded(text: str) -> Iterator[bytes]:
    """The bytes that ``text`` may stand for, as hexadecimal digits and as base64 in either alphabet."""
    if len(text) % 2 == 0:
        try:
            yield bytes.fromhex(text)
        except ValueError:
            pass
    plain = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        yield base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        pass


def _is_token_header(text: str) -> bool:
    for data in _decoded(text):
        try:
            header = json.loads(data)
        except (ValueError, RecursionError):
            continue
        if isinstance(header, dict) and isinstance(header.get("alg"), str):
            return True
    return False


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind index, end) of every secret in code points, in order of start and kind.

    Matches of one kind never overlap; matches of different kinds may.
    """
    found: list[tuple[int, int, int]] = []
    lowered = text.lower()
    if any(hint in lowered for hint in _ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "ey" in text and "." in text:
        found += [(m.start(), 3, m.end()) for m in _SIGNED.finditer(text) if _is_token_header(m[1])]
    blocks = []
    if "PRIVATE KEY-----" in text:
        for m in _BLOCK.finditer(text):
            body = "".join(line for line in m[1].split("\n") if ":" not in line)
            if any(map(is_private_key, _decoded("".join(body.split())))):
                blocks.append((m.start(), 4, m.end()))
    found += blocks
    if max(map(len, text.split()), default=0) >= 40:
        for m in _ENCODED.finditer(text):
            if any(a <= m.start() < b for a, _, b in blocks):
                continue
            if any(map(is_private_key, _decoded(m[0]))):
                found.append((m.start(), 5, m.end()))
    return sorted(found)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: list[list[int]] = [[] for _ in KINDS]
        hashes, joined = [], []
        for value in batch.column(1):
            spans = find_secrets(value.as_py() or "")
            for k, column in enumerate(counts):
                column.append(sum(s[1] == k for s in spans))
            base = _joined([s for s in spans if s[1] < PATTERN_KINDS])
            hashes.append(hashlib.sha256(base.encode()).hexdigest())
            joined.append(_joined(spans))
        columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in counts[:PATTERN_KINDS]), pa.array(hashes, pa.string()),
                   pa.array(joined, pa.string()), *(pa.array(c, pa.int64()) for c in counts[PATTERN_KINDS:])]
        yield pa.RecordBatch.from_arrays(columns, _COLUMNS)


_COLUMNS = ["doc_id", *(f"n_{k}" for k in KINDS[:PATTERN_KINDS]), "base_sha256", "spans", *(f"n_{k}" for k in KINDS[PATTERN_KINDS:])]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: secrets per kind, all spans, and a hash of the pattern kinds' spans.

    ``spans`` lists kind:start:end, comma-joined.  A missing or empty text has
    no spans.  Repeated rows are scanned one by one; other columns of ``docs``
    are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    types = {"doc_id": kind, "base_sha256": "string", "spans": "string"}
    schema = ", ".join(f"{c} {types.get(c, 'long')}" for c in _COLUMNS)
    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(_scan_batches, schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of all documents."""
    return scan_secrets(read_documents(spark, folder))
