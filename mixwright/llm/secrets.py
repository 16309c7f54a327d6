"""Secrets in texts: patterns, and encoded keys confirmed by their structure.

Assignments, access keys and long hex strings are found by pattern. Longer base64 and hex
strings are decoded and reported as keys only if the bytes parse: nested lengths of an
ASN.1 structure, length-prefixed fields of an SSH key, or the JSON header of a signed token.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwright.llm.tables import read

#: In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "key", "signed_token")

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Matches start only where a run of letters starts and never give letters back, so long texts take linear time.
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}+={0,2}+(?![A-Za-z0-9+/_=-])")
ARMOURED = re.compile(r"-----BEGIN ([A-Z0-9 ]+)-----([A-Za-z0-9+/=\s]+)-----END \1-----")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{10,}+)\.[A-Za-z0-9_-]{2,}+\.[A-Za-z0-9_-]*")
#: First bytes of the fields that key encodings start with.
ASN1_SEQUENCE, ASN1_INTEGER, ASN1_OCTETS = 0x30, 0x02, 0x04
SSH_MAGIC = b"openssh-key-v1\0"


def _asn1_item(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the item at ``at``, if its length is possible."""
    if at + 2 > len(data):
        return None
    size, start = data[at + 1], at + 2
    if size & 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or start + n > len(data):
            return None
        size, start = int.from_bytes(data[start:start + n], "big"), start + n
    return (data[at], start, start + size) if start + size <= len(data) else None


def _asn1_key(data: bytes) -> bool:
    """A sequence that spans all bytes, whose items fit exactly and are those of a private key.

    Private keys hold their secret as octets, or as one of six numbers or more; public keys and certificates don't.
    """
    outer = _asn1_item(data, 0)
    if not outer or outer[0] != ASN1_SEQUENCE or outer[2] != len(data):
        return False
    tags, at = [], outer[1]
    while at < len(data):
        item = _asn1_item(data, at)
        if not item:
            return False
        if item[0] == ASN1_SEQUENCE:
            inner = _asn1_item(data, item[1])
            if not inner or inner[2] > item[2]:
                return False
        tags.append(item[0])
        at = item[2]
    numbers = len(tags) >= 6 and set(tags) == {ASN1_INTEGER}
    plain = tags[:1] == [ASN1_INTEGER] and ASN1_OCTETS in tags[1:3]
    return numbers or plain or tags == [ASN1_SEQUENCE, ASN1_OCTETS]


def _ssh_key(data: bytes) -> bool:
    """The stored form of a private key: length-prefixed fields that use all bytes.

    They are the cipher and two fields on how its password is used, then after the number of keys each public
    half, and last the private ones.
    """
    at, fields, wanted = len(SSH_MAGIC), 0, 3
    if not data.startswith(SSH_MAGIC):
        return False
    while at + 4 <= len(data):
        size, at = int.from_bytes(data[at:at + 4], "big"), at + 4
        if fields == 3 and wanted == 3:
            wanted += size + 1
            continue
        at, fields = at + size, fields + 1
    return at == len(data) and fields == wanted > 4


def _decoded(text: str) -> Iterator[bytes]:
    text = "".join(text.split())
    if len(text) % 2 == 0 and re.fullmatch(r"[0-9A-Fa-f]+", text):
        yield bytes.fromhex(text)
    plain = text.rstrip("=").replace("-", "+").replace("_", "/")
    if len(plain) % 4 != 1:
        try:
            yield base64.b64decode(plain + "=" * (-len(plain) % 4))
        except binascii.Error:
            pass


def is_key(text: str) -> bool:
    """Whether a base64 or hex string holds a structure that private keys are stored in."""
    return any(_asn1_key(data) or _ssh_key(data) for data in _decoded(text))


def is_signed_header(text: str) -> bool:
    """Whether a base64 string is a JSON object that names its signing algorithm."""
    for data in _decoded(text):
        try:
            head = json.loads(data)
        except (ValueError, RecursionError):
            continue
        if isinstance(head, dict) and isinstance(head.get("alg"), str):
            return True
    return False


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then by kind."""
    found, low = [], text.lower()
    if "passw" in low or "secret" in low or "token" in low or "api" in low:
        found += [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(1, *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(2, *m.span()) for m in HEX.finditer(text)]
    if "-----BEGIN " in text:
        found += [(3, *m.span()) for m in ARMOURED.finditer(text) if is_key(m[2])]
    found += [(3, *m.span()) for m in ENCODED.finditer(text) if is_key(m[0])]
    if "." in text and "eyJ" in text:  # how base64 writes the start of a JSON object
        found += [(4, *m.span()) for m in SIGNED.finditer(text) if is_signed_header(m[1])]
    found.sort(key=lambda s: (s[1], s[0], s[2]))
    return [(KINDS[kind], start, end) for kind, start, end in found]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and ``secrets``, an array of (kind, start, end) in characters.

    Every whole text is read; null and empty texts give an empty array, repeated rows one
    row each. Other columns are not carried.
    """
    kind = dict(docs.dtypes)[id_col]
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], names=[id_col, "secrets"])

    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string")).mapInArrow(
        scan, f"`{id_col}` {kind}, secrets array<struct<kind: string, start: long, end: long>>")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the pattern kinds, their digest and all spans."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin(*KINDS[:3]))
    return scan_secrets(read(spark, data_dir, "documents")).select(
        "doc_id", *(of(k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans"))
