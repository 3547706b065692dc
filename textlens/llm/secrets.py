"""Secrets in texts: patterns, and candidates whose decoded structure confirms a key or signed token."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.tables import documents, slices

ASSIGNED = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
#: Runs that may hold an encoded key or a signed token, with the line breaks that key files have.
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{24,}(?:\r?\n[A-Za-z0-9+/]+)*={0,2}")
SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
LEAST_ASSIGNED = 6
#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "signed_token", "der_key", "ssh_key"]
BASE_KINDS = KINDS[:3]
#: First bytes of private and public keys as SSH writes them.
SSH_FILE = b"openssh-key-v1\0"
SSH_NAMES = (b"ssh-", b"ecdsa-", b"sk-")
INTEGER, BIT_STRING, OCTET_STRING, OBJECT_ID, SEQUENCE = 0x02, 0x03, 0x04, 0x06, 0x30


def decoded(text: str) -> bytes:
    """The bytes of a base64 text of either alphabet, with or without padding; empty if it isn't one."""
    plain = "".join(text.split()).rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return b""


def der_element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the contents of the element at ``at``; None if it doesn't fit."""
    if at + 2 > end:
        return None
    tag, length, at = data[at], data[at + 1], at + 2
    if length & 0x80:
        n = length & 0x7F
        if not 1 <= n <= 4 or at + n > end:
            return None
        length, at = int.from_bytes(data[at : at + n], "big"), at + n
    return (tag, at, at + length) if at + length <= end else None


def der_tags(data: bytes, at: int, end: int) -> list[int]:
    """Tags of the elements that fill a range; none if their lengths don't add up."""
    tags = []
    while at < end:
        if not (found := der_element(data, at, end)):
            return []
        tags.append(found[0])
        at = found[2]
    return tags


def is_der_key(data: bytes) -> bool:
    """A sequence that fills the data and holds what key encodings hold.

    That is a version and an algorithm or octets (private keys), a version and at least eight integers
    (RSA), an algorithm and a bit string (public keys), or an algorithm and octets (encrypted private keys).
    """
    outer = der_element(data, 0, len(data))
    if not outer or outer[0] != SEQUENCE or outer[2] != len(data):
        return False
    tags = der_tags(data, outer[1], outer[2])
    if tags[:2] in ([SEQUENCE, BIT_STRING], [SEQUENCE, OCTET_STRING]):
        inner = der_element(data, outer[1], outer[2])
        return len(tags) == 2 and der_tags(data, inner[1], inner[2])[:1] == [OBJECT_ID]
    return tags[:1] == [INTEGER] and (tags[1:3] == [SEQUENCE, OCTET_STRING] or tags[1:2] == [OCTET_STRING] or len(tags) >= 9 and set(tags[:9]) == {INTEGER})


def is_ssh_key(data: bytes) -> bool:
    """A key file's first bytes, or fields whose lengths fill the data, the first one an algorithm's name."""
    if data.startswith(SSH_FILE):
        return True
    fields, at = [], 0
    while at + 4 <= len(data):
        n = int.from_bytes(data[at : at + 4], "big")
        fields.append(data[at + 4 : at + 4 + n])
        at += 4 + n
    return at == len(data) and len(fields) >= 2 and fields[0].startswith(SSH_NAMES)


def is_signed_token(text: str) -> bool:
    """Three parts, of which the first is a JSON header that names its algorithm."""
    try:
        header = json.loads(decoded(text.split(".")[0]))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def key_lines(run: str) -> Iterator[int]:
    """Where a key may start in a run: at its start, and at lines whose first bytes announce what follows them."""
    yield 0
    at, letters = 0, sum(len(line.rstrip("\r=")) for line in run.split("\n"))
    for line in run.split("\n"):
        head = decoded(line[:24].rstrip("\r")) if at else b""
        if len(head) > 6:
            outer = der_element(head, 0, letters)
            if head.startswith(SSH_FILE) or head[4:].startswith(SSH_NAMES) or outer and outer[0] == SEQUENCE and outer[2] == letters * 3 // 4:
                yield at
        at += len(line) + 1
        letters -= len(line.rstrip("\r="))


def key_kind(run: str) -> str | None:
    """The kind of key that a run, or its first line, encodes."""
    forms = [decoded(run), decoded(run.partition("\n")[0])]
    if len(run) % 2 == 0 and HEX_RUN.fullmatch(run.lower()):
        forms.append(bytes.fromhex(run))
    return next((kind for kind, test in (("der_key", is_der_key), ("ssh_key", is_ssh_key)) if any(map(test, forms))), None)


def confirmed(text: str) -> Iterator[tuple[int, int, str]]:
    """Spans whose decoded bytes have the structure of a key or a signed token."""
    for m in SIGNED.finditer(text):
        if is_signed_token(m[0]):
            yield *m.span(), "signed_token"
    for m in ENCODED.finditer(text):
        for at in key_lines(m[0]):
            if kind := key_kind(m[0][at:]):
                yield m.start() + at, m.end(), kind
                break


def found_in(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret in a text, in code points, by start and kind."""
    spans = [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[1]) >= LEAST_ASSIGNED]
    spans += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX_RUN.finditer(text)]
    return sorted([*spans, *confirmed(text)], key=lambda s: (s[0], KINDS.index(s[2])))


def secret_spans(docs: DataFrame) -> DataFrame:
    """doc_id and ``secrets``, the spans (kind, start, end) found in every row's whole text.

    A null or empty text has none. Repeated rows and null ids come back as they are; other columns are
    ignored.
    """

    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("secrets", pa.list_(span))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids, texts in slices(b):
                spans = [[{"kind": k, "start": s, "end": e} for s, e, k in found_in(t.as_py())] for t in texts]
                yield pa.RecordBatch.from_arrays([ids, pa.array(spans, schema.field(1).type)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, secrets array<struct<kind string, start long, end long>>")


def listed(spans):
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: how many each pattern finds, and where all of them lie."""
    spans = F.col("secrets")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(spans) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    base = F.filter(spans, lambda s: s["kind"].isin(BASE_KINDS))
    return secret_spans(documents(spark, folder)).select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))
