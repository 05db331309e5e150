"""Secrets in texts, with structural confirmation of encoded ones.

Three patterns report assignments, access keys and long hexadecimal runs.
Other base64 or hexadecimal runs are reported only if they decode to
something built like a secret: a private key in DER or OpenSSH encoding, whose
nested lengths must add up, or a signed token, whose header must name its
algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of span, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "token")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# The least lengths stand in the pattern where a too short match could hide no other.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
# The short line at the end may be the rest of the run or what follows it.
ENCODED = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}(?:\r?\n[A-Za-z0-9+/_-]{16,})*"
    r"(?P<short>\r?\n[A-Za-z0-9+/_-]{1,15}(?![A-Za-z0-9+/_-]))?={0,2}"
)
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")


def _decoded(run: str) -> bytes | None:
    """Bytes of a hexadecimal or base64 run, or None."""
    run = "".join(run.split())
    try:
        if len(run) % 2 == 0 and re.fullmatch(r"[0-9A-Fa-f]+", run):
            return bytes.fromhex(run)
        run = run.rstrip("=").replace("-", "+").replace("_", "/")
        return base64.b64decode(run + "=" * (-len(run) % 4), validate=True)
    except (ValueError, binascii.Error):
        return None


def _der_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and bodies of consecutive DER values, or None if the lengths don't add up."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width]), at + width
        if at + size > len(data):
            return None
        parts.append((tag, data[at : at + size]))
        at += size
    return parts


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key in PKCS#1, PKCS#8, SEC 1 or OpenSSH encoding."""
    if data.startswith(b"openssh-key-v1\0"):
        at, read = 15, 0
        while at + 4 <= len(data):
            size = int.from_bytes(data[at : at + 4])
            read, at = read + 1, at + 4 + size
            if read == 3 and at + 4 <= len(data):  # the number of keys follows
                at += 4
        return at == len(data) and read >= 5
    outer = _der_parts(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _der_parts(outer[0][1])
    if not inner or len(inner) < 3 or inner[0][0] != 0x02 or inner[0][1] not in (b"\0", b"\1"):
        return False
    tags = [tag for tag, _ in inner[1:]]
    numbers = len(inner) >= 9 and set(tags) <= {0x02, 0x30}
    wrapped = tags[:2] == [0x30, 0x04] and bool(_der_parts(inner[1][1]))
    return numbers or wrapped or (tags[0] == 0x04 and tags[1] in (0xA0, 0xA1))


def is_signed_token(run: str) -> bool:
    """Whether the first part of a dotted run is a JSON header that names an algorithm."""
    try:
        header = json.loads(_decoded(run.split(".")[0]) or b"0")
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in a text, by start and then kind."""
    if not text:
        return []
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    for m in ENCODED.finditer(text):
        for end in (m.end(), m.start("short")):
            data = _decoded(text[m.start() : end]) if end > 0 else None
            if data and is_private_key(data):
                spans.append(("key", m.start(), end))
                break
    if "eyJ" in text:
        spans += [("token", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, and with ``spans``: arrays of (kind, start, end).

    Positions count characters, the end is exclusive. Null and empty texts have
    no spans. Another column named spans is replaced.
    """
    own = [c for c in docs.columns if c not in ("text", "spans")]
    empty = F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)")
    kept = docs.select(*own, empty.alias("spans")).schema

    def scan(batches):
        for batch in batches:
            found = [
                [dict(kind=k, start=a, end=b) for k, a, b in find_secrets(text)]
                for text in batch["text"]
            ]
            yield batch[own].assign(spans=pd.Series(found, index=batch.index, dtype=object))

    return docs.select(*own, "text").mapInPandas(scan, kept)
