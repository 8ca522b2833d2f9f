"""Secret scan with structural confirmation.

Two groups of findings come from each text:

* plain ones by pattern: assigned values (``password = ...``), access key ids and long
  hexadecimal strings;
* confirmed ones: strings that look like encoded keys or signed tokens are decoded, and are
  reported only if the decoded bytes have the structure they claim.  ``key`` is a private or
  public key whose nested lengths fit exactly (DER, in base64 or in hexadecimal, or the OpenSSH
  container).  Base64 may go over several lines, also indented or with escaped line breaks.  A key file
  that was encoded as a whole, as in the secrets of a cluster, is decoded twice.
  ``signed`` is a token of three base64url parts whose header is a JSON object naming an algorithm
  and whose payload is a JSON object.

Spans are in code points, with the end exclusive.  NULL and empty texts have none.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from siteward.llm.common import read_documents

KINDS = ("assign", "access", "hex", "key", "signed")
SPANS = ArrayType(
    StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
)

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ASSIGNED_LENGTH = 6
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

# Keys may start after an escaped line break, as in JSON files, where a letter stands before them.
_KEY_START = r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))"
# A DER sequence starts with byte 0x30 and then its length: "MC" to "MI" in base64, "30" in hexadecimal.
_DER_BASE64 = re.compile(_KEY_START + r"M[C-I](?:(?:\\+(?=/))?[A-Za-z0-9+/]){6}")
_DER_HEX = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}")
_OPENSSH = re.compile(_KEY_START + r"b3BlbnNzaC1rZXktdjEA")
# "-----BEGIN", the start of a key file, in base64.
_CODED_FILE = re.compile(_KEY_START + r"LS0tLS1CRUdJT")
_FILE_END = re.compile(rb"-----END [A-Z ]+-----[\r\n]*")
_LINE = re.compile(r"[A-Za-z0-9+/]+")
# Between the lines of a key: white space, plain or escaped.  JSON may escape a slash as well.
_LINE_GAP = re.compile(r"(?:\s|\\+[nrt])+|\\+(?=/)")
_LEAST_KEY_BYTES = 30
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# "{" and the character after it, in base64url.
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])e[wy][A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

_SEQUENCE, _INTEGER, _BITS, _OCTETS, _OBJECT_ID = 0x30, 0x02, 0x03, 0x04, 0x06


def _der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER values that fill ``data`` exactly, or None if they don't."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length = data[at], data[at + 1]
        at += 2
        if length & 0x80:
            n = length & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            length, at = int.from_bytes(data[at : at + n]), at + n
        if at + length > len(data):
            return None
        items.append((tag, data[at : at + length]))
        at += length
    return items


def _der_size(data: bytes) -> int:
    """Bytes of the first DER value with its header, or 0."""
    if len(data) < 2:
        return 0
    if data[1] < 0x80:
        return 2 + data[1]
    n = data[1] & 0x7F
    return 2 + n + int.from_bytes(data[2 : 2 + n]) if 1 <= n <= 4 else 0


def _der_start_size(data: bytes) -> int:
    """``_der_size`` of a sequence that starts with a number or a sequence, as all keys do, or 0."""
    first = 2 + (data[1] & 0x7F if data[1] & 0x80 else 0)
    return _der_size(data) if data[first : first + 1] in (b"\x02", b"\x30") else 0


def is_der_key(data: bytes) -> bool:
    """Whether ``data`` is one key: RSA, DSA, EC or PKCS#8 private, encrypted or not, or public with its algorithm."""
    top = _der_items(data)
    if not top or len(top) != 1 or top[0][0] != _SEQUENCE or not (parts := _der_items(top[0][1])):
        return False
    tags = [tag for tag, _ in parts]
    if tags[:9] == [_INTEGER] * 9 or (tags == [_INTEGER] * 6 and parts[0][1] == b"\0"):
        return True
    if tags[:2] == [_INTEGER, _OCTETS]:
        return parts[0][1] == b"\x01" and len(parts[1][1]) >= 16
    with_algorithm = tags in ([_SEQUENCE, _BITS], [_SEQUENCE, _OCTETS])
    algorithm = 1 if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] else 0 if with_algorithm else None
    if algorithm is None:
        return False
    inner = _der_items(parts[algorithm][1])
    return bool(inner) and inner[0][0] == _OBJECT_ID


def _openssh_size(data: bytes) -> int:
    """Bytes of the OpenSSH private key at the start of ``data``, or the bytes needed to read on if it has fewer."""
    at, fields, last = len(_OPENSSH_MAGIC), 0, 6
    while fields < last:
        if at + 4 > len(data):
            return at + 4
        length = int.from_bytes(data[at : at + 4])
        if fields == 3:  # the number of public keys stands before them; one private part follows
            at, last = at + 4, 5 + length
        else:
            at += 4 + length
        fields += 1
    return at


def is_openssh_key(data: bytes) -> bool:
    """Whether the length-prefixed fields of an OpenSSH private key fill ``data``."""
    return data.startswith(_OPENSSH_MAGIC) and _openssh_size(data) == len(data)


def _base64(text: str) -> bytes:
    text = text.rstrip("=")
    try:
        return base64.b64decode(text[: len(text) - (len(text) % 4 == 1)] + "=" * (-len(text) % 4 % 3))
    except (binascii.Error, ValueError):
        return b""


def _read_base64(text: str, start: int, size: int) -> tuple[bytes, int]:
    """Up to ``size`` bytes of base64 over one or more lines from ``start``, and where they end."""
    lines, left, at, end = [], -(-size * 4 // 3), start, start
    while left and (line := _LINE.match(text, at, min(len(text), at + left))):
        lines.append(line[0])
        left -= len(line[0])
        at = end = line.end()
        if left and (gap := _LINE_GAP.match(text, at)):
            at = gap.end()
    while end < len(text) and text[end] == "=":
        end += 1
    return _base64("".join(lines))[:size], end


def _base64_keys(text: str, starts: re.Pattern, size_of: Callable[[bytes], int],
                 is_key: Callable[[bytes], bool]) -> Iterator[tuple[int, int, str]]:
    """The confirmed keys at ``starts``.  Each is read as far as its own lengths tell, and the search goes on behind it."""
    at = 0
    while m := starts.search(text, at):
        at = m.start() + 2
        data, _ = _read_base64(text, m.start(), len(_OPENSSH_MAGIC))
        size = size_of(data)
        while len(data) < size <= len(text) - m.start():
            # Reading at least twice as much each time keeps a key of many short fields cheap.
            more, _ = _read_base64(text, m.start(), max(size, 2 * len(data)))
            if len(more) < size:
                break
            data, size = more, size_of(more)
        if _LEAST_KEY_BYTES <= size <= len(data) and is_key(data[:size]):
            _, at = _read_base64(text, m.start(), size)
            yield m.start(), at, "key"


def _coded_key_files(text: str) -> Iterator[tuple[int, int, str]]:
    """Key files that stand in the text as base64, if a key in them is confirmed."""
    starts = [m.start() for m in _CODED_FILE.finditer(text)]
    for start, stop in zip(starts, [*starts[1:], len(text)]):
        # What follows may look like further base64, so the file is read again up to its own end.
        data, _ = _read_base64(text, start, (stop - start) * 3 // 4)
        if (last := _FILE_END.search(data)) and any(_plain_keys(data[: last.end()].decode("latin-1"))):
            yield start, _read_base64(text, start, last.end())[1], "key"


def _is_signed(candidate: str) -> bool:
    parts = candidate.split(".")
    try:
        header, payload = (json.loads(_base64(x.translate({45: 43, 95: 47}))) for x in parts[:2])
    except (ValueError, RecursionError):
        return False
    if not (isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(payload, dict)):
        return False
    return len(parts[2]) % 4 != 1 and bool(parts[2]) == (header["alg"].lower() != "none")


def _plain_keys(text: str) -> Iterator[tuple[int, int, str]]:
    yield from _base64_keys(text, _DER_BASE64, _der_start_size, is_der_key)
    yield from _base64_keys(text, _OPENSSH, _openssh_size, is_openssh_key)


def _confirmed(text: str) -> list[tuple[int, int, str]]:
    found = [*_plain_keys(text), *_coded_key_files(text)]
    for m in _DER_HEX.finditer(text):
        data = bytes.fromhex(m[0][: len(m[0]) // 2 * 2])
        size = _der_size(data)
        if 0 < size <= len(data) and is_der_key(data[:size]):
            found.append((m.start(), m.start() + 2 * size, "key"))
    found += [(m.start(), m.end(), "signed") for m in _SIGNED.finditer(text) if _is_signed(m[0])]
    return found


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every finding, by start and then in the order of ``KINDS``."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= _ASSIGNED_LENGTH]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    found += _confirmed(text)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


@F.arrow_udf(SPANS)
def find_secrets(texts: pa.Array) -> pa.Array:
    """The findings of each text, as an array column in text order."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    return pa.array(
        [[{"kind": k, "start": a, "end": b} for a, b, k in secret_spans(t.as_py() or "")] for t in texts],
        pa.list_(kind),
    )


@F.arrow_udf(StringType())
def redact_secrets(texts: pa.Array) -> pa.Array:
    """Each text with its findings replaced by ``<secret>``; overlapping findings count as one.  NULL stays."""
    out = []
    for value in texts:
        text = value.as_py()
        pieces, at = [], 0
        for start, end, _ in secret_spans(text or ""):
            if start >= at:
                pieces += [text[at:start], "<secret>"]
            at = max(at, end)
        out.append("".join([*pieces, text[at:]]) if pieces else text)
    return pa.array(out, pa.string())


def scan_secrets(documents: DataFrame) -> DataFrame:
    """(doc_id, found): each document's findings as an array of (kind, start, end)."""
    return documents.select("doc_id", find_secrets("text").alias("found"))


def secrets_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Counts, spans and a digest of the pattern findings for every document."""
    found = scan_secrets(read_documents(spark, root))
    listed = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    return found.select(
        "doc_id",
        *(F.expr(f"CAST(size(filter(found, s -> s.kind = '{k}')) AS BIGINT)").alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(F.expr(listed.format("filter(found, s -> s.kind IN ('assign', 'access', 'hex'))")), 256).alias(
            "base_sha256"
        ),
        F.expr(listed.format("found")).alias("spans"),
        *(F.expr(f"CAST(size(filter(found, s -> s.kind = '{k}')) AS BIGINT)").alias(f"n_{k}") for k in KINDS[3:]),
    )
