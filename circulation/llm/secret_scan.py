"""Finding secrets in texts, by pattern and by structure.

Some secrets have a form of their own, or a name before them. A private key or
a signed token is only a run of letters, like many harmless ones. Such runs are
decoded and parsed before they are reported: the lengths in a key's encoding
must nest exactly, and a token must begin with a readable header.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: All kinds, in the order in which secrets with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "token")

_NAMES = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in name) for name in ("password", "passwd", "secret", "token", "api_?key"))
ASSIGNED = re.compile(rf"""(?:{_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")

#: Where an encoded private key may begin: a DER sequence or an OpenSSH key, in base64 or hex.
KEY64 = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-I][A-Za-z0-9+/]{6}|b3BlbnNz)")
KEY16 = re.compile(r"(?<![0-9A-Fa-f])(?:30[0-8]|6[Ff]70656[Ee])[0-9A-Fa-f]{9}")
OPENSSH = b"openssh-key-v1\0"
#: Algorithms that encrypt a private key: the beginnings of their object identifiers.
ENCRYPTING = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c"))
#: Encoded keys are broken into lines, by real or by escaped line ends.
PIECE64 = re.compile(r"(?:\\[rn]|\s)*([A-Za-z0-9+/]+)")
PIECE16 = re.compile(r"(?:\\[rn]|\s)*([0-9A-Fa-f]+)")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])e[wy][A-Za-z0-9_-]+\.[A-Za-z0-9_-]*\.[A-Za-z0-9_-]+(?:\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+)?(?![A-Za-z0-9_-])")


class Secret(NamedTuple):
    """A kind and a range of code points."""

    kind: str
    start: int
    stop: int


def elements(data: bytes) -> list[tuple[int, bytes]]:
    """Tag and content of the DER elements that fill `data`; a ValueError if their lengths do not add up."""
    found, at = [], 0
    while at < len(data):
        stop = at + der_size(data[at:])
        if stop > len(data):
            raise ValueError("an element is longer than what holds it")
        found.append((data[at], data[at + (2 if data[at + 1] < 128 else data[at + 1] - 126) : stop]))
        at = stop
    return found


def der_size(data: bytes) -> int:
    """How many bytes the DER element at the start of `data` takes. Keys need lengths of two bytes at most."""
    if len(data) < 2 or data[1] > 130 or data[1] == 128:
        raise ValueError("no length")
    head = 2 if data[1] < 128 else data[1] - 126
    return head + (data[1] if head == 2 else int.from_bytes(data[2:head], "big"))


def openssh_size(data: bytes) -> int:
    """How many bytes an OpenSSH key takes, or how many are needed to tell."""
    at, left = len(OPENSSH), 3
    if not data.startswith(OPENSSH[: len(data)]):
        raise ValueError("another format")
    while left:  # cipher, derivation and its options; then the number of keys, each public one, and the private part
        if len(data) < at + 4:
            return at + 4
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        left -= 1
    if len(data) < at + 4:
        return at + 4
    keys, at = int.from_bytes(data[at : at + 4], "big"), at + 4
    if not 0 < keys < 100 or at > 1 << 20:
        raise ValueError("no such number of keys")
    for _ in range(keys + 1):
        if len(data) < at + 4:
            return at + 4
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        if at > 1 << 20:
            raise ValueError("longer than any key")
    return at


def is_private_key(data: bytes) -> bool:
    """Whether a DER value has the parts of a private key: RSA, DSA, elliptic curve, or any in a PKCS #8 envelope."""
    ((tag, content),) = elements(data)
    inner = elements(content)
    tags = [t for t, _ in inner]
    if tag != 0x30 or len(tags) < 2:
        return False
    if tags[:3] == [2, 0x30, 4]:
        return elements(inner[1][1])[0][0] == 6
    if tags == [0x30, 4]:
        name, value = elements(inner[0][1])[0]
        return name == 6 and value.startswith(ENCRYPTING)
    return tags[:9] == [2] * 9 or (tags == [2] * 6 and inner[0][1] == b"\0") or (tags[:2] == [2, 4] and inner[0][1] == b"\1")


def read(text: str, start: int, size: int, hexadecimal: bool) -> tuple[bytes, int]:
    """The first `size` bytes encoded from `start` on, or fewer if the encoding ends before, and where they end."""
    wanted, piece = (2 * size, PIECE16) if hexadecimal else (-(-4 * size // 3), PIECE64)
    found, end = [], start
    while wanted and (match := piece.match(text, end)):
        some = match[1][:wanted]
        found.append(some)
        wanted -= len(some)
        end = match.start(1) + len(some)
    digits = "".join(found)
    if hexadecimal:
        return bytes.fromhex(digits[: len(digits) // 2 * 2]), end
    return base64.b64decode(digits[: len(digits) - (len(digits) % 4 == 1)] + "=" * (-len(digits) % 4 % 3))[:size], end


def key_end(text: str, start: int, hexadecimal: bool) -> int | None:
    """Where the private key that is encoded from `start` on ends; None if there is none."""
    ssh = text[start] in "6b"
    size: Callable[[bytes], int] = openssh_size if ssh else der_size
    need = 6
    try:
        while True:
            data, end = read(text, start, need, hexadecimal)
            if len(data) < need:
                return None
            whole = size(data)
            if whole == need or (whole < need and not ssh):
                if whole < need or not (ssh or is_private_key(data)):
                    return None
                while not hexadecimal and text.startswith("=", end):
                    end += 1
                return end
            need = whole
    except (ValueError, IndexError, binascii.Error):
        return None


def is_signed_token(text: str) -> bool:
    """Whether dotted base64 parts are a signed or encrypted JSON web token: its header must name the algorithm."""

    def opened(part: str) -> object:
        return json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))

    parts = text.split(".")
    try:
        header = opened(parts[0])
        return isinstance(header, dict) and isinstance(header.get("alg"), str) and (isinstance(header.get("enc"), str) if len(parts) == 5 else isinstance(opened(parts[1]), dict))
    except (ValueError, RecursionError):
        return False


def secrets_in(text: str) -> list[Secret]:
    """The secrets of a text by start, then kind.

    - assign: a value of 6 characters or more after a name such as `password`, with that name
    - access: an access key id
    - hex: 24 or more lower-case hexadecimal digits
    - key: an encoded private key
    - token: a signed token

    Secrets of one kind do not overlap; those of different kinds may.
    """
    found = [Secret("assign", *m.span()) for m in ASSIGNED.finditer(text) if m.end() - m.start(1) >= 6]
    found += [Secret("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [Secret("hex", *m.span()) for m in HEX.finditer(text)]
    done = 0
    for start, hexadecimal in sorted([(m.start(), False) for m in KEY64.finditer(text)] + [(m.start(), True) for m in KEY16.finditer(text)]):
        if start >= done and (end := key_end(text, start, hexadecimal)):
            found.append(Secret("key", start, end))
            done = end
    found += [Secret("token", *m.span()) for m in TOKEN.finditer(text) if is_signed_token(m[0])]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def with_secrets(docs: DataFrame, name: str = "secrets") -> DataFrame:
    """`docs` with a list of the secrets in `text`: kind, start and stop in code points.

    Whole texts are searched. Null and empty texts have none. Other columns
    stay, repeated rows too; one named as the new column is replaced.
    """
    docs = docs.drop(name)
    span = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("stop", IntegerType())])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[s._asdict() for s in secrets_in(t.as_py() or "")] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, arrow)], [*batch.schema.names, name])

    return docs.mapInArrow(scan, StructType([*docs.schema, StructField(name, ArrayType(span))]))
