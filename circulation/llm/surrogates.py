"""Replacing personal data by keyed surrogates of the same kind.

A surrogate keeps the shape of what it replaces: digits become digits, letters
become letters of the same script, case and kind (vowel or consonant), and
everything else stays. Within one shape the replacement is a keyed permutation,
so two different entities never get the same surrogate, and the same entity
gets the same one in every text of every run with the same key. The permutation
is one circle through all texts of the shape: the surrogate is the next one that
is valid for its type, and so never the original.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

#: Letters that may stand for each other: vowels and consonants of each script, by case.
LETTERS = [
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "àáâãäåèéêëìíîïòóôõöùúûü", "ÀÁÂÃÄÅÈÉÊËÌÍÎÏÒÓÔÕÖÙÚÛÜ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
]
DIGITS, HEX, HEX_CAPITALS = "0123456789", "0123456789abcdef", "0123456789ABCDEF"

#: Forms of address, after which a name stands.
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Herrn|Frau|Monsieur|Madame|Mme|Mlle|Señor|Señora|Sr|Sra|Don|Doña|Господин|Госпожа|Κύριος|Κυρία"

#: Words after which people give their name.
INTRODUCTIONS = "my name is|je m'appelle|mon nom est|ich heiße|mein name ist|me llamo|mi nombre es|меня зовут|με λένε"
#: Words in lower case that may stand inside a name.
PARTICLES = frozenset("af al av bin d da das de degli dei del della den der di do dos du e el el la las le les los of ten ter tot van vom von y zu zum zur".split())

_NAME = r"[^\W\d_]+(?:['’-][^\W\d_]+)*"
#: A value goes on to its closing quote, or else to the next delimiter without the punctuation before it.
_VALUE = r"""(?=[^\w\s]*\w)(?:(?<=")[^\s"]{6,}(?=")|(?<=')[^\s']{6,}(?=')|[^\s"'`<>(){}\[\],;&|]{6,}(?<![.:!?]))"""
#: An assigned password or token is a secret wherever it stands; only its value is replaced.
PATTERNS = {
    "assigned": r"(?i:(?<![a-z])(?:password|passwd|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key))[\"']?\s{0,3}[=:]\s{0,3}[\"']?(?P<value>" + _VALUE + ")",
    "email": r"(?<![\w.+%-])[\w.+%-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])",
    "secret": r"(?<![0-9A-Za-z])(?:(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])|(?:AKIA|ghp_|sk-|xox[bp]-)[0-9A-Za-z_-]{16,}+)",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\w]|\.\d)",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "card": r"(?<![\w.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-]|\.\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?(?:\d[ .-])?\d{2,5}[ .-]?\d{2}|(?:\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\w]|-\d))",
}
DIGITAL = re.compile("|".join(f"(?P<{k}>{v})" for k, v in PATTERNS.items()))
#: What each text has that any of the patterns fits: a digit or sign, or a run as long as the shortest key.
HINT = re.compile(r"[0-9@:=]|[0-9A-Za-z_-]{19}")
#: Prefixes that tell the kind of a key and stay.
KEY_PREFIX = re.compile("ghp_|sk-|xox[bp]-|")
#: Longer secrets are replaced in parts of this length, as the work for one part grows with its square.
LONG = 200
#: Numbers that may follow a phone number after a space and are none of its groups.
OTHER_NUMBER = re.compile("|".join(PATTERNS[k] for k in ("ip", "card", "ssn")))
PHONE_GROUP = re.compile(r"[ .-]?(?:\(\d{1,5}\)|\d+(?!\w))")
#: Country codes of one and two digits; all others have three.
SHORT_CODES = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")
#: How many digits follow a country code, at least and at most. Elsewhere it is 7 or more, with at most 15 in all.
NATIONAL = {
    code: bounds
    for bounds, codes in {
        (8, 8): "45 47 65 216 370 371 386 852", (8, 9): "32 36 51 66 359 385 886 971 972", (9, 9): "27 31 33 34 40 41 48 56 61 93 94 212 254 351 375 380 420 421 966",
        (7, 9): "353", (8, 10): "20 60 63 64 82", (9, 10): "44 81 84 92", (10, 10): "1 7 30 52 57 58 90 91 98", (10, 11): "54 55 86", (6, 11): "39 49",
    }.items()
    for code in codes.split()
}
NAMED = re.compile(rf"(?<!\w)(?:(?:{TITLES})\.?|(?i:{INTRODUCTIONS})) (?P<name>(?!(?:{TITLES})\b){_NAME}(?: (?!(?:{TITLES})\b){_NAME})*)")
WORD = re.compile(r"(?<!\w)[^\W\d_]+(?!\w)")


def permuted(number: int, size: int, key: bytes, tweak: bytes, back: bool = False) -> int:
    """Where a keyed permutation of range(size) takes `number`, or from where with `back`: a balanced Feistel network, repeated while it leads outside the range."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    while True:
        left, right = number >> half, number & mask
        if back:
            left, right = right, left
        for turn in reversed(range(6)) if back else range(6):
            noise = hmac.digest(key, b"%d|%s|%d" % (turn, tweak, right), hashlib.sha256)
            if half > 256:
                noise = hashlib.shake_256(noise).digest(half // 8 + 1)
            left, right = right, left ^ int.from_bytes(noise, "little") & mask
        number = right << half | left if back else left << half | right
        if number < size:
            return number


def reshaped(text: str, key: bytes, kind: str, alphabets: list[str], valid: Callable[[str], bool] = lambda _: True, fixed: frozenset[int] = frozenset()) -> str:
    """The surrogate of a text: another of the same shape. Characters in no alphabet, and those at `fixed` places, stay."""
    own = {c: a for a in reversed(alphabets) for c in a}
    places = [(i, own[c]) for i, c in enumerate(text) if c in own and i not in fixed]
    size, number = 1, 0
    for i, alphabet in places:
        number += alphabet.index(text[i]) * size
        size *= len(alphabet)
    if size == 1:
        return text
    shape = list(text)
    for i, alphabet in places:
        shape[i] = alphabet[0]
    tweak = f"{kind}|{''.join(shape)}".encode()
    place = permuted(number, size, key, tweak)
    while True:
        place = (place + 1) % size
        rest, out = permuted(place, size, key, tweak, back=True), list(text)
        for i, alphabet in places:
            rest, at = divmod(rest, len(alphabet))
            out[i] = alphabet[at]
        made = "".join(out)
        if made == text or valid(made):
            return made


def luhn(digits: str) -> int:
    """The checksum of a card number; 0 for a valid one."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def remainder(account: str) -> int:
    """The checksum of an account number; 1 for a valid one."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def octets(text: str) -> bool:
    return all(int(x) < 256 and str(int(x)) == x for x in text.split("."))


def country_code(digits: str) -> str:
    short = SHORT_CODES.match(digits)
    return short[0] if short else digits[:3]


def phone_end(text: str, start: int) -> int:
    """Where the phone number with a country code that starts at `start` ends; `start` if there is none.

    It takes groups of digits until it is complete. Further ones belong to it
    only if numbers of its country can be that long and nothing shows that a
    separate number begins: a space after six or more digits in a row, or the
    form of an IP address, card or social-security number.
    """
    group = PHONE_GROUP.match(text, start + 1)
    if not group:
        return start
    digits, end, row = group[0], group.end(), len(group[0])
    code = country_code(digits)
    least, most = NATIONAL.get(code, (7, 15 - len(code)))
    own = len(digits) - len(code)
    while group := PHONE_GROUP.match(text, end):
        more = sum(map(str.isdecimal, group[0])) - group[0].endswith("(0)")
        spaced = group[0][0] == " "
        if own + more > 15 - len(code) or own and ("(" in group[0] or spaced and OTHER_NUMBER.match(text, group.start() + 1)):
            break
        if own >= least and (own + more > most or spaced and row > 5):
            break
        own, end, row = own + more, group.end(), more
    return end if 5 <= own + len(code) <= 15 else start


def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement of one entity of a kind.

    Numbers that differ only in their separators get the same digits. Card and
    account numbers keep their checksum, so valid ones stay valid, and phone and
    account numbers their country code. An address keeps its top-level domain,
    and a name up to two letters at the end of each part but never one of its
    first three; they carry its gender in many languages. The form of address
    before it stays as well.
    The parts of a name are replaced one by one, so each has the same surrogate
    alone and in the full name, also in capitals.
    """
    if kind in ("card", "phone", "ssn"):
        digits = "".join(filter(str.isdecimal, text))
        keep = frozenset(range(len(country_code(digits)))) if text[0] == "+" else frozenset()
        same = luhn(digits)
        made = iter(reshaped(digits, key, kind, [DIGITS], (lambda x: luhn(x) == same) if kind == "card" else lambda _: True, keep))
        return "".join(next(made) if c.isdecimal() else c for c in text)
    if kind == "ip":
        return reshaped(text, key, kind, [DIGITS], octets)
    if kind == "secret":
        plain = re.fullmatch("[0-9a-f]+|[0-9A-F]+", text)
        alphabets = [HEX if text == text.lower() else HEX_CAPITALS] if plain else [DIGITS, *LETTERS]
        fixed, made = frozenset(range(KEY_PREFIX.match(text).end())), []
        for start in range(0, len(text), LONG):
            part = text[start : start + LONG]
            made.append(reshaped(part, key, kind, alphabets, fixed=fixed))
            # Each part's key depends on all parts before it, so secrets that differ anywhere get different surrogates.
            key, fixed = hmac.digest(key, part.encode(), hashlib.sha256), frozenset()
        return "".join(made)
    if kind == "email":
        capitals = text.lower()
        made = reshaped(capitals, key, kind, [DIGITS, *LETTERS], fixed=frozenset(range(text.rindex("."), len(text))))
        return "".join(m.upper() if c.isupper() else m for c, m in zip(text, made, strict=True)) if len(capitals) == len(text) else made
    if kind == "iban":
        plain = text.replace(" ", "")
        same = remainder(plain)
        made = iter(reshaped(plain, key, kind, [DIGITS, *LETTERS], lambda x: remainder(x) == same, frozenset((0, 1))))
        return "".join(c if c == " " else next(made) for c in text)

    def word(match: re.Match[str]) -> str:
        own = match[0]
        capitals = len(own) > 1 and own.isupper() and len(own.capitalize()) == len(own)
        made = reshaped(own.capitalize() if capitals else own, key, kind, LETTERS, fixed=frozenset(range(max(3, len(own) - 2), len(own))))
        return made.upper() if capitals else made

    return WORD.sub(word, text)


def digital(text: str, swap: Callable[[str, str], str]) -> Iterator[str]:
    """The pieces of a text, with whatever has a form of its own (all but names) swapped."""
    done = at = 0
    while found := DIGITAL.search(text, at):
        kind, start, at = found.lastgroup, *found.span()
        if found["value"]:
            kind, start = "secret", found.start("value")
        elif kind == "phone" and text[start] == "+":
            at = phone_end(text, start)
            if at == start:
                at += 1
                continue
        yield text[done:start]
        yield swap(kind, text[start:at])
        done = at
    yield text[done:]


def names(text: str) -> list[tuple[int, int]]:
    """Where the people stand whom the text names after a form of address or an introduction anywhere: there, and wherever their name or a part of it stands alone."""
    titled, known = set(), set()
    for match in NAMED.finditer(text):
        parts = match["name"].split(" ")
        end = next((i for i, p in enumerate(parts) if not p[0].isupper() and p not in PARTICLES), len(parts))
        some = max((i + 1 for i, p in enumerate(parts[:end]) if p[0].isupper()), default=0) if parts[0][0].isupper() or parts[0] in PARTICLES else 0
        if some:
            titled.add(match.start("name"))
            own = {w for p in parts[:some] for w in WORD.findall(re.sub("['’]s$", "", p)) if w[0].isupper()}
            known |= own | {w.upper() for w in own} | {w.capitalize() for w in own}
    found: list[tuple[int, int]] = []
    for match in WORD.finditer(text) if known else ():
        start, end = match.span()
        if match[0] in known:
            joined = found and start == found[-1][1] + 1 and text[start - 1] in " '’-" and start not in titled
            found.append((found.pop()[0] if joined else start, end))
    # A single letter is a name only where it follows a form of address.
    return [(start, end) for start, end in found if end - start > 1 or start in titled]


def replaced(text: str, key: bytes, known: dict[tuple[str, str], str]) -> tuple[str, list[str]]:
    """The text with surrogates for the entities found in it, and their kinds."""
    kinds: list[str] = []

    def swap(kind: str, value: str) -> str:
        kinds.append(kind)
        if len(value) > LONG:
            return surrogate(kind, value, key)
        if (kind, value) not in known:
            if len(known) > 100_000:
                known.clear()
            known[kind, value] = surrogate(kind, value, key)
        return known[kind, value]

    if HINT.search(text):
        text = "".join(digital(text, swap))
    done, pieces = 0, []
    for start, end in names(text):
        pieces += text[done:start], swap("name", text[start:end])
        done = end
    return "".join([*pieces, text[done:]]), kinds


def with_surrogates(docs: DataFrame, key: str, kinds: str = "pii_kinds") -> DataFrame:
    """`docs` with the personal data in `text` replaced, and the kinds of the entities found in a new column.

    Finds e-mail and IP addresses, phone, card, account and social-security
    numbers, secrets such as access tokens, and names that stand after a form
    of address or an introduction such as "my name is" at least once in their text.
    Texts without any, empty ones and nulls stay as they are, as do all other
    columns; one named as the new column is replaced. Lengths do not change.
    """
    docs = docs.drop(kinds)
    schema = StructType([*docs.schema, StructField(kinds, ArrayType(StringType()))])
    secret = key.encode()

    def swap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, str], str] = {}
        for batch in batches:
            at = batch.schema.get_field_index("text")
            done = [(None, []) if t is None else replaced(t, secret, known) for t in batch["text"].to_pylist()]
            columns = [pa.array([t for t, _ in done], pa.string()) if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([k for _, k in done], pa.list_(pa.string()))], [*batch.schema.names, kinds])

    return docs.mapInArrow(swap, schema)
