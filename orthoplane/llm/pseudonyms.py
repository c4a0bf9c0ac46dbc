"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass the checks of their kind are replaced by others of the same
format, chosen by a keyed Feistel permutation: equal values get equal pseudonyms in every
document, different values different ones, and only the key leads back. Mail addresses
and access keys are permuted in the same way.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROUNDS = 8
_FIRST, _LAST = date(1900, 1, 1), date(2099, 12, 31)


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of ``range(size)``, another one for each kind."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for i in range(_ROUNDS):
            data = f"{kind}:{size}:{i}:{right}".encode()
            left, right = right, left ^ int.from_bytes(blake2b(data, key=key).digest(), "big") & mask
        value = left << half | right
        if value < size:  # else walk on along the cycle, which leads back below size
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits``."""
    doubled = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(digits))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def _digits(text: str, key: bytes, kind: str) -> str:
    """``text`` with its digits permuted and all else in place."""
    found = re.sub(r"\D", "", text)
    new = iter(f"{permute(int(found), 10 ** len(found), key, kind):0{len(found)}d}")
    return re.sub(r"\d", lambda _: next(new), text)


def _card(text: str, key: bytes) -> str | None:
    found = re.sub(r"\D", "", text)
    if luhn_digit(found[:-1]) != found[-1]:
        return None
    body = f"{permute(int(found[:-1]), 10 ** (len(found) - 1), key, 'card'):0{len(found) - 1}d}"
    new = iter(body + luhn_digit(body))
    return re.sub(r"\d", lambda _: next(new), text)


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(parts, "big"), 1 << 32, key, "address").to_bytes(4, "big")))


def _phone(text: str, key: bytes) -> str | None:
    prefix = re.match(r"\+\d{1,3}[ .-]?|", text)[0]
    rest = text[len(prefix) :]
    return prefix + _digits(rest, key, "phone") if 7 <= len(re.sub(r"\D", "", rest)) <= 12 else None


def _social(text: str, key: bytes) -> str | None:
    def valid(number: str) -> bool:
        area, group, serial = number.split("-")
        return area not in ("000", "666") and area <= "899" and group != "00" and serial != "0000"

    if not valid(text):
        return None
    while not valid(text := _digits(text, key, "social")):
        pass  # walking on along the cycle ends at a valid number, the first one at the latest
    return text


def _date(text: str, key: bytes) -> str | None:
    """Year first, else day first, else month first; the pseudonym has the same order.

    Where day or month has one digit, neither is filled up with a zero.
    """
    a, mark, b, _, c = re.fullmatch(r"(\d+)([-./])(\d+)([-./])(\d+)", text).groups()
    for order, parts in (("ymd", (a, b, c)),) if len(a) == 4 else (("dmy", (c, b, a)), ("mdy", (c, a, b))):
        try:
            days = (date(*map(int, parts)) - _FIRST).days
        except ValueError:
            continue
        if not 0 <= days <= (_LAST - _FIRST).days:
            return None
        # Month first reads as such only with a day above 12. Those dates keep to themselves
        # in every order, so that a date has one pseudonym however it is written.
        late = (_FIRST + timedelta(days)).day > 12
        while True:
            days = permute(days, (_LAST - _FIRST).days + 1, key, "date")
            new = _FIRST + timedelta(days)
            if (new.day > 12) == late:
                break
        filled = 1 if 1 in (len(a), len(b), len(c)) else 2
        made = {"y": f"{new.year}", "m": f"{new.month:0{filled}d}", "d": f"{new.day:0{filled}d}"}
        return mark.join(made[part] for part in order)
    return None


def _signs(text: str, key: bytes, kind: str) -> str:
    """Letters and digits of ``text`` permuted, each within its own kind of sign."""
    sizes = [10 if c.isascii() and c.isdigit() else 26 if c.isascii() and c.isalpha() else 1 for c in text]
    value, total = 0, 1
    for c, n in zip(text, sizes):
        value, total = value * n + (0 if n == 1 else int(c) if n == 10 else ord(c.lower()) - 97), total * n
    value, out = permute(value, total, key, kind) if total > 1 else 0, []
    for c, n in zip(reversed(text), reversed(sizes)):
        value, at = divmod(value, n)
        out.append(c if n == 1 else str(at) if n == 10 else chr(at + (65 if c.isupper() else 97)))
    return "".join(reversed(out))


def _mail(text: str, key: bytes) -> str:
    name, _, domain = text.rpartition("@")
    return _signs(name, key, "mail") + "@" + domain


def _secret(text: str, key: bytes) -> str | None:
    if not re.search(r"\d", text) or not re.search("[a-f]", text, re.I):
        return None
    new = f"{permute(int(text, 16), 16 ** len(text), key, 'secret'):0{len(text)}x}"
    return new.upper() if text.isupper() else new


#: Kinds in order of precedence: pattern, and the pseudonym or None where a check fails.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "mail": (r"(?<![\w.%+-])(?=[\w.%+-]*[A-Za-z0-9])[\w.%+-]{1,64}+@[\w-]+(?:\.[\w-]+)+", _mail),
    "secret": (r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])", _secret),
    "address": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    "date": (r"(?<![\d./-])(?:\d{4}(?P<s>[-./])\d{1,2}(?P=s)\d{1,2}|\d{1,2}(?P<t>[-./])\d{1,2}(?P=t)\d{4})(?![./-]?\d)", _date),
    "social": (r"(?<![\d-])\d{3}-\d{2}-\d{4}(?!-?\d)", _social),
    "phone": (r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d.-])[2-9]\d{2}(?P<u>[ .-])[2-9]\d{2}(?P=u)\d{4}(?![.-]?\d)", _phone),
    "card": (r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)", _card),
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in KINDS.items()))


def pseudonymise(text: str | None, key: bytes) -> tuple[str | None, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and kind, start and length of each in the new text."""
    if not text or not re.search(r"[\d@]", text):
        return text, []
    out, spans, at, length = [], [], 0, 0
    for found in _ANY.finditer(text):
        kind = next(k for k in KINDS if found[k] is not None)
        if (new := KINDS[kind][1](found[0], key)) is None:
            continue
        out += [text[at : found.start()], new]
        length += found.start() - at + len(new)
        spans.append((kind, length - len(new), len(new)))
        at = found.end()
    return "".join(out) + text[at:], spans


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """``(doc_id, text, spans array<struct<kind, start, length>>)`` for every row of ``docs(doc_id, text)``.

    ``spans`` count characters of the new text. Numbers that fail their kind's checks stay
    as they are, and so do null and empty texts. Other columns are ignored.
    """
    secret = blake2b(key.encode()).digest()

    @F.pandas_udf("text string, spans array<struct<kind: string, start: int, length: int>>")
    def replace(texts: pd.Series) -> pd.DataFrame:
        made = [pseudonymise(t, secret) for t in texts]
        return pd.DataFrame({"text": [t for t, _ in made], "spans": [[dict(zip(("kind", "start", "length"), s)) for s in spans] for _, spans in made]})

    return docs.select("doc_id", replace("text").alias("r")).select("doc_id", "r.*")
