"""Replace personal numbers, dates and mail names by pseudonyms of the same format.

Each value found is validated, read as a number within its format's range and
sent through a keyed Feistel permutation of that range, then written back in
the same format.  Equal values get equal pseudonyms in all documents, different
values different ones, and no value stands for itself: the permutation turns
the range by one keyed step, x -> decrypt(encrypt(x) + step), which has no fixed
point.  `reveal=True` turns it back with the same key.

Formats: mail addresses (the letters and digits before the @; the host stays),
card numbers of 13 to 19 digits with a valid check digit (which stays valid),
telephone numbers (the country code stays), social security numbers, IPv4
addresses and calendar dates from 1900 to 2099.  A date or telephone number has
one pseudonym, however it is written.

Defined cases: null texts stay null and empty ones empty; copies of a row are
treated alike; values that fail validation stay as they are; an empty table
gives an empty result.  Only `doc_id` and `text` are read.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import cache, lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), (date(2100, 1, 1) - date(1900, 1, 1)).days
# First digits of payment card numbers, and telephone country codes: one digit, two digits, or three.
ISSUERS = "23456"
COUNTRY_CODE = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"
KINDS = ("mail", "account", "phone", "ssn", "address", "date")

MAIL = re.compile(r"(?P<mail>[A-Za-z0-9._%+-]{1,64})@(?=[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})*\.[A-Za-z]{2,24})")
NUMBERS = re.compile(r"""(?<![0-9A-Za-z])(?:
    (?P<phone>\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}
      | \+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?(?![0-9]{4}(?:[ -][0-9]{4}){2}|[0-9]{13})[0-9]{2,4}){1,4} | \(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4})
  | (?P<account>[0-9]{13,19} | [0-9]{4}(?:[ -][0-9]{4}){3})
  | (?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})
  | (?P<date>[0-9]{4}-[0-9]{2}-[0-9]{2} | [0-9]{1,2}[/.][0-9]{1,2}[/.](?:19|20)[0-9]{2})
  | (?P<address>[0-9]{1,3}(?:\.[0-9]{1,3}){3})
)(?![0-9A-Za-z]|\.[0-9])""", re.X)


class Permutation:
    """A keyed permutation of 0 .. size-1 without fixed points (for size 2 or more)."""

    def __init__(self, key: bytes, label: str):
        self.key, self.label = key, label.encode()

    def _round(self, number: int, value: int, bits: int, size: int) -> int:
        data = b"%s|%d|%d|%d" % (self.label, size, number, value)
        return int.from_bytes(blake2b(data, key=self.key, digest_size=(bits + 7) // 8).digest(), "little") & ((1 << bits) - 1)

    def _feistel(self, x: int, size: int, back: bool) -> int:
        """A balanced Feistel network over an even number of bits, walked until it is in range."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = x >> half, x & mask
            if back:
                for number in reversed(range(ROUNDS)):
                    left, right = right ^ self._round(number, left, half, size), left
            else:
                for number in range(ROUNDS):
                    left, right = right, left ^ self._round(number, right, half, size)
            x = left << half | right
            if x < size:
                return x

    def __call__(self, x: int, size: int, reveal: bool = False) -> int:
        if size < 2:
            return x
        step = 1 + self._round(ROUNDS, 0, 32, size) % (size - 1)
        return self._feistel((self._feistel(x, size, False) + (-step if reveal else step)) % size, size, True)


def _refill(pattern: str, digits: str) -> str:
    """`pattern` with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in pattern)


def luhn_sum(digits: str) -> int:
    """The Luhn checksum, 0 for a valid number."""
    double = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in double)) % 10


def _shape(day: date) -> tuple[bool, int]:
    """What a date's written form shows: a month of one digit, and a day of one digit, up to 12, or over 12."""
    return day.month < 10, (day.day > 9) + (day.day > 12)


@cache
def days_alike() -> dict[tuple[bool, int], list[date]]:
    """All dates in order, by shape.  A date is exchanged for one of its own shape, so its
    pseudonym fits every format that the date can be written in."""
    found: dict[tuple[bool, int], list[date]] = {}
    for number in range(DAYS):
        day = FIRST_DAY + timedelta(number)
        found.setdefault(_shape(day), []).append(day)
    return found


class Pseudonyms:
    """Pseudonyms of each kind under one key."""

    def __init__(self, key: bytes, reveal: bool = False):
        self.permute = {kind: Permutation(key, kind) for kind in KINDS}
        self.reveal = reveal
        self.replace = lru_cache(100_000)(self._replace)

    def _digits(self, kind: str, digits: str) -> str:
        return str(self.permute[kind](int(digits), 10 ** len(digits), self.reveal)).zfill(len(digits))

    def _replace(self, kind: str, value: str) -> str | None:
        """The pseudonym, or None if the value is not valid for its kind."""
        return getattr(self, "_" + kind)(value)

    def _mail(self, name: str) -> str | None:
        # Letters and digits are the places of one number of mixed base; other marks stay.
        bases = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in name]
        number, size = 0, 1
        for c, base in zip(name, bases):
            number = number * base + (int(c) if base == 10 else ord(c.lower()) - 97 if base == 26 else 0)
            size *= base
        if size == 1:
            return None
        number, out = self.permute["mail"](number, size, self.reveal), []
        for c, base in zip(reversed(name), reversed(bases)):
            number, place = divmod(number, base)
            letter = chr(97 + place)
            out.append(str(place) if base == 10 else c if base == 1 else letter.upper() if c.isupper() else letter)
        return "".join(reversed(out))

    def _account(self, value: str) -> str | None:
        digits = re.sub("[ -]", "", value)
        if luhn_sum(digits) or digits[0] not in ISSUERS:
            return None
        body = digits[0] + self._digits("account", digits[1:-1])
        return _refill(value, body + next(str(d) for d in range(10) if not luhn_sum(body + str(d))))

    def _phone(self, value: str) -> str | None:
        digits = re.sub("[^0-9]", "", value)
        code = re.match(COUNTRY_CODE, digits)[0] if value[0] == "+" else ""
        own = digits[len(code):]
        return _refill(value, code + self._digits("phone", own)) if 7 <= len(own) <= 15 else None

    def _ssn(self, value: str) -> str | None:
        area, group, serial = map(int, value.split("-"))
        if not (1 <= area <= 899 and area != 666 and group and serial):
            return None
        areas = [a for a in range(1, 900) if a != 666]
        number = (areas.index(area) * 99 + group - 1) * 9999 + serial - 1
        number, serial = divmod(self.permute["ssn"](number, len(areas) * 99 * 9999, self.reveal), 9999)
        return f"{areas[number // 99]:03d}-{number % 99 + 1:02d}-{serial + 1:04d}"

    def _address(self, value: str) -> str | None:
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255:
            return None
        number = self.permute["address"](int.from_bytes(bytes(parts), "big"), 1 << 32, self.reveal)
        return ".".join(map(str, number.to_bytes(4, "big")))

    def _date(self, value: str) -> str | None:
        parts = re.split("[-/.]", value)
        first, second, third = map(int, parts)
        year_first, month_first = len(parts[0]) == 4, second > 12 and len(parts[0]) < 4
        try:
            day = date(first, second, third) if year_first else date(third, *((first, second) if month_first else (second, first)))
        except ValueError:
            return None
        if not 0 <= (day - FIRST_DAY).days < DAYS:
            return None
        alike = days_alike()[_shape(day)]
        new = alike[self.permute["date"](bisect_left(alike, day), len(alike), self.reveal)]
        order = (new.year, new.month, new.day) if year_first else (new.month, new.day, new.year) if month_first else (new.day, new.month, new.year)
        marks = [c for c in value if not c.isdigit()]
        return "".join(f"{number:0{len(part)}d}{mark}" for number, part, mark in zip(order, parts, [*marks, ""]))

    def apply(self, text: str) -> tuple[str, Counter]:
        """The text with pseudonyms, and how many of each kind."""
        counts: Counter = Counter()

        def swap(match: re.Match) -> str:
            kind = match.lastgroup
            new = self.replace(kind, match[kind])
            if new is None:
                return match[0]
            counts[kind] += 1
            return match[0][: match.start(kind) - match.start()] + new + match[0][match.end(kind) - match.start():]

        # Numbers inside a mail address belong to it.
        pieces, at = [], 0
        if "@" in text:
            for mail in MAIL.finditer(text):
                pieces += [NUMBERS.sub(swap, text[at: mail.start()]), swap(mail)]
                at = mail.end()
        return "".join([*pieces, NUMBERS.sub(swap, text[at:])]), counts


def pseudonymize(docs: DataFrame, key: bytes, reveal: bool = False) -> DataFrame:
    """doc_id, text with pseudonyms, and the number replaced of each kind (n_mail, n_account, ...)."""
    names = [f"n_{kind}" for kind in KINDS]

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pseudonyms: Callable = Pseudonyms(key, reveal).apply
        for batch in batches:
            found = [pseudonyms(t) if t else (t, Counter()) for t in batch["text"].to_pylist()]
            counts = [pa.array([c[kind] for _, c in found], pa.int32()) for kind in KINDS]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([t for t, _ in found], pa.string()), *counts],
                                             ["doc_id", "text", *names])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(replaced, "doc_id bigint, text string, " + ", ".join(f"{n} int" for n in names))
