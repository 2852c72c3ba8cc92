"""Private data replaced by surrogates of the same kind.

Each value is replaced by a keyed permutation of all values of its format: an address of
ten letters becomes another one of ten letters, a valid card number another valid one, a
woman's name another woman's name in the same script. A permutation gives different
values different surrogates, and the same value the same one in every document, without
a table of what was found. Candidates that fail a check (a wrong check digit, or a form
that other surrogates have) are permuted again, which keeps the mapping one to one. Only
a value of a very short format may, by chance, stand for itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import cache
from hashlib import blake2b
from importlib.resources import files
from ipaddress import IPv4Address, IPv6Address
from math import isqrt
from secrets import token_hex

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.rows import column, with_columns

# Characters that stand for each other in a name, so that it stays pronounceable.
NAME_ALPHABETS = [
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz",
    "áéíóúàèìòùâêîôûäöüëï", "ñç",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
    "αειουω", "βγδζθκλμνπρστφχψ",
]
# The same for addresses and keys, and for keys in hexadecimal digits.
CODE_ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz"]
HEX_ALPHABETS = ["0123456789abcdef"]

# Given names, one line for each language and gender.
GIVEN_NAMES = [line.partition(":")[2].strip() for line in
               files("feedlake.llm").joinpath("given_names.txt").read_text("utf-8").splitlines()]


def _name_lines() -> dict[str, list[str]]:
    """Given names, each with the names of its language and gender, one of which replaces it.

    A name used in several languages belongs to the first, so that no two names share a surrogate.
    """
    lines: dict[str, list[str]] = {}
    for line in GIVEN_NAMES:
        own = [name for name in dict.fromkeys(line.split()) if name not in lines]
        lines |= dict.fromkeys(own, own)
    return lines


def _any_of(names: Iterable[str]) -> str:
    """Pattern of any of the names, sorted by first letter so that most words fail at once."""
    letters: dict[str, list[str]] = {}
    for name in names:
        letters.setdefault(name[0], []).append(name[1:])
    return f"(?=[{''.join(letters)}])(?:" + "|".join(f"{first}(?:{'|'.join(rest)})"
                                                     for first, rest in letters.items()) + ")"


_NAME_LINES = _name_lines()
_GIVEN = _any_of(_NAME_LINES)
_GIVEN_CAPITALS = _any_of({name.upper() for name in _NAME_LINES if len(name) > 2})
_SURNAME = r"[^\W\d_a-zа-яα-ωß-ÿ][^\W\d_]+(?:-[^\W\d_]+)?"
_TITLE = r"(?:Mrs?|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Señora?)\b\.?"

_GROUP = "[0-9A-Fa-f]{1,4}"

# Kind, a text without which the pattern can't match, and the pattern; group 1 is the value.
PATTERNS = [
    ("email", "@", r"(?<![\w.+-])([\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,})"),
    ("secret", "", r"(?i:\b(?:pass(?:word|wd)?|secret|token|api[_-]?key)[\"']?\s*[:=]\s*[\"']?)"
                   r"((?=[^\s\"']*\d)[^\s\"',;]{8,})"),
    ("secret", "AKIA", r"\bAKIA([0-9A-Z]{16})\b"),
    ("secret", "earer ", r"\b[Bb]earer ((?=[^\s\"']*\d)[\w.~+/=-]{16,})"),
    ("ip", "::", rf"(?<![\w:])((?:{_GROUP}(?::{_GROUP}){{0,6}})?::(?:{_GROUP}(?::{_GROUP}){{0,6}})?)(?![\w:])"),
    ("ip", ":", rf"(?<![\w:])({_GROUP}(?::{_GROUP}){{7}})(?![\w:])"),
    ("iban", "", r"\b([A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?)\b"),
    ("card", "", r"(?<![\d.+-])(\d(?:[ -]?\d){12,18})(?![\d-])"),
    ("ip", ".", r"(?<![\d.])((?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d))(?!\.?\d)"),
    ("phone", "", r"(?<![\w+])(\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
                  r"|\+\d{1,3}[ .-]\d(?:[ .-]?\d{2,4}){3,5}"
                  r"|0[1-9](?:[ .-]\d{2}){4}"
                  r"|(?=(?:[ /-]?\d){9,12}(?![ /-]?\d))"
                  r"0[1-9]\d{0,3}[ /-]\d{3,8}(?:[ -]\d{2,5}){0,2}"
                  r"|[2-9]\d{2} [2-9]\d{2} \d{4}|[6-9]\d{2}(?: \d{2}){3}"
                  r"|\(\d{2,4}\) ?\d{3,4}[ .-]\d{3,4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\w-])"),
    ("tax_id", "-", r"(?<![\w-])(\d{3}-\d{2}-\d{4})(?![\w-])"),
    ("name", "", rf"\b((?:{_GIVEN}) {_SURNAME})\b"),
    ("name", "", rf"\b{_TITLE} ((?:{_SURNAME} )?{_SURNAME})\b"),
    ("name", "", rf"\b((?:{_GIVEN_CAPITALS}) [^\W\d_a-zа-яα-ωß-ÿ]{{3,}})\b"),
]
_PATTERNS = [(kind, hint, re.compile(pattern)) for kind, hint, pattern in PATTERNS]
_DIGIT = re.compile(r"\d")
_HEX = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_NAMED = re.compile(rf"\b(?:{_GIVEN}|{_TITLE}|{_GIVEN_CAPITALS}) ")
# Country codes of phone numbers with one and two digits; all others have three.
SHORT_COUNTRY_CODES = set("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 "
                          "64 65 66 81 82 84 86 90 91 92 93 94 95 98".split())
# Characters permuted together. Their number of texts has far fewer bits than a digest.
BLOCK_CHARS = 64


def _permute(number: int, size: int, key: bytes, accepted: Callable[[int], bool] = lambda made: True) -> int:
    """Keyed permutation of ``0 .. size - 1`` (a Feistel network), walked until a value is accepted.

    ``size`` must stay well below 2 ** 400, so that a digest covers each half of a number.
    """
    height = isqrt(size - 1) + 1
    width = -(-size // height)
    start = number
    while True:
        left, right = divmod(number, width)
        for turn in range(4):
            own = blake2b(b"%d:%d" % (turn, right), key=key, digest_size=32).digest()
            left = (left + int.from_bytes(own, "big")) % height
            own = blake2b(b"%d:%d" % (-1 - turn, left), key=key, digest_size=32).digest()
            right = (right + int.from_bytes(own, "big")) % width
        number = left * width + right
        # A walk that returns to its start has passed every other value of its cycle.
        if number == start or number < size and accepted(number):
            return number


def _permute_digits(digits: list[int], bases: list[int], key: bytes) -> list[int]:
    """Keyed permutation of all rows of digits with these bases.

    Long rows are cut into blocks. Each block is permuted under a key that depends on its
    neighbour, from left to right and back, so every digit depends on all others.
    """
    digits = list(digits)
    blocks = [slice(at, at + BLOCK_CHARS) for at in range(0, len(digits), BLOCK_CHARS)]
    passes = [blocks, blocks[::-1]] if len(blocks) > 1 else [blocks]
    for turn, order in enumerate(passes):
        before = b""
        for block in order:
            number, size = 0, 1
            for digit, base in zip(digits[block], bases[block]):
                number, size = number * base + digit, size * base
            own = blake2b(b"%d" % turn + before, key=key, digest_size=32).digest() if len(blocks) > 1 else key
            number = _permute(number, size, own)
            for at in reversed(range(*block.indices(len(digits)))):
                number, digits[at] = divmod(number, bases[at])
            before = bytes(digits[block])
    return digits


def _luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(digit) * (1 + place % 2) for place, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def _permute_text(text: str, key: bytes, alphabets: list[str],
                  accepted: Callable[[str], bool] = lambda made: True) -> str:
    """Replace characters by others of their alphabet; case and all other characters stay."""
    places = [(at, alphabet) for at, char in enumerate(text) for alphabet in alphabets if char.lower() in alphabet]
    start = digits = [alphabet.index(text[at].lower()) for at, alphabet in places]
    if not places:
        return text
    while True:
        digits = _permute_digits(digits, [len(alphabet) for _, alphabet in places], key)
        chars = list(text)
        for (at, alphabet), digit in zip(places, digits):
            chars[at] = alphabet[digit].upper() if text[at].isupper() else alphabet[digit]
        made = "".join(chars)
        if digits == start or accepted(made):
            return made


def _iban_check(country: str, account: str) -> str:
    """The check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(char, 36)) for char in account + country + '00')) % 97:02d}"


def _permute_iban(value: str, key: bytes) -> str:
    """Another account of the same country and format, with right check digits if the value has them."""
    plain = value.replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    if check == _iban_check(country, account):
        account = _permute_text(account, key, CODE_ALPHABETS)
        made = country + _iban_check(country, account) + account
    else:
        made = country + _permute_text(check + account, key, CODE_ALPHABETS,
                                       lambda made: made[:2] != _iban_check(country, made[2:]))
    chars = iter(made)
    return re.sub(r"\S", lambda _: next(chars), value)


def _permute_number(kind: str, value: str, key: bytes) -> str:
    """Another card, phone or tax number with the same punctuation."""
    digits, fixed = "".join(_DIGIT.findall(value)), 0
    if kind == "phone" and value.startswith("+"):
        # The country code stays, whether or not a space follows it.
        fixed = next((size for size in (1, 2) if digits[:size] in SHORT_COUNTRY_CODES), 3)
    # So does the leading zero of a national number, which no other number gets.
    national = kind == "phone" and not fixed
    fixed += national and digits[0] == "0"
    leads, valid = national and not fixed, _luhn(digits)
    made = iter(digits[:fixed] + _permute_text(digits[fixed:], key, CODE_ALPHABETS,
                                               lambda made: (kind != "card" or _luhn(made) == valid)
                                               and not (leads and made[0] == "0")))
    return _DIGIT.sub(lambda _: next(made), value)


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The surrogate of a value: alike for every spelling of it, and never that of another value."""
    key = blake2b(kind.encode(), key=key, digest_size=32).digest()
    if kind == "ip" and ":" in value:
        try:
            return str(IPv6Address(_permute(int(IPv6Address(value)), 2**128, key, lambda made: made >= 2**112)))
        except ValueError:
            return _permute_text(value, key, HEX_ALPHABETS)
    if kind == "ip":
        return str(IPv4Address(_permute(int(IPv4Address(value)), 2**32, key, lambda made: made >= 2**24)))
    if kind == "email":
        head, dot, top = value.rpartition(".")
        return _permute_text(head, key, CODE_ALPHABETS) + dot + top
    if kind in ("card", "phone", "tax_id"):
        return _permute_number(kind, value, key)
    if kind == "iban":
        return _permute_iban(value, key)
    if kind == "name":
        return " ".join(_permute_name(part, key) for part in value.split(" "))
    if _HEX.fullmatch(value):
        return _permute_text(value, key, HEX_ALPHABETS)
    return _permute_text(value, key, CODE_ALPHABETS, lambda made: not _HEX.fullmatch(made))


@cache
def _next_names(names: tuple[str, ...], key: bytes) -> dict[str, str]:
    """Each name's surrogate: the next one in a circle of all, whose order only the key tells."""
    order = sorted(names, key=lambda name: blake2b(name.encode(), key=key, digest_size=16).digest())
    return dict(zip(order, order[1:] + order[:1]))


def _permute_name(name: str, key: bytes) -> str:
    listed = name if name in _NAME_LINES else name.title()
    if listed in _NAME_LINES:
        made = _next_names(tuple(_NAME_LINES[listed]), key)[listed]
        return made if name == listed else made.upper()
    # A made-up surname must not read as one of the listed names, which are surrogates themselves.
    return _permute_text(name, key, NAME_ALPHABETS, lambda made: made.title() not in _NAME_LINES)


def find_values(text: str) -> list[tuple[int, int, str]]:
    """Private values of a text as (start, end, kind), in order and without overlap."""
    found: list[tuple[int, int, str]] = []
    numbered, named = _DIGIT.search(text), _NAMED.search(text)
    for kind, hint, pattern in _PATTERNS:
        if hint in text and (named if kind == "name" else numbered or len(hint) > 1 or kind == "email"):
            for match in pattern.finditer(text):
                start, end = match.span(1)
                if all(end <= low or start >= high for low, high, _ in found):
                    found.append((start, end, kind))
    # Later mentions of a person by one part of the name.
    parts = {part for start, end, kind in found if kind == "name" for part in text[start:end].split(" ")}
    if parts:
        for match in re.finditer(rf"\b(?:{'|'.join(map(re.escape, sorted(parts, key=len, reverse=True)))})\b", text):
            if all(match.end() <= low or match.start() >= high for low, high, _ in found):
                found.append((*match.span(), "name"))
    return sorted(found)


class _Replacer:
    """Replaces the private values of each text."""

    def __init__(self, text_col: str, key: str):
        self.text_col, self.key = text_col, key.encode()

    def __call__(self, texts: pa.Array) -> dict[str, pa.Array]:
        written, counts = [], []
        for text in texts.to_pylist():
            found = find_values(text) if text else []
            pieces, end = [], 0
            for start, stop, kind in found:
                pieces += [text[end:start], surrogate(kind, text[start:stop], self.key)]
                end = stop
            written.append("".join([*pieces, text[end:]]) if found else text)
            counts.append(len(found))
        return {self.text_col: pa.array(written, pa.string()), "n_replaced": pa.array(counts, pa.int32())}


def replace_private_data(documents: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace private values in every text and add ``n_replaced``, the number of values replaced.

    ``key`` (up to 64 bytes) chooses the surrogates; whoever has it can undo them, so keep it
    secret. Texts without private values, null and empty ones stay as they are. All other
    columns pass through; one named ``n_replaced`` is replaced.
    """
    columns = [name for name in documents.columns if name != "n_replaced"]
    made = with_columns(documents, f"{text_col} string, n_replaced int", _Replacer(text_col, key), text_col)
    return made.select(*map(column, columns), "n_replaced")


def surrogate_key(spark: SparkSession) -> str:
    """The key in the setting ``spark.feedlake.surrogateKey``, or a new one that nobody knows afterwards."""
    return spark.conf.get("spark.feedlake.surrogateKey", None) or token_hex(32)


def replace_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with surrogates for its private data."""
    return replace_private_data(spark.read.parquet(f"{sf_dir}/documents.parquet"), surrogate_key(spark))
