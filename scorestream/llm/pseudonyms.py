"""Format-preserving pseudonyms for personal data in texts.

Card and account numbers, identity numbers, phone numbers, network addresses,
dates and mail addresses are checked first (checksums, ranges, the calendar),
then permuted within all valid values of their own format by a Feistel network
under a secret key. The same value gets the same pseudonym in every document,
so records stay linked, and only the key's owner can undo it. What fails its
check is no personal data and stays as it is.
"""

from __future__ import annotations

import datetime as dt
import re
import secrets
from collections.abc import Callable, Iterator
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from scorestream.llm.arrow import add_text_columns
from scorestream.sources.tables import read_table

#: Session setting that holds the secret key, at least 16 characters.
KEY_SETTING = "spark.scorestream.pseudonym.key"
ROUNDS = 8
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # up to 2099-12-31

PERSONAL = re.compile(
    r"""
    (?P<mail>(?<![\w.+-])[\w.+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}(?![\w-]))
    |(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w))
    |(?P<address>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d))
    |(?P<day>(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})(?![\w/-]|\.\d))
    |(?P<identity>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
    |(?P<phone>(?<![\w+])\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{2,4}){2,5}(?!\w)
        |(?<![\w(+-])(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-]))
    |(?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-]))
    """,
    re.VERBOSE,
)
#: Without any of these a text holds nothing to replace.
TELLTALE = re.compile(r"[0-9@]")


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of ``range(size)``, another one for each ``kind``.

    The network works on an even number of bits; a result outside the range
    goes through it again until it falls inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width = (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for number in range(ROUNDS):
            block = bytes([number]) + right.to_bytes(width, "big")
            digest = blake2b(block, key=key, person=kind.encode()[:16], digest_size=max(8, width)).digest()
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def _permute_characters(text: str, key: bytes, kind: str, allowed: Callable[[str], bool] = lambda text: True) -> str:
    """Permute digits among digits and letters among letters of their case; all else stays."""
    sets = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    alphabet = [next((s for s in sets if char in s), char) for char in text]
    value, size = 0, 1
    for char, letters in zip(text, alphabet):
        value, size = value * len(letters) + letters.index(char), size * len(letters)
    shape = f"{kind}{size % 999_983}"
    while True:
        value = permute(value, size, key, shape) if size > 1 else value
        rest, result = value, []
        for letters in reversed(alphabet):
            rest, at = divmod(rest, len(letters))
            result.append(letters[at])
        found = "".join(reversed(result))
        if allowed(found):
            return found


def _put_back(digits: str, text: str) -> str:
    """The separators of ``text`` around other digits or letters."""
    left = iter(digits)
    return "".join(next(left) if char.isalnum() else char for char in text)


def _luhn_digit(body: str) -> str:
    doubled = [int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(body))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _card(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    if _luhn_digit(digits[:-1]) != digits[-1] or not digits.strip("0"):
        return text
    body = _permute_characters(digits[:-1], key, "card")
    return _put_back(body + _luhn_digit(body), text)


def _iban(text: str, key: bytes) -> str:
    plain = text.replace(" ", "")

    def remainder(country: str, check: str, account: str) -> int:
        return int("".join(str(int(char, 36)) for char in account + country + check)) % 97

    if not 15 <= len(plain) <= 34 or not re.match(r"[A-Z]{2}\d\d", plain) or remainder(plain[:2], plain[2:4], plain[4:]) != 1:
        return text
    account = _permute_characters(plain[4:], key, "iban")
    return _put_back(f"{plain[:2]}{98 - remainder(plain[:2], '00', account):02d}{account}", text)


def _address(text: str, key: bytes) -> str:
    parts = [int(part) for part in text.split(".")]
    if max(parts) > 255:
        return text
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address").to_bytes(4, "big")))


def _day(text: str, key: bytes) -> str:
    mark = next(char for char in text if not char.isdigit())
    parts = [int(part) for part in re.split(r"\D", text)]
    # Dots put the day first, slashes the month, unless only the other order is a date.
    orders = {"-": ["ymd"], ".": ["dmy", "mdy"], "/": ["mdy", "dmy"]}[mark]
    for order in orders:
        named = dict(zip(order, parts))
        try:
            number = dt.date(named["y"], named["m"], named["d"]).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if not 0 <= number < DAYS:
            continue
        other = dt.date.fromordinal(FIRST_DAY + permute(number, DAYS, key, "day"))
        fields = {"y": f"{other.year:04d}", "m": f"{other.month:02d}", "d": f"{other.day:02d}"}
        return mark.join(fields[name] for name in order)
    return text


def _identity(text: str, key: bytes) -> str:
    def valid(number: str) -> bool:
        return number[:3] not in ("000", "666") and number[0] != "9" and number[4:6] != "00" and number[7:] != "0000"

    return _permute_characters(text, key, "identity", valid) if valid(text) else text


def _phone(text: str, key: bytes) -> str:
    country = re.match(r"\+\d{1,3}(?=\D)|\+\d|", text).group()
    if not 8 <= sum(char.isdigit() for char in text) <= 15:
        return text
    return country + _permute_characters(text[len(country) :], key, "phone")


def _mail(text: str, key: bytes) -> str:
    name, _, domain = text.rpartition("@")
    return f"{_permute_characters(name, key, 'mail')}@{domain}"


REPLACE = {
    "mail": _mail,
    "iban": _iban,
    "address": _address,
    "day": _day,
    "identity": _identity,
    "phone": _phone,
    "card": _card,
}


def _runs(text: str, kind: str) -> Iterator[tuple[int, int]]:
    """Parts of a match between its separators that may be the number itself, the longest from each start first.

    A card's digits stand in groups of four to eight, but for the last one;
    other splits would make cards out of most rows of small numbers.
    """
    groups = [group.span() for group in re.finditer(r"[A-Z0-9]+", text)]
    for first, (start, _) in enumerate(groups):
        for last in range(len(groups) - 1, first - 1, -1):
            end = groups[last][1]
            size = sum(b - a for a, b in groups[first : last + 1])
            if kind == "card" and (not 13 <= size <= 19 or any(not 4 <= b - a <= 8 for a, b in groups[first:last])):
                continue
            yield start, end


def _replace_within(text: str, kind: str, key: bytes, again: bool) -> tuple[str, int, bool]:
    """What a match becomes, how much of it is settled, and whether a value was replaced.

    The patterns of cards, accounts and phones may take in a neighbouring number
    or word. The search goes on behind the valid part or, without one, behind the
    first group, as the next number may begin there. ``again`` says that the
    match begins inside an earlier one that wasn't valid.
    """
    if kind not in ("card", "iban") or not again:
        other = REPLACE[kind](text, key)
        if other != text or kind not in ("card", "iban", "phone"):
            return other, len(text), other != text
    for start, end in _runs(text, kind) if kind != "phone" else ():
        other = REPLACE[kind](text[start:end], key)
        if other != text[start:end]:
            return text[:start] + other, end, True
    settled = re.search(r"[A-Z0-9]+", text).end()
    return text[:settled], settled, False


def pseudonymise(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with every valid value replaced, and how many there were."""
    if not text or not TELLTALE.search(text):
        return text, 0
    replaced, done, tried, result = 0, 0, 0, []
    while match := PERSONAL.search(text, done):
        other, settled, valid = _replace_within(match.group(), match.lastgroup, key, match.start() < tried)
        result += [text[done : match.start()], other]
        done = match.start() + settled
        replaced += valid
        tried = tried if valid or match.start() < tried else match.end()
    return "".join([*result, text[done:]]), replaced


def pseudonymise_documents(docs: DataFrame, key: bytes, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """Rewrite ``text`` with pseudonyms and append the number of replaced values.

    Every row stays; null and empty texts stay as they are, with a count of 0.
    A column already named like the count is replaced.
    """
    added = StructType([StructField(text, StringType()), StructField(count, IntegerType())])
    order = [name for name in docs.columns if name.lower() != count.lower()] + [count]
    return add_text_columns(docs, text, added, lambda texts: list(zip(*(pseudonymise(t, key) for t in texts)))).select(order)


def session_key(spark: SparkSession) -> bytes:
    """The key in ``spark.scorestream.pseudonym.key``; if unset, a new one, which links values within this run only."""
    key = spark.conf.get(KEY_SETTING, None)
    if key is None:
        return secrets.token_bytes(32)
    if len(key) < 16:
        raise ValueError(f"{KEY_SETTING} needs at least 16 characters")
    return blake2b(key.encode(), digest_size=32).digest()


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise_documents(docs, session_key(spark))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents, their texts free of real personal data.

    ``n_chars`` is kept up to date, since some formats vary in length.
    """
    replaced = pseudonymise_documents(docs, session_key(spark), count="_replaced")
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced.select(docs.columns)
