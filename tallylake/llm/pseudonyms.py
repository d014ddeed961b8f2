"""Pseudonymize PII in text with keyed, format-preserving encryption.

A valid value is ranked among all values of its format, the rank is encrypted with a Feistel
network, and the result is formatted like the original. The network permutes exactly
``rows * columns`` ranks (scheme FE2 of Bellare et al., "Format-Preserving Encryption", 2009), so
pseudonyms are always valid, collision-free and consistent across documents. No lookup table is
needed: the transformation is a single projection with no shuffle.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    format_string,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring_index,
    translate,
    when,
    zip_with,
)

from tallylake.llm.frames import let, unique_column_name

ROUNDS = 10
KINDS = ("email", "card", "account", "ssn", "phone", "ip", "date")
# Dates are permuted within the 270 * 271 days starting at FIRST_DATE, a range that ends in 2100.
FIRST_DATE = dt.date(1900, 1, 1)
_DATE_GRID = (270, 271)


def pseudonymize(
    docs: DataFrame, key: str, kinds: Collection[str] = KINDS
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add the counts ``n_replaced`` and ``n_<kind>``.

    - ``card``: 13 to 19 digits that start with 2 to 6 and pass the Luhn check. The first digit is
      preserved.
    - ``account``: any other 16 digits, such as a mistyped card. Never mapped to a valid card.
    - ``ssn``: a US social security number with a valid area, group and serial.
    - ``phone``: a North American or international number. The country code is preserved.
    - ``ip``: an IPv4 address.
    - ``date``: a valid ``yyyy-MM-dd``, ``dd.MM.yyyy`` or ``MM/dd/yyyy`` from 1900 to April 2100.
    - ``email``: an email address. Being non-numeric, it is replaced by an irreversible keyed hash.

    A value gets the same pseudonym regardless of its formatting. Invalid values are left unchanged.
    All rows and other columns are preserved, except that existing count columns are overwritten.
    Null text stays null, with counts of 0. A digest of the key appears in the query plan, so treat
    Spark's logs as being as sensitive as the key.
    """
    return _replace(docs, _FormatPreservingCipher.of(key, 1), kinds)


def restore(docs: DataFrame, key: str, kinds: Collection[str] = KINDS) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key, for all kinds except ``email``."""
    return _replace(
        docs,
        _FormatPreservingCipher.of(key, -1),
        [kind for kind in kinds if kind != "email"],
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


@dataclass(frozen=True)
class _FormatPreservingCipher:
    key: str
    direction: int

    @classmethod
    def of(cls, key: str, direction: int) -> _FormatPreservingCipher:
        if not key:
            raise ValueError("Pseudonyms need a key that is not empty")
        return cls(hashlib.sha256(f"pseudonyms|{key}".encode()).hexdigest(), direction)

    def digest(self, *inputs: Column) -> Column:
        return sha2(concat_ws("|", lit(self.key), *inputs), 256)

    def permute(
        self, rank: Column, rows: Column | int, columns: Column | int, tweak: str
    ) -> Column:
        """Permute ``rank`` with Feistel rounds that alternately update its row and column index."""
        rows, columns = lit(rows), lit(columns)

        def make_state(row: Column, column: Column) -> Column:
            return array(row.cast("long"), column.cast("long"))

        def apply_round(state: Column, round_index: Column) -> Column:
            digest = self.digest(
                lit(tweak), rows, columns, round_index, state[1 - round_index % 2]
            )
            offset = conv(digest.substr(1, 15), 16, 10).cast("long") * self.direction
            row_shifted = make_state(pmod(state[0] + offset, rows), state[1])
            column_shifted = make_state(state[0], pmod(state[1] + offset, columns))
            return when(round_index % 2 == 0, row_shifted).otherwise(column_shifted)

        return aggregate(
            lit(list(range(ROUNDS))[:: self.direction]),
            let(rank, lambda rank: make_state(_div(rank, columns), rank % columns)),
            apply_round,
            lambda state: state[0] * columns + state[1],
        )

    def permute_digits(self, digits: Column, tweak: str) -> Column:
        def permute_and_pad(digits: Column) -> Column:
            width = length(digits)
            moduli = [
                F.pow(10, _div(width + extra, 2)).cast("long") for extra in (0, 1)
            ]
            return lpad(
                self.permute(digits.cast("long"), *moduli, tweak), width, lit("0")
            )

        return let(digits, permute_and_pad)


def _interleave(separators: Column, values: Column) -> Column:
    pairs = zip_with(separators, values, lambda sep, value: concat_ws("", sep, value))
    return array_join(pairs, "")


def _transform_digits(value: Column, transform: Callable[[Column], Column]) -> Column:
    """Transform the digits of ``value``, preserving separators. Null if ``transform`` returns null."""
    return let(
        let(regexp_replace(value, r"\D", ""), transform),
        lambda digits: when(
            digits.isNotNull(), _interleave(split(value, r"\d"), split(digits, ""))
        ),
    )


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10


def _pseudonymize_long_number(
    value: Column, cipher: _FormatPreservingCipher, cards: bool
) -> Column:
    """Preserve the first digit and Luhn remainder, so cards and other numbers stay disjoint."""

    def permute_number(digits: Column) -> Column:
        first_digit = digits.substr(1, 1)
        remainder = _luhn_remainder(digits)
        is_card = (remainder == 0) & first_digit.between("2", "6")
        middle = cipher.permute_digits(
            digits.substr(lit(2), length(digits) - 2), "number"
        )

        def append_check_digit(payload: Column) -> Column:
            check_digit = pmod(
                remainder - _luhn_remainder(concat(payload, lit("0"))), 10
            )
            return concat(payload, check_digit.cast("string"))

        matches_kind = is_card if cards else ~is_card & (length(digits) == 16)
        return when(matches_kind, let(concat(first_digit, middle), append_check_digit))

    return _transform_digits(value, permute_number)


def _pseudonymize_ssn(value: Column, cipher: _FormatPreservingCipher) -> Column:
    """Permute within the valid SSNs: area 1-899 except 666, group 1-99 and serial 1-9999."""
    area, group, serial = (split(value, "-")[index].cast("long") for index in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    rank = ((area - 1 - (area > 666).cast("long")) * 99 + group - 1) * 9999 + serial - 1

    def format_ssn(rank: Column) -> Column:
        area = _div(rank, 99 * 9999) + 1
        parts = (
            area + (area >= 666).cast("long"),
            _div(rank, 9999) % 99 + 1,
            rank % 9999 + 1,
        )
        return format_string("%03d-%02d-%04d", *parts)

    return when(is_valid, let(cipher.permute(rank, 898 * 99, 9999, "ssn"), format_ssn))


def _pseudonymize_phone(value: Column, cipher: _FormatPreservingCipher) -> Column:
    # Country codes other than 1 have up to three digits.
    prefix_len = (
        when(value.startswith("+1"), 1).when(value.startswith("+"), 3).otherwise(0)
    )
    return _transform_digits(
        value,
        lambda digits: concat(
            left(digits, prefix_len),
            cipher.permute_digits(substr(digits, prefix_len + 1), "phone"),
        ),
    )


def _pseudonymize_ip(value: Column, cipher: _FormatPreservingCipher) -> Column:
    octets = split(value, r"\.").cast("array<long>")
    rank = aggregate(octets, lit(0).cast("long"), lambda acc, octet: acc * 256 + octet)

    def format_ip(rank: Column) -> Column:
        return concat_ws(
            ".", *[shiftright(rank, bits) % 256 for bits in (24, 16, 8, 0)]
        )

    pseudonym = let(cipher.permute(rank, 1 << 16, 1 << 16, "ip"), format_ip)
    return when(array_max(octets) <= 255, pseudonym)


def _date(value: Column, cipher: _FormatPreservingCipher, layout: str) -> Column:
    fields = [
        value.substr(layout.index(part) + 1, len(part)) for part in ("yyyy", "MM", "dd")
    ]
    rows, columns = _DATE_GRID

    def permute_date(rank: Column) -> Column:
        days = cipher.permute(rank.cast("long"), rows, columns, "date").cast("int")
        iso_date = date_add(lit(FIRST_DATE), days).cast("string")
        template = layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        formatted = regexp_replace(iso_date, r"(\d+)-(\d+)-(\d+)", template)
        return when(rank.between(0, rows * columns - 1), formatted)

    return let(
        datediff(concat_ws("-", *fields).try_cast("date"), lit(FIRST_DATE)),
        permute_date,
    )


def _pseudonymize_email(value: Column, cipher: _FormatPreservingCipher) -> Column:
    address = lower(value)
    mailbox = cipher.digest(lit("mailbox"), address).substr(1, 20)
    domain = cipher.digest(lit("domain"), substring_index(address, "@", -1)).substr(
        1, 12
    )
    # Use only letters so that downstream scans do not mistake the digest for a number or a key.
    letters = translate(
        concat_ws("@", mailbox, domain), "0123456789abcdef", "ghijklmnopqrstuv"
    )
    return concat(letters, lit(".example"))


class _PiiFormat(NamedTuple):
    kind: str
    pattern: str
    pseudonym: Callable[[Column, _FormatPreservingCipher], Column]


_MAILBOX = r"[\p{L}\p{N}._%+-]"
_EMAIL = rf"(?<!{_MAILBOX}){_MAILBOX}++@(?:[\p{{L}}\p{{N}}-]++\.){{1,127}}\p{{L}}{{2,}}"
_LONG_NUMBER = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
_PHONE = (
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+[1-9](?:[ -]?\d){8,14}"
)
_OCTET = r"(?:0|[1-9]\d{0,2})"
_FORMATS = (
    _PiiFormat("email", _EMAIL, _pseudonymize_email),
    _PiiFormat("card", _LONG_NUMBER, partial(_pseudonymize_long_number, cards=True)),
    _PiiFormat(
        "account", _LONG_NUMBER, partial(_pseudonymize_long_number, cards=False)
    ),
    _PiiFormat("ssn", r"\d{3}-\d{2}-\d{4}", _pseudonymize_ssn),
    _PiiFormat("phone", _PHONE, _pseudonymize_phone),
    _PiiFormat("ip", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymize_ip),
    _PiiFormat("date", r"\d{4}-\d\d-\d\d", partial(_date, layout="yyyy-MM-dd")),
    _PiiFormat("date", r"\d\d\.\d\d\.\d{4}", partial(_date, layout="dd.MM.yyyy")),
    _PiiFormat("date", r"\d\d/\d\d/\d{4}", partial(_date, layout="MM/dd/yyyy")),
)
# A number must not be part of a word or of a decimal fraction, but a time of day may follow a date.
_NUMBER_START = r"(?=[\d(+])(?<![\dA-Za-z])(?<!\d\.)"
_NUMBER_END = r"(?:(?![\dA-Za-z]|\.\d)|(?=T\d\d:))"
_NUMBERS = "|".join(
    dict.fromkeys(fmt.pattern for fmt in _FORMATS if fmt.kind != "email")
)
_CANDIDATE = f"{_EMAIL}|{_NUMBER_START}(?:{_NUMBERS}){_NUMBER_END}"


def _replace(
    docs: DataFrame, cipher: _FormatPreservingCipher, kinds: Collection[str]
) -> DataFrame:
    if unknown := set(kinds) - set(KINDS):
        raise ValueError(f"Unknown kinds {sorted(unknown)}; choose from {KINDS}")
    text = col("text")
    matches_col = unique_column_name(docs, "found")

    def tag_with_kind(kind: str | None, value: Column) -> Column:
        tagged = struct(lit(kind).cast("string").alias("kind"), value.alias("value"))
        return when(value.isNotNull(), tagged)

    def replace_match(value: Column) -> Column:
        candidates = [
            when(
                value.rlike(rf"\A(?:{fmt.pattern})\z"),
                let(fmt.pseudonym(value, cipher), partial(tag_with_kind, fmt.kind)),
            )
            for fmt in _FORMATS
            if fmt.kind in kinds
        ]
        return coalesce(*candidates, tag_with_kind(None, value))

    def count_replaced(*selected: str) -> Column:
        return size(
            F.filter(col(matches_col).kind, lambda kind: kind.isin(*selected))
        ).cast("long")

    replacements = F.transform(
        regexp_extract_all(text, lit(_CANDIDATE), 0), replace_match
    )
    rewritten = _interleave(split(text, _CANDIDATE), col(matches_col).value)
    return (
        docs.withColumn(
            matches_col, when(text.rlike(r"[\d@]"), replacements).otherwise(array())
        )
        .withColumns(
            {
                "text": when(size(matches_col) > 0, rewritten).otherwise(text),
                "n_replaced": count_replaced(*KINDS),
                **{
                    f"n_{kind}": count_replaced(kind) for kind in KINDS if kind in kinds
                },
            }
        )
        .drop(matches_col)
    )
