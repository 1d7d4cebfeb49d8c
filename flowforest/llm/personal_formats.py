"""PII formats: detection patterns, validators and format-preserving rewrites.

A rewrite encodes the value as mixed-radix digits that span exactly the valid values of its format, applies a
permutation, and decodes the result. Separators, case and length are always preserved.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    concat,
    concat_ws,
    date_add,
    datediff,
    dayofmonth,
    element_at,
    floor,
    format_string,
    get,
    instr,
    lit,
    month,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from flowforest.llm.columns import indices, let, replace_matches

Permutation = Callable[[Column, Column], Column]

# The years 1900 through 2099 contain exactly 17 * 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DAY_RADICES = [17, 4297]

# Even with a one-digit day and month, 22% of cycle-walking steps succeed, so the chance of needing more is below 1e-25.
_CYCLE_WALK_STEPS = 232

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    27: "FR|GR|IT",
    28: "HU|PL",
}

_ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase


@dataclass(frozen=True)
class PiiFormat:
    """One text format for a ``kind`` of PII. ``rewrite`` is applied only to valid matches of ``pattern``.

    A match lies within a single line and contains a match of ``clue``, a much cheaper prefilter regex.
    """

    kind: str
    pattern: str
    rewrite: Callable[[Column, Permutation], Column]
    is_valid: Callable[[Column], Column] = lambda _: lit(True)
    clue: str = "[0-9@]"


def _with_boundaries(pattern: str, may_precede: str = "") -> str:
    """Wrap ``pattern`` in lookarounds so it can't match inside a longer word, number or dotted sequence."""
    allowed_suffix = f"|(?={may_precede})" if may_precede else ""
    return rf"(?<![0-9A-Za-z])(?<!\d[.-])(?:{pattern})(?:(?![0-9A-Za-z])(?![.-]\d){allowed_suffix})"


def _extract_numbers(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _permute_in_ranges(
    numbers: Column, lower_bounds: Column, radices: Column, permute: Permutation
) -> Column:
    """Apply ``permute`` to ``numbers``, keeping each within ``[lower_bound, lower_bound + radix)``."""
    permuted = permute(
        zip_with(numbers, lower_bounds, lambda number, low: number - low), radices
    )
    return zip_with(permuted, lower_bounds, lambda number, low: number + low)


def _permute_alphanumeric(value: Column, permute: Permutation) -> Column:
    """Permute the ASCII digits and letters. Values that differ only in case or separators map consistently."""

    def permute_codes(codes: Column) -> Column:
        lower_bounds = transform(
            codes, lambda code: when(code < 10, 0).when(code < 36, 10).otherwise(36)
        )
        radices = transform(codes, lambda code: when(code < 10, 10).otherwise(26))
        return _permute_in_ranges(codes, lower_bounds, radices, permute)

    characters = regexp_extract_all(value, lit("[0-9A-Za-z]"), 0)
    codes = let(
        transform(characters, lambda character: instr(lit(_ALPHABET), character) - 1),
        permute_codes,
    )
    return replace_matches(
        value,
        "[0-9A-Za-z]",
        transform(codes, lambda code: substring(lit(_ALPHABET), code + 1, 1)),
    )


def _substring_from(value: Column, position: int) -> Column:
    return substr(value, lit(position))


def _rewrite_email(value: Column, permute: Permutation) -> Column:
    """Pseudonymise the local part of an email address, preserving the domain."""
    return concat_ws(
        "@",
        _permute_alphanumeric(substring_index(value, "@", 1), permute),
        substring_index(value, "@", -1),
    )


def _luhn_remainder(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        aggregate(
            transform(reverse(_extract_numbers(value, r"\d")), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def _rewrite_card_number(value: Column, permute: Permutation) -> Column:
    """Pseudonymise a card number, preserving the leading industry digit and recomputing the Luhn check digit."""
    body = concat(
        substring(value, 1, 1),
        _permute_alphanumeric(substring(value, 2, F.length(value) - 2), permute),
    )
    return let(
        body,
        lambda digits: concat_ws(
            "", digits, pmod(-_luhn_remainder(concat(digits, lit("0"))), lit(10))
        ),
    )


def _iban_remainder(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = instr(lit(_ALPHABET), character) - 1
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = concat(_substring_from(value, 5), substring(value, 1, 4))
    return aggregate(
        regexp_extract_all(rotated, lit(r"\w"), 0), lit(0), update_remainder
    )


def _rewrite_iban(value: Column, permute: Permutation) -> Column:
    """Pseudonymise an IBAN, preserving the country code and recomputing the check digits."""
    country = substring(value, 1, 2)

    def build_iban(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
        return format_string("%s%02d%s", country, check_digits, account)

    return let(_permute_alphanumeric(_substring_from(value, 5), permute), build_iban)


def _rewrite_north_american_phone(value: Column, permute: Permutation) -> Column:
    """Pseudonymise a NANP number, preserving whether its area code and exchange are assignable (start with 2-9)."""
    digits = _extract_numbers(value, r"\d")
    national_digits = F.slice(digits, -10, 10)

    def map_digits(default: int, unassigned: int, assigned: int) -> Column:
        def choose_value(digit: Column, index: Column) -> Column:
            return (
                when(~index.isin(0, 3), default)
                .when(digit < 2, unassigned)
                .otherwise(assigned)
            )

        return transform(national_digits, choose_value)

    permuted = _permute_in_ranges(
        national_digits, map_digits(0, 0, 2), map_digits(10, 2, 8), permute
    )
    return replace_matches(
        value, r"\d", concat(F.slice(digits, 1, size(digits) - 10), permuted)
    )


def _rewrite_international_phone(value: Column, permute: Permutation) -> Column:
    """Pseudonymise a phone number, preserving the first three digits, which contain the country code."""
    prefix, rest = (
        regexp_extract(value, r"((?:\D*\d){3})(.*)", group) for group in (1, 2)
    )
    return concat(prefix, _permute_alphanumeric(rest, permute))


def _rewrite_ssn(value: Column, permute: Permutation) -> Column:
    """Pseudonymise an SSN, keeping every part nonzero and the area number at most 899 and never 666."""

    def shift_area(parts: Column, offset: int) -> Column:
        return transform(
            parts,
            lambda part, index: when(
                (index == 0) & (part >= 666), part + offset
            ).otherwise(part),
        )

    permuted = _permute_in_ranges(
        shift_area(_extract_numbers(value, r"\d+"), -1),
        lit([1, 1, 1]),
        lit([898, 99, 9999]),
        permute,
    )
    return let(
        shift_area(permuted, 1),
        lambda parts: format_string("%03d-%02d-%04d", parts[0], parts[1], parts[2]),
    )


def _rewrite_ip_address(value: Column, permute: Permutation) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""

    def select_by_width(choices: list[int]) -> Column:
        return transform(
            split(value, r"\."), lambda octet: element_at(lit(choices), F.length(octet))
        )

    octets = _permute_in_ranges(
        _extract_numbers(value, r"\d+"),
        select_by_width([0, 10, 100]),
        select_by_width([10, 90, 156]),
        permute,
    )
    return replace_matches(value, r"\d+", octets)


def _build_date_format(order: str, separators: str, from_day: int = 1) -> PiiFormat:
    """Build a date format with year, month and day in the given ``order``.

    A date gets the same pseudonym in every format, except those that cover only some dates: a one-digit day or
    month, or a field order that is unambiguous only when the day of the month is at least ``from_day``. These use
    cycle walking, permuting until the result fits the format, so it keeps its length and parses in the same order.
    """

    def parse_date(value: Column) -> Column:
        parts = split(value, r"\D")
        return concat_ws(
            "-", *(get(parts, order.index(part)) for part in "ymd")
        ).try_cast("date")

    def is_in_range(day: Column) -> Column:
        return day.between(_FIRST_DAY, _LAST_DAY) & (dayofmonth(day) >= from_day)

    def permute_date(original: Column, widths: Column, permute: Permutation) -> Column:
        width = {part: widths[index] for index, part in enumerate(order)}

        def cycle_walk(day: Column, step: Column) -> Column:
            fits_widths = ((width["m"] > 1) | (month(day) < 10)) & (
                (width["d"] > 1) | (dayofmonth(day) < 10)
            )
            return when((step > 0) & is_in_range(day) & fits_widths, day).otherwise(
                _permute_day(day, permute)
            )

        parts = split(
            aggregate(indices(lit(_CYCLE_WALK_STEPS)), original, cycle_walk).cast(
                "string"
            ),
            "-",
        )
        return let(
            parts,
            lambda ymd: array(
                *(substr(ymd["ymd".index(part)], -width[part]) for part in order)
            ),
        )

    def rewrite(value: Column, permute: Permutation) -> Column:
        field_widths = transform(split(value, r"\D"), lambda part: F.length(part))
        return replace_matches(
            value,
            r"\d+",
            let(
                field_widths,
                lambda widths: permute_date(parse_date(value), widths, permute),
            ),
        )

    field_patterns = [r"(?:19|20)\d\d" if part == "y" else r"\d\d?" for part in order]
    patterns = (f"[{separator}]".join(field_patterns) for separator in separators)
    return PiiFormat(
        "date",
        _with_boundaries("|".join(patterns), may_precede=r"T\d"),
        rewrite,
        lambda v: is_in_range(parse_date(v)),
    )


def _permute_day(day: Column, permute: Permutation) -> Column:
    day_offset = datediff(day, lit(_FIRST_DAY))
    radix = _DAY_RADICES[1]
    permuted = permute(
        array(floor(day_offset / radix).cast("int"), day_offset % radix),
        lit(_DAY_RADICES),
    )
    return let(
        permuted,
        lambda digits: date_add(lit(_FIRST_DAY), digits[0] * radix + digits[1]),
    )


_LOCAL_PART = r"[\p{L}\d._%+-]"
_DOMAIN = r"(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,63}"
_PHONE_WITH_COUNTRY = r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
_NATIONAL_PHONE = r"(?:1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}"
_OCTET = r"(?:0|[1-9]\d{0,2})"
_IBANS = "|".join(
    rf"(?:{codes})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES.items()
)

STANDARD_FORMATS = (
    PiiFormat(
        "email", rf"(?<!{_LOCAL_PART}){_LOCAL_PART}{{1,64}}+@{_DOMAIN}", _rewrite_email
    ),
    PiiFormat(
        "iban",
        _with_boundaries(_IBANS),
        _rewrite_iban,
        lambda value: (_iban_remainder(value) == 1)
        & substring(value, 3, 2).between("02", "98"),
    ),
    PiiFormat(
        "card",
        _with_boundaries(
            r"\d{14,19}|4\d{12}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _rewrite_card_number,
        lambda value: _luhn_remainder(value) == 0,
    ),
    PiiFormat(
        "ssn",
        _with_boundaries(r"\d{3}-\d\d-\d{4}"),
        _rewrite_ssn,
        lambda v: ~v.rlike("^(000|666|9)|-00-|-0000"),
    ),
    PiiFormat(
        "phone",
        _with_boundaries(f"{_PHONE_WITH_COUNTRY}|{_NATIONAL_PHONE}"),
        _rewrite_north_american_phone,
    ),
    PiiFormat(
        "phone",
        _with_boundaries(r"\+[2-9](?:[ -]?\d){7,14}"),
        _rewrite_international_phone,
    ),
    PiiFormat(
        "ip",
        _with_boundaries(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        _rewrite_ip_address,
        lambda value: array_max(_extract_numbers(value, r"\d+")) <= 255,
    ),
    _build_date_format("ymd", "-/."),
    _build_date_format("mdy", "/-"),
    _build_date_format("dmy", "/-", from_day=13),
    _build_date_format("dmy", "."),
)
