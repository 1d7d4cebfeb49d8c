"""Tests that pseudonyms are format-preserving, valid, consistent and reversible. All PII and keys are synthetic."""

import hashlib
import ipaddress
import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from flowforest.llm.feistel import ROUNDS, permute
from flowforest.llm.pseudonyms import pseudonymise, restore
from flowforest.runtime import create_small_dataframe
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    physical_plan,
    generate_text,
)

KEY = "made-up key"


def passes_luhn(value: str) -> bool:
    digits = map(int, reversed(re.findall(r"\d", value)))
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def passes_mod_97(value: str) -> bool:
    return (
        int(
            "".join(
                str(int(character, 36))
                for character in (value[4:] + value[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def as_day(value: str) -> datetime:
    return datetime.strptime(
        value,
        "%Y-%m-%d" if "-" in value else "%m/%d/%Y" if "/" in value else "%d.%m.%Y",
    )


VALID_PII_CASES = {
    "email": (
        ["Jo.Doe+7@mail.example.com", "éa_b9@example.org"],
        lambda value: "@" in value,
    ),
    "iban": (["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"], passes_mod_97),
    "card": (
        ["4111111111111111", "5500-0000-0000-0004", "3782 822463 10005"],
        passes_luhn,
    ),
    "ssn": (
        ["123-45-6789", "667-01-0001"],
        re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)").match,
    ),
    "phone": (
        [
            "+1 (613) 555-0142",
            "+1 (017) 555-0113",
            "212.555.0199",
            "+12125550123",
            "+44 20 7946 0958",
        ],
        re.compile(r"\+|[2-9]\d\d.[2-9]").match,
    ),
    "ip": (["192.0.2.44", "10.255.100.9"], ipaddress.ip_address),
    "date": (
        ["2024-02-29", "12/31/2099", "01.01.1900"],
        lambda value: 1900 <= as_day(value).year <= 2099,
    ),
}

PII_LOOKALIKES = [
    *(
        "4111111111111112",
        "0.4111111111111111",
        "ab4111111111111111",
        "DE88 3704 0044 0532 0130 00",
        "666-12-3456",
    ),
    *(
        "123-00-4567",
        "256.1.1.1",
        "1.2.3.4.5",
        "01.2.3.4",
        "2023-02-29",
        "13/13/2020",
        "1850-01-01",
        "(123) 555-0142",
    ),
    *("version 2.0", "@handle", "a@b", "9" * 5000, "a." * 5000, "1 " * 5000),
]


def shape(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", value)))


def pseudonymise_texts(spark, texts, key=KEY) -> list[str]:
    return [
        row.text
        for row in sorted(
            pseudonymise(make_documents(spark, enumerate(texts)), key).collect()
        )
    ]


def feistel(digits: list[int], radices: list[int]) -> list[int]:
    def digest(*parts) -> str:
        return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()

    for round_index in range(ROUNDS):
        fixed_half = digits[1 - round_index % 2 :: 2]
        round_key = digest(
            KEY,
            round_index,
            ",".join(map(str, radices)),
            ",".join(map(str, fixed_half)),
        )
        for i in range(round_index % 2, len(digits), 2):
            digits[i] = (digits[i] + int(digest(round_key, i)[:15], 16)) % radices[i]
    return digits


@pytest.mark.parametrize("radices", [[3, 10, 7], [26]])
def test_feistel_network_permutes_full_domain_and_is_invertible(spark, radices):
    domain = [list(digits) for digits in product(*map(range, radices))]
    expected = [feistel(digits.copy(), radices) for digits in domain]
    permuted = permute(col("digits"), lit(radices), KEY)
    restored = permute(permuted, lit(radices), KEY, backwards=True)
    result_df = create_small_dataframe(spark, zip(domain), "digits array<int>").select(
        permuted, restored
    )
    assert sorted(expected) == domain != expected
    assert_rows(result_df.toDF("image", "back"), zip(expected, domain, strict=True))


def test_replaces_pii_with_valid_values_in_same_format(spark):
    cases = [
        (kind, value)
        for kind, (values, _) in VALID_PII_CASES.items()
        for value in values
    ]
    result_df = pseudonymise(
        make_documents(
            spark, [(n, f"See {value}. End") for n, (_, value) in enumerate(cases)]
        ),
        KEY,
    )
    for (kind, value), row in zip(cases, sorted(result_df.collect()), strict=True):
        ((actual_kind, pseudonym),) = row.replacements
        assert (actual_kind, row.text, row.n_replaced) == (
            kind,
            f"See {pseudonym}. End",
            1,
        )
        assert (
            pseudonym != value
            and shape(pseudonym) == shape(value)
            and VALID_PII_CASES[kind][1](pseudonym)
        )
    assert not re.search("Python|Exchange", physical_plan(result_df))


def test_values_failing_validation_are_unchanged(spark):
    assert pseudonymise_texts(spark, PII_LOOKALIKES) == PII_LOOKALIKES


def test_pseudonyms_are_consistent_across_formats_and_differ_across_keys(spark):
    texts = [
        "4111111111111111",
        "4111 1111 1111 1111",
        "(613) 555-0142",
        "+1 613-555-0142",
    ]
    texts += [
        "jo@example.com",
        "JO@EXAMPLE.COM",
        "2001-09-30",
        "09/30/2001",
        "30.09.2001",
        "2001-09-30T10:00",
    ]
    actual = pseudonymise_texts(spark, texts)
    digits = [re.sub(r"\D", "", text) for text in actual]
    assert (
        digits[0] == digits[1]
        and "1" + digits[2] == digits[3]
        and actual[4].upper() == actual[5]
    )
    assert len(set(map(as_day, actual[6:9]))) == 1 and actual[9] == actual[6] + "T10:00"
    assert not set(actual) & set(
        pseudonymise_texts(spark, texts, "another made-up key")
    )


@pytest.mark.parametrize("layout", ["%d/%m/%Y", "%d-%m-%Y"])
def test_unambiguous_day_first_dates_remain_unambiguous(spark, layout):
    all_days = (date(2000, 1, 1) + timedelta(offset) for offset in range(366))
    days = [day.strftime(layout) for day in all_days if day.day > 12]
    rows = [(1, " ".join([*days, "05-06-2000", "31/04/2000"]))]
    pseudonymised_df = pseudonymise(make_documents(spark, rows), KEY).checkpoint()
    *actual, ambiguous, invalid = pseudonymised_df.first().text.split()
    assert all(
        new != old and datetime.strptime(new, layout).day > 12
        for old, new in zip(days, actual, strict=True)
    )
    assert (
        len(set(actual)) == len(days)
        and ambiguous != "05-06-2000"
        and invalid == "31/04/2000"
    )
    assert_rows(restore(pseudonymised_df, KEY).select("doc_id", "text"), rows)


def test_preserves_format_of_unpadded_and_year_first_dates(spark):
    all_days = [date(2000, 1, 1) + timedelta(offset) for offset in range(366)]
    format_specs = [
        ("Ymd", "-/.", 1),
        ("mdY", "/-", 1),
        ("dmY", "/-", 13),
        ("dmY", ".", 1),
    ]
    formats = {}
    for (order, separators, min_day), day, month_width, day_width in product(
        format_specs, all_days, (1, 2), (1, 2)
    ):
        parts = {
            "Y": str(day.year),
            "m": f"{day.month:0{month_width}}",
            "d": f"{day.day:0{day_width}}",
        }
        for separator in separators if day.day >= min_day else "":
            formats[separator.join(map(parts.get, order))] = separator.join(
                f"%{part}" for part in order
            )
    rows = list(
        enumerate(
            [*formats, "2/30/2000 0.1.1990 2020/13/4 1.2.1850 1.2.1990.4 2020/3-4"]
        )
    )
    pseudonymised_df = pseudonymise(make_documents(spark, rows), KEY).checkpoint()
    *actual, invalid = (row.text for row in sorted(pseudonymised_df.collect()))
    for (old, date_format), new in zip(formats.items(), actual, strict=True):
        assert (
            new != old
            and shape(new) == shape(old)
            and 1900 <= datetime.strptime(new, date_format).year <= 2099
        )
    assert len(set(actual)) == len(formats) and invalid == rows[-1][1]
    pseudonyms = dict(zip(formats, actual, strict=True))
    assert pseudonyms["2000/03/04"].split("/") == pseudonyms["2000-03-04"].split("-")
    assert pseudonyms["2000-3-4"].split("-") == pseudonyms["4.3.2000"].split(".")[::-1]
    assert_rows(restore(pseudonymised_df, KEY).select("doc_id", "text"), rows)


def test_restore_recovers_original_text(spark, generator):
    values = [
        value for examples, _ in VALID_PII_CASES.values() for value in examples
    ] + PII_LOOKALIKES[:-3]
    values += [
        ".".join(str(generator.randrange(256)) for _ in range(4)) for _ in range(40)
    ]
    values += [
        str(date(1900, 1, 1) + timedelta(generator.randrange(73049))) for _ in range(40)
    ]
    values += [
        f"{area:03d}-{area % 99 + 1:02d}-{area:04d}" for area in (1, 664, 665, 667, 899)
    ]
    texts = [
        generator.choice([" ", "\n", ", "]).join(generator.sample(values, 12))
        for _ in range(100)
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (500, generate_text(generator, 100_000) + " 192.0.2.44" * 300),
    ]
    pseudonymised_df = pseudonymise(make_documents(spark, rows), KEY).checkpoint()
    assert pseudonymised_df.filter("doc_id = 500").first().n_replaced == 300
    assert pseudonymised_df.filter(col("text").contains("192.0.2.44")).isEmpty()
    assert_rows(restore(pseudonymised_df, KEY).select("doc_id", "text"), rows)
