"""Tests that pseudonyms are valid, format-preserving, consistent for equal values and distinct for different values.

All card numbers, addresses and other PII in this module are synthetic.
"""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from foliomark.llm import queries
from foliomark.llm.feistel import permute_number
from foliomark.llm.pseudonyms import pseudonymise, pseudonymise_text
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import documents, evaluate, generate_text

PII_TYPE_BY_VALUE = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "078-05-1120": "ssn",
    "1984-02-29": "date",
    "02/29/1984": "date",
    "29/02/1984": "date",
    "29.02.1984": "date",
    "192.0.2.44": "ip",
    "+1 (316) 555-0121": "phone",
    "316-555-0121": "phone",
    "+44 20 7946 0958": "phone",
    "jo.81@mail7.example.com": "email",
    "JO.81@MAIL7.EXAMPLE.COM": "email",
}


@pytest.fixture(scope="module")
def rewrite(spark):
    expression = pseudonymise_text(F.col("value"), "a test key")
    return lambda texts: evaluate(spark, lambda _: expression, texts)


@pytest.fixture(scope="module")
def pseudonym(rewrite) -> dict[str, str]:
    results = rewrite([f"Seen: {value}, and {value}." for value in PII_TYPE_BY_VALUE])
    for result, pii_type in zip(results, PII_TYPE_BY_VALUE.values(), strict=True):
        first, second = result["replacements"]
        assert first == second and first["kind"] == pii_type
        assert (
            result["text"] == f"Seen: {first['pseudonym']}, and {first['pseudonym']}."
        )
    return {
        value: result["replacements"][0]["pseudonym"]
        for value, result in zip(PII_TYPE_BY_VALUE, results, strict=True)
    }


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def get_format_mask(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", value)))


def test_pseudonyms_differ_from_originals_and_preserve_format(pseudonym):
    assert all(
        new != old and get_format_mask(new) == get_format_mask(old)
        for old, new in pseudonym.items()
    )


def test_pseudonyms_pass_format_validation(pseudonym):
    for old, new in pseudonym.items():
        if PII_TYPE_BY_VALUE[old] == "card":
            assert (
                sum(
                    sum(divmod(int(d) << i % 2, 10))
                    for i, d in enumerate(extract_digits(new)[::-1])
                )
                % 10
                == 0
            )
        if PII_TYPE_BY_VALUE[old] == "iban":
            assert (
                int(
                    "".join(
                        str(int(char, 36))
                        for char in (new[4:] + new[:4]).replace(" ", "")
                    )
                )
                % 97
                == 1
            )
    assert re.fullmatch(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", pseudonym["078-05-1120"]
    )
    assert pseudonym["+44 20 7946 0958"].startswith("+44 ")


def test_pseudonyms_are_consistent_across_formats(pseudonym):
    assert (
        extract_digits(pseudonym["4111 1111 1111 1111"])
        == pseudonym["4111111111111111"]
    )
    assert extract_digits(pseudonym["+1 (316) 555-0121"]) == "1" + extract_digits(
        pseudonym["316-555-0121"]
    )
    assert (
        pseudonym["JO.81@MAIL7.EXAMPLE.COM"].lower()
        == pseudonym["jo.81@mail7.example.com"]
    )
    date_formats = {
        "1984-02-29": "%Y-%m-%d",
        "02/29/1984": "%m/%d/%Y",
        "29/02/1984": "%d/%m/%Y",
        "29.02.1984": "%d.%m.%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonym[value], fmt)
                for value, fmt in date_formats.items()
            }
        )
        == 1
    )


def test_detects_ibans_and_cards_next_to_other_tokens(rewrite):
    values = [
        "BE68 5390 0754 7034",
        "ES91 2100 0418 4502 0005 1332",
        "4111 1111 1111 1111",
        "1984-02-29",
    ]
    templates = [
        "{0} BIC GKCCBEBB",
        "{1} 250 EUR",
        "{0} {3}",
        "since 2023 {2}.",
        "{2} 2023",
        "{2} {3}",
        "{2} {2}",
    ]
    templates += ["May 5, {2}", "5 May {2}"]
    standalone_pseudonyms = [result["text"] for result in rewrite(values)]
    assert not set(standalone_pseudonyms) & set(values)
    results = rewrite([template.format(*values) for template in templates])
    assert [result["text"] for result in results] == [
        template.format(*standalone_pseudonyms) for template in templates
    ]


def test_month_name_and_unpadded_dates_preserve_format_and_map_consistently(rewrite):
    def format_variants(day: date) -> str:
        ordinal_suffix = {
            1: "st",
            2: "nd",
            3: "rd",
            21: "st",
            22: "nd",
            23: "rd",
            31: "st",
        }.get(day.day, "th")
        month_name_dates = f"{day:%B} {day.day}, {day:%Y}; {day.day}{ordinal_suffix} {day:%B %Y}; {day:%b}. {day.day} {day:%Y}"
        return f"{day}; {month_name_dates}; {format(day, '%d-%b-%Y').upper()}; {day.month}/{day.day}/{day.year}"

    dates = [date(1950 + i, 1 + i % 12, 1 + i % 9) for i in range(108)]
    for day, result in zip(
        dates, rewrite(list(map(format_variants, dates))), strict=True
    ):
        assert (
            result["text"]
            == format_variants(date.fromisoformat(result["text"][:10]))
            != format_variants(day)
        )
    non_dates = [
        "February 30, 1984",
        "May 1984",
        "Marchers 7, 1984",
        "13/13/1984",
        "0/0/0000",
        "version 1.2.2019",
    ]
    assert [result["text"] for result in rewrite(non_dates)] == non_dates


def test_pii_stage_updates_n_chars(spark):
    texts = [f"Born May {day}, 1984." for day in range(1, 9)]
    rows = [(text, len(text)) for text in texts] + [(None, 0), ("", None)]
    docs_df = spark.createDataFrame(rows, "text string, n_chars bigint").coalesce(1)
    *date_rows, null_row, empty_row = queries.replace_personal_data(
        spark, docs_df, ""
    ).collect()
    assert all(len(text) == n_chars for text, n_chars in date_rows) and {
        n for _, n in date_rows
    } != {len(texts[0])}
    assert (tuple(null_row), tuple(empty_row)) == ((None, 0), ("", None))


def test_distinct_values_get_distinct_pseudonyms(rewrite):
    dates = [str(date(1999, 1, 1) + timedelta(offset)) for offset in range(1500)]
    assert len(
        {date.fromisoformat(result["text"]) for result in rewrite(dates)}
    ) == len(dates)
    addresses = [
        f"1.2.{third_octet}.{fourth_octet}"
        for third_octet in range(6)
        for fourth_octet in range(256)
    ]
    assert len(
        {ipaddress.IPv4Address(result["text"]) for result in rewrite(addresses)}
    ) == len(addresses)


def test_invalid_and_non_pii_values_are_unchanged(rewrite):
    texts = [
        "4111111111111112",
        "2023-02-29",
        "1850-01-01",
        "666-12-3456",
        "256.1.1.1",
        "1.2.3.4.5",
        "CC BY-NC 4.0.",
    ]
    texts += [
        "DE88370400440532013000",
        "a4111111111111111f",
        "me@localhost",
        generate_text(1),
        "",
        None,
    ]
    assert rewrite(texts) == [{"text": text, "replacements": []} for text in texts]


def test_replaces_pii_at_end_of_long_text(rewrite, pseudonym):
    filler = "a" * 300_000 + " " + "7" * 300_000 + " " + "a." * 100_000 + " "
    (result,) = rewrite([filler + "192.0.2.44 on 1984-02-29T10:00"])
    assert (
        result["text"]
        == f"{filler}{pseudonym['192.0.2.44']} on {pseudonym['1984-02-29']}T10:00"
    )


def test_pseudonymise_preserves_rows_and_columns_and_depends_on_key(spark, pseudonym):
    docs_df = documents(spark, [(1, "192.0.2.44"), (1, "192.0.2.44"), (None, None)])
    result_df = pseudonymise(docs_df, "another key")
    null_row, first, second = collect_sorted_rows(result_df, "doc_id", "text")
    assert (
        null_row == (None, None)
        and first == second
        and first[1] not in ("192.0.2.44", pseudonym["192.0.2.44"])
    )
    assert collect_sorted_rows(result_df.drop("text")) == collect_sorted_rows(
        docs_df.drop("text")
    )
    assert result_df.limit(0).collect() == []


def test_permute_number_is_bijective_for_any_domain_size(spark):
    sizes_df = spark.createDataFrame(
        [(size,) for size in (1, 2, 3, 5, 17, 64, 1001)], "size bigint"
    )
    numbers = F.sequence(F.lit(0), F.col("size") - 1)
    permuted = F.transform(
        numbers, lambda number: permute_number(number, F.col("size"), F.lit("key"))
    )
    for size, permutation in sizes_df.select("size", permuted).collect():
        assert sorted(permutation) == list(range(size))
        assert size < 17 or permutation != sorted(permutation)
