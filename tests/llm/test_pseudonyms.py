"""All numbers, addresses and keys in this module are synthetic test data or published examples."""

import re
import unicodedata
from datetime import date, datetime
from random import Random

import pytest

from pulsegrid.llm import queries
from pulsegrid.llm.pseudonyms import (
    PII_TYPES,
    FeistelCipher,
    Span,
    luhn_check_digit,
    pseudonymize,
    reidentify,
    rewrite_text,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    generate_long_text,
)

KEY = b"test key"
FORWARD = FeistelCipher(KEY)
BACKWARD = FeistelCipher(KEY, inverse=True)

DATES_IN_NARROW_FORMS = {
    "31/12/1999": "%d/%m/%Y",
    "25-03-1984": "%d-%m-%Y",
    "7/4/1976": "%m/%d/%Y",
    "4.11.1976": "%d.%m.%Y",
    "2001/9/9": "%Y/%m/%d",
    "4 July 1976": "%d %B %Y",
    "09-May-2003": "%d-%b-%Y",
    "September 1, 1939": "%B %d, %Y",
    "Feb 29 2024": "%b %d %Y",
}
VALID_PII = {
    "card": ["4111111111111111", "5555 5555 5555 4444", "3782-822463-10005"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "phone": ["+1 (877) 555-0142", "212-555-0199", "+12125550199"],
    "world_phone": ["+44 20 7946 0958", "+4915112345678"],
    "ssn": ["078-05-1120"],
    "ipv4": ["192.0.2.17", "203.0.113.255"],
    "date": [
        "2024-02-29",
        "31.12.1999",
        "07/04/1976",
        "2001/09/09",
        "1850-01-01",
        "9999-12-31",
    ],
    "email": ["Jane.Doe+7@mail.example.org", "été.12@example.com"],
}
INVALID_PII = "4111111111111112 DE00370400440532013000 666-12-3456 300.1.2.3 1.2.3.4.5 2023-02-29 123-555-0100 v4.0 +44 1"


def shape(text: str) -> list:
    return [
        (unicodedata.category(char), char.isascii()) if char.isalnum() else char
        for char in text
    ]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 256, 1000])
def test_feistel_cipher_permutes_any_range(size):
    ciphertexts = [FORWARD.permute(number, size, "tweak") for number in range(size)]
    assert (
        sorted(ciphertexts)
        == [BACKWARD.permute(ciphertext, size, "tweak") for ciphertext in ciphertexts]
        == list(range(size))
    )
    assert size == 1 or all(
        ciphertext != number for number, ciphertext in enumerate(ciphertexts)
    )


@pytest.mark.parametrize(
    ("kind", "value"),
    [(kind, value) for kind in VALID_PII for value in VALID_PII[kind]],
)
def test_pseudonym_is_format_preserving_valid_and_key_dependent(kind, value):
    text = f"né ({value})."
    pseudonymized, spans = rewrite_text(text, FORWARD)
    assert [span[:3] for span in spans] == [(kind, 4, len(value))] and shape(
        pseudonymized
    ) == shape(text)
    assert (
        len({text, pseudonymized, rewrite_text(text, FeistelCipher(b"other key"))[0]})
        == 3
    )
    assert rewrite_text(pseudonymized, BACKWARD) == (text, spans)


def test_invalid_values_are_unchanged():
    assert rewrite_text(INVALID_PII, FORWARD) == (INVALID_PII, [])


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym_digits(value: str) -> str:
        return re.sub(r"\D", "", rewrite_text(value, FORWARD)[0])

    assert get_pseudonym_digits("4111 1111 1111 1111") == get_pseudonym_digits(
        "4111111111111111"
    )
    assert get_pseudonym_digits("+1 (212) 555-0199")[1:] == get_pseudonym_digits(
        "212.555.0199"
    )
    pseudonym_date = date.fromisoformat(
        rewrite_text("1999-12-31T23:59", FORWARD)[0][:10]
    )
    assert (
        rewrite_text("31.12.1999 12/31/1999", FORWARD)[0]
        == f"{pseudonym_date:%d.%m.%Y %m/%d/%Y}"
    )


@pytest.mark.parametrize(("value", "form"), DATES_IN_NARROW_FORMS.items())
def test_date_maps_to_same_pseudonym_in_every_format(value, form):
    pseudonymized, spans = rewrite_text(value, FORWARD)
    iso_pseudonym = rewrite_text(f"{datetime.strptime(value, form):%Y-%m-%d}", FORWARD)[
        0
    ]
    assert (
        datetime.strptime(pseudonymized, form)
        == datetime.fromisoformat(iso_pseudonym)
        != datetime.strptime(value, form)
    )
    assert rewrite_text(pseudonymized, BACKWARD, spans)[0] == value


def test_unpadded_date_pseudonyms_do_not_collide():
    dates = {
        f"{day} August {year}" for day in range(1, 10) for year in range(1800, 2200, 2)
    }
    assert len({rewrite_text(value, FORWARD)[0] for value in dates}) == len(dates)


@pytest.mark.parametrize(
    ("before", "value", "after"),
    [
        ("exp 12/2026 ", "4111 1111 1111 1111", ""),
        ("", "BE68 5390 0754 7034", " 100 EUR"),
        ("call ", "+44 20 7946 0958", " 2024"),
        ("卡号", "4111111111111111", "是"),
    ],
)
def test_adjacent_text_does_not_prevent_pii_detection(before, value, after):
    assert (
        rewrite_text(before + value + after, FORWARD)[0]
        == before + rewrite_text(value, FORWARD)[0] + after
    )


def test_every_valid_pii_substring_overlaps_a_replaced_span():
    rng = Random(15)
    noise = ["12", "2026", "100", "7", "EUR", "May", *INVALID_PII.split()]
    pii_pattern = re.compile("|".join(pattern for pattern, _ in PII_TYPES.values()))
    for _ in range(300):
        tokens = [
            rng.choice(rng.choice([noise, sum(VALID_PII.values(), [])]))
            for _ in range(5)
        ]
        text = "".join(token + rng.choice("   号") for token in tokens)
        pseudonymized, spans = rewrite_text(text, FORWARD)
        restored, original_spans = rewrite_text(pseudonymized, BACKWARD, spans)
        assert restored == text
        boundaries = [
            -1,
            *(position for position, char in enumerate(text) if char in " 号"),
        ]
        for start, end in (
            (left + 1, right)
            for left in boundaries
            for right in boundaries
            if left < right
        ):
            value = text[start:end]
            if (
                pii_pattern.fullmatch(value)
                and (isolated_result := rewrite_text(value, FORWARD))[1][:1]
            ):
                is_valid = isolated_result[1][0].length == len(isolated_result[0])
                assert not is_valid or any(
                    span.start < end and start < sum(span[1:3])
                    for span in original_spans
                )


def test_invalid_dates_are_unchanged_and_card_after_month_name_is_detected():
    invalid_dates = "31/13/1999, 31 June 2020, May 0, 2020"
    assert rewrite_text(invalid_dates, FORWARD) == (invalid_dates, [])
    assert rewrite_text("May 5 4111 1111 1111 1111", FORWARD)[1] == [
        Span("card", 6, 19)
    ]


def test_card_pseudonyms_do_not_collide():
    cards = [
        (payload := f"40000000000{i:04d}") + luhn_check_digit(payload)
        for i in range(500)
    ]
    assert len({rewrite_text(card, FORWARD)[0] for card in cards} - set(cards)) == 500


def test_edge_case_rows_round_trip(spark):
    values = sum(VALID_PII.values(), list(DATES_IN_NARROW_FORMS))
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                INVALID_PII,
                " and ".join(Random(16).choices(values, k=500)),
                "1" * 50_000 + "@",
            ]
        )
    ]
    rows += [
        (None, values[0]),
        *[(99, values[0])] * 2,
        (100, f"{generate_long_text(Random(1))} {values[0]}"),
    ]
    pseudonymized_df = pseudonymize(documents(spark, rows), KEY)
    counts = row_multiset(
        pseudonymized_df.where("n_replaced > 0").select("doc_id", "n_replaced")
    )
    assert counts == {(8, 500): 1, (None, 1): 1, (99, 1): 2, (100, 1): 1}
    assert row_multiset(
        reidentify(pseudonymized_df, KEY).select("doc_id", "text")
    ) == row_multiset(rows)
    assert pseudonymize(documents(spark, []), KEY).collect() == []


def test_replaces_all_pii_in_fixture_data(spark, medium_dir, given_rows):
    pii_pattern = re.compile(
        r"\S+@\S+|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    pseudonymized_by_id = dict(
        queries.pseudonymized_texts(spark, medium_dir)
        .select("doc_id", "text")
        .collect()
    )
    for doc_id, text in given_rows(medium_dir, "documents", "doc_id", "text"):
        pii_values = [
            match
            for match in pii_pattern.findall(text)
            if not match.isdigit() or luhn_check_digit(match[:-1]) == match[-1]
        ]
        assert not any(value in pseudonymized_by_id[doc_id] for value in pii_values)
        assert pii_values or pseudonymized_by_id[doc_id] == text
