"""Tests for format-preserving pseudonymisation. All identifiers, credentials and keys here are fake."""

import random
import re
from datetime import date
from ipaddress import ip_address

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gatehouse.llm.feistel import FeistelPermutation
from gatehouse.llm.identifiers import (
    FIRST_DAY,
    LAST_DAY,
    iban_check_digits,
    luhn_check_digit,
)
from gatehouse.llm.pseudonyms import pseudonymise, replace_identifiers, restore
from gatehouse.llm.queries import (
    PSEUDONYM_KEY_CONF,
    get_pseudonym_key,
    pseudonymised_documents,
)
from gatehouse.llm.tables import read_corpus
from gatehouse.session import session_settings
from tests.builders import collect_sorted_rows
from tests.llm.corpus import create_documents_df, text

KEY = b"made-up key"
CARD_NUMBER = "4111 1111 1111 1111"
# Fake test credential, like the other access keys below.
ACCESS_KEY = "AKIA" + "MADEUPFORTHETEST"


def hide(value: str, key: bytes = KEY) -> str:
    return replace_identifiers(value, FeistelPermutation(key))[0]


def depseudonymise(value: str) -> str:
    return replace_identifiers(value, FeistelPermutation(KEY, reverse=True))[0]


@pytest.mark.parametrize("size", [2, 3, 10, 257, 1000])
def test_permutation_has_no_fixed_points_and_is_invertible(size):
    permuted = [
        FeistelPermutation(KEY).of_number(value, size, "test") for value in range(size)
    ]
    assert sorted(permuted) == list(range(size)) and all(
        new != old for old, new in enumerate(permuted)
    )
    assert [
        FeistelPermutation(KEY, reverse=True).of_number(value, size, "test")
        for value in permuted
    ] == list(range(size))


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("card", CARD_NUMBER),
        ("card", "378282246310005"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("iban", "DE89370400440532013000"),
        ("ssn", "123-45-6789"),
        ("nino", "AB123456C"),
        ("nino", "ab123456c"),
        ("phone", "415 555 2671"),
        ("phone", "+1 (017) 555-7713"),
        ("phone", "+44 7700 900123"),
        ("phone", "07700 900123"),
        ("ip_address", "192.0.2.17"),
        ("ip_address", "2001:DB8::8a2e:0370:7334"),
        ("date", "3/4/1990"),
        ("date", "1999-12-31"),
        ("date", "29.02.2000"),
        ("date", "12/25/1980"),
        ("email", "robin.42@mail7.example.com"),
        ("email", "Ирина@example.com"),
        ("email", "ΕΛΕΝΗ@example.com"),
        ("email", "Éü@example.com"),
        ("secret", 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'),
        ("secret", "API_KEY: made_Up-0123456789xyz"),
        ("secret", f"password={ACCESS_KEY}-and-1-more"),
        pytest.param("secret", "token=" + "madeUp12" * 2500, id="long secret"),
        pytest.param("email", "made.up" * 300 + "@example.com", id="long mailbox"),
        pytest.param("access_key", "sk_test_" + "madeUp12" * 250, id="long key"),
        ("access_key", ACCESS_KEY),
        ("access_key", "ghp_" + "madeUp123" * 4),
        ("access_key", "sk_test_" + "madeUp12" * 3),
        ("access_key", "xoxb-" + "-".join(["000madeUp"] * 3)),
    ],
)
def test_pseudonym_is_format_preserving_valid_and_reversible(kind, value):
    sentence = f"See ({value})!! Next."
    pseudonymised, counts = replace_identifiers(sentence, FeistelPermutation(KEY))
    assert (
        counts
        == {kind: 1}
        == replace_identifiers(pseudonymised, FeistelPermutation(KEY))[1]
    )
    assert value not in pseudonymised and re.sub(r"\w", "x", pseudonymised) == re.sub(
        r"\w", "x", sentence
    )
    assert (
        depseudonymise(pseudonymised) == sentence
        and hide(sentence, b"another key") != pseudonymised
    )


def test_invalid_identifiers_are_unchanged():
    non_identifiers = "4111111111111112, 300.1.1.1, 1.2.3.4.5, 2023-02-29, 666-12-3456, v2.0, 1,250.50, GB00WEST12345698765432"
    non_identifiers += (
        f", ASIA, {ACCESS_KEY[:-1]}, {ACCESS_KEY}S, X{ACCESS_KEY}, ghp_short"
    )
    assert hide(non_identifiers) == non_identifiers


def test_access_key_pseudonym_keeps_prefix_and_is_consistent_with_or_without_label(
    spark,
):
    pseudonym = hide(ACCESS_KEY)
    assert re.fullmatch("AKIA[A-Z]{16}", pseudonym) and pseudonym != ACCESS_KEY
    key_with_digit = ACCESS_KEY[:-1] + "7"
    assert hide(f'key = "{key_with_digit}"') == f'key = "{hide(key_with_digit)}"'
    assert collect_sorted_rows(
        pseudonymise(create_documents_df(spark, [(1, ACCESS_KEY)]), KEY),
        "text",
        "n_access_key",
    ) == [(pseudonym, 1)]


def test_pseudonyms_are_consistent_across_formats():
    assert hide(CARD_NUMBER).replace(" ", "") == hide(CARD_NUMBER.replace(" ", ""))
    assert re.sub(r"\D", "", hide("+1 (212) 555-0100"))[1:] == re.sub(
        r"\D", "", hide("212-555-0100")
    )
    assert hide("1990-03-04").split("-") == hide("04/03/1990").split("/")[::-1]
    assert hide("ROBIN@EXAMPLE.COM") == hide("robin@example.com").upper()
    assert hide("ab123456c") == hide("AB 12 34 56 C").replace(" ", "").lower()
    assert ip_address(hide("2001:0DB8:0:0:0:0:0:A1")) == ip_address(
        hide("2001:db8::a1")
    )


def test_date_pseudonyms_are_unique_and_consistent_across_unambiguous_formats():
    def format_date_variants(day: date) -> str:
        month_first = [f"{day:%m/%d/%Y}", f"{day.month}/{day.day}/{day.year}"] * (
            day.day > 12
        )
        return "; ".join(
            [str(day), f"{day:%d.%m.%Y}", f"{day.day} {day:%B %Y}", *month_first]
        )

    days = [
        date.fromordinal(ordinal)
        for ordinal in range(FIRST_DAY.toordinal(), LAST_DAY.toordinal() + 1)
    ]
    pseudonyms = [date.fromisoformat(hide(str(day))) for day in days]
    assert sorted(pseudonyms) == days
    assert all(
        hide(format_date_variants(day)) == format_date_variants(pseudonym)
        for day, pseudonym in list(zip(days, pseudonyms))[::17]
    )


def test_detects_cards_and_ibans_adjacent_to_other_numbers():
    rng = random.Random(1)
    for _ in range(500):
        card_body, account, extra_digits = (
            str(rng.randrange(10**width)).zfill(width) for width in (15, 12, 4)
        )
        numbers = (
            card_body + luhn_check_digit(card_body),
            f"BE{iban_check_digits(f'BE00{account}')}{account}",
        )
        card, iban = (" ".join(re.findall("....", number)) for number in numbers)
        sentence = f"ref {extra_digits} {card} {extra_digits}, {iban} {extra_digits}"
        assert (
            card not in hide(sentence)
            and hide(iban) in hide(sentence)
            and depseudonymise(hide(sentence)) == sentence
        )


def test_scans_long_text_without_identifiers_in_linear_time():
    long_text = "a." * 200_000 + " 1 " + "key=" * 100_000
    assert hide(long_text) == long_text


def test_adjacent_identifiers_are_pseudonymised_independently():
    values = [
        "+1 (826) 555-4081",
        "190.137.223.204",
        CARD_NUMBER.replace(" ", ""),
        "of.92@example.com",
        "2001-02-03T04:05",
    ]
    assert hide(" ".join(values)) == " ".join(map(hide, values))
    assert all(hide(value) != value for value in values)


@given(st.dates(FIRST_DAY, LAST_DAY), st.ip_addresses(v=4))
def test_dates_and_ip_addresses_round_trip(day, address):
    sentence = f"{day}; {day:%m/%d/%Y}; {day.day} {day:%B %Y}; {day:%B} {day.day}, {day.year}; {address}"
    assert depseudonymise(hide(sentence)) == sentence


def test_handles_edge_case_rows(spark):
    long_text = text(1, 200_000)
    rows = [
        (None, CARD_NUMBER),
        (1, None),
        (2, ""),
        (3, CARD_NUMBER),
        (3, CARD_NUMBER),
        (4, f"{long_text} {CARD_NUMBER}"),
    ]
    pseudonymised_df = pseudonymise(
        create_documents_df(spark, rows, "n_card", "other"), KEY
    )
    assert collect_sorted_rows(
        pseudonymised_df, "doc_id", "text", "n_card", "other"
    ) == [
        (
            doc_id,
            value and value.replace(CARD_NUMBER, hide(CARD_NUMBER)),
            int(bool(value)),
            "clash",
        )
        for doc_id, value in rows
    ]
    assert collect_sorted_rows(pseudonymise(create_documents_df(spark, []), KEY)) == []


def test_warns_when_key_is_not_configured(spark):
    with pytest.warns(UserWarning, match=PSEUDONYM_KEY_CONF):
        get_pseudonym_key(spark)


def test_sample_corpus_round_trips(spark, sample_dir):
    with session_settings(spark, {PSEUDONYM_KEY_CONF: KEY.decode()}):
        pseudonymised_df = pseudonymised_documents(spark, sample_dir)
    original_rows = collect_sorted_rows(
        read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert (
        collect_sorted_rows(pseudonymised_df, "doc_id", "text")
        != original_rows
        == collect_sorted_rows(restore(pseudonymised_df, KEY), "doc_id", "text")
    )
