"""Tests for PII detection and surrogate replacement. All names, numbers, addresses and credentials are synthetic."""

import ipaddress
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskmill.llm import queries
from deskmill.llm.entities import find_mentions, iban_remainder, luhn_sum, get_script
from deskmill.llm.names import FAMILY_NAMES, GIVEN_NAMES
from deskmill.llm.pii import assign_surrogates, replace_personal_data
from deskmill.llm.surrogates import generate_candidate
from tests.llm.brute_force import make_corpus, random_text
from tests.support import (
    assert_rows,
    read_rows_as_dicts,
    collect_sorted_rows,
    sample_dir,
    table,
)

EXAMPLES = [
    ("write to {}.", "email", "Jo.81@mail7.example.com"),
    ("call +1 {} now", "phone", "(528) 555-2987"),
    ("ruf +49 {} an", "phone", "30 1234567"),
    ("pay with {},", "card", "4111 1111 1111 1111"),
    ("to {} by Friday", "iban", "DE89 3704 0044 0532 0130 00"),
    ("from {}.", "ipv4", "192.0.2.17"),
    ("from {} too", "ipv6", "2001:db8::8a2e:370"),
    ("number {}", "ssn", "900-12-3456"),
    ("key {}", "secret", "AKIA" + "EXAMPLE0" * 2),
    ("use password={}.", "secret", "0123abcd4567ef"),
    ('token = "{}"', "secret", "not_a-Real0ne"),
]
PII_FREE_TEXT = "Version 2.0 of 2024-03-01 at 12:30:45, build 1.2.3.4.5, 4111111111111112 items. A token: string. Anna came."


def run_pii_replacement(spark, texts, key=b"test key"):
    result_df = replace_personal_data(make_corpus(spark, list(enumerate(texts))), key)
    return [text for _, text in collect_sorted_rows(result_df, "doc_id", "text")]


def shape(text):
    return re.sub(r"[^\W_]", "x", text)


@pytest.mark.parametrize(("sentence", "kind", "written"), EXAMPLES)
def test_detects_each_entity_type(sentence, kind, written):
    text = sentence.format(written)
    assert [
        (mention.kind, text[mention.start : mention.end])
        for mention in find_mentions(text)
    ] == [(kind, written)]


@settings(deadline=None)
@given(st.binary(), st.integers(0, 40))
def test_surrogates_are_valid_for_their_entity_type(key, attempt):
    assert (
        luhn_sum(generate_candidate(key, "card", "4111111111111111", "any", attempt))
        == 0
    )
    assert (
        iban_remainder(
            generate_candidate(key, "iban", "DE89370400440532013000", "any", attempt)
        )
        == 1
    )
    for kind, address in (("ipv4", "192.0.2.17"), ("ipv6", "2001:db8::8a2e:370")):
        assert (
            f"ipv{ipaddress.ip_address(generate_candidate(key, kind, address, 'any', attempt)).version}"
            == kind
        )
    assert {
        get_script(char)
        for char in generate_candidate(key, "email", "иван@пример.рф", "any", 0)
        if char.isalpha()
    } == {"CYRILLIC"}


def test_replacement_preserves_format_and_is_deterministic_per_key(spark):
    texts = [sentence.format(value) for sentence, _, value in EXAMPLES]
    *replaced, clean_text = run_pii_replacement(spark, [*texts, PII_FREE_TEXT])
    assert clean_text == PII_FREE_TEXT and list(map(shape, replaced)) == list(
        map(shape, texts)
    )
    assert not any(value in text for text, (_, _, value) in zip(replaced, EXAMPLES))
    assert run_pii_replacement(spark, texts[:3]) == replaced[:3]
    assert not set(run_pii_replacement(spark, texts, b"other key")) & set(replaced)


def test_entity_variants_map_to_same_surrogate(spark):
    texts = [
        "Anna Kowalski met Mr. Hans Quill. KOWALSKI thanked Quill and Anna left.",
        "Dr. Kowalski and Ольга Иванова and Γεώργιος Παππάς",
        "+1 (528) 555-2987 JO@example.com",
        "528.555.2987 jo@example.com",
    ]
    latin_text, mixed_script_text, *contacts = run_pii_replacement(spark, texts)
    (
        female_given,
        female_family,
        _,
        _,
        male_given,
        male_family,
        upper_family,
        _,
        repeated_family,
        _,
        repeated_given,
        _,
    ) = latin_text.replace(".", "").split()
    assert (
        female_given == repeated_given
        and female_given in GIVEN_NAMES["LATIN", "female"]
        and male_given in GIVEN_NAMES["LATIN", "male"]
    )
    assert (
        upper_family == female_family.upper()
        and repeated_family == male_family != female_family
    )
    (
        _,
        titled_family,
        _,
        cyrillic_given,
        cyrillic_family,
        _,
        greek_given,
        greek_family,
    ) = mixed_script_text.split()
    assert titled_family == female_family and not {
        female_given,
        male_given,
        cyrillic_given,
        cyrillic_family,
        greek_given,
    } & set(" ".join(texts).split())
    assert (
        cyrillic_given in GIVEN_NAMES["CYRILLIC", "female"]
        and cyrillic_family in FAMILY_NAMES["CYRILLIC", "female"]
    )
    assert (
        greek_given in GIVEN_NAMES["GREEK", "male"]
        and greek_family in FAMILY_NAMES["GREEK", "male"]
    )
    assert re.sub(r"\W", "", contacts[0][2:].lower()) == re.sub(r"\W", "", contacts[1])


def test_surrogates_stay_unique_when_value_space_is_exhausted(spark):
    names = [
        ("family_name", word.title(), "any")
        for word in {*random_text(1, 400).split(), "smith"}
    ]
    addresses = [("ipv4", ".".join(str(number)), "any") for number in range(1000, 6000)]
    entities_df = table(
        spark, names + addresses, "kind string, value string, gender string"
    )
    _, values, surrogates = zip(*assign_surrogates(entities_df, b"key").collect())
    assert sorted(values) == sorted(value for _, value, _ in names + addresses)
    assert len({*values, *surrogates}) == 2 * len(values)


def test_handles_edge_case_rows(spark):
    long_text = f"{'a' * 100_000} 😀 {random_text(1, 30_000)} 192.0.2.17"
    rows = [
        (1, None),
        (2, ""),
        (None, "192.0.2.17"),
        (4, long_text),
        (4, long_text),
        (5, "7" * 50_000 + "@"),
    ]
    result = collect_sorted_rows(replace_personal_data(make_corpus(spark, rows)))
    surrogate_ip = result[0][1]
    long_row = (
        4,
        long_text.replace("192.0.2.17", surrogate_ip),
        1,
        [(len(long_text) - 10, len(long_text), "ipv4")],
    )
    assert surrogate_ip != "192.0.2.17"
    assert result[1:] == [
        (1, "", 0, []),
        (2, "", 0, []),
        long_row,
        long_row,
        (*rows[-1], 0, []),
    ]
    assert_rows(replace_personal_data(make_corpus(spark, [])), [])


def test_replaces_only_pii_in_sample_data(spark):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}|AKIA\w{16}|[0-9a-f]{18,}"
    )
    replaced = dict(
        collect_sorted_rows(
            queries.personal_data_surrogates(spark, sample_dir("sf0.01")),
            "doc_id",
            "text",
        )
    )
    for row in read_rows_as_dicts(sample_dir("sf0.01"), "documents"):
        non_card_numbers = {
            number
            for number in re.findall(r"\b\d{16}\b", row["text"])
            if luhn_sum(number)
        }
        pii_values = set(pii_pattern.findall(row["text"])) - non_card_numbers
        assert all(number in replaced[row["doc_id"]] for number in non_card_numbers)
        assert (replaced[row["doc_id"]] == row["text"]) == (not pii_values)
        assert not any(value in replaced[row["doc_id"]] for value in pii_values)
