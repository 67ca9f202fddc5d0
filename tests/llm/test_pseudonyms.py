from __future__ import annotations

import re
from collections import Counter
from datetime import datetime

import pytest

from swapmill.llm import queries
from swapmill.llm.feistel import FeistelCipher
from swapmill.llm.personal_formats import iban_remainder, luhn_remainder
from swapmill.llm.pseudonyms import pseudonymise, depseudonymise
from tests.llm.corpus import EDGE_CASE_ROWS, counted, make_documents_df, random_text

# The key and all PII values in this module are synthetic test data.
KEY = b"a key made up for the tests"
_PII_VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "bank_account": ["GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00"],
    "social_security": ["123-45-6789"],
    "phone": [
        "+1 (202) 555-0143",
        "202.555.0143",
        "+12025550143",
        "+44 20 7946 0958",
        "(102) 555-0143",
    ],
    "ip_address": ["192.0.2.41", "203.0.113.255"],
    "date": [
        "2020-02-29",
        "29.02.2020",
        "02/29/2020",
        "29 February 2020",
        "February 29, 2020",
    ],
    "email": ["Some.One42@example.com", "some.one42@EXAMPLE.com"],
}
_NON_PII_TEXT = "1234567890123456 4111111111111112 GB83WEST12345698765432 666-45-6789 300.1.1.1 1.2.3.4.5"
_NON_PII_TEXT += (
    " 2021-02-29 1492-10-12 x4111111111111111 3.14159265358979 at@home 1999 42"
)


def get_pseudonyms(spark, values: list[str], key: bytes = KEY) -> list[tuple[str, str]]:
    rows = [
        (doc_id, f"Été \U0001f600 1 May 1990\nsee ({value}).")
        for doc_id, value in enumerate(values)
    ]
    result_rows = (
        pseudonymise(make_documents_df(spark, rows), key).orderBy("doc_id").collect()
    )
    assert all(row.n_replaced == 2 for row in result_rows)
    return [
        (span.kind, row.text[span.start : span.end])
        for row in result_rows
        for span in row.replaced[1:]
    ]


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str, list[str]]:
    pseudonyms_by_kind = {}
    for kind, pseudonym in get_pseudonyms(spark, sum(_PII_VALUES.values(), [])):
        pseudonyms_by_kind.setdefault(kind, []).append(pseudonym)
    return pseudonyms_by_kind


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize("size", [1, 2, 3, 10, 257, 1000])
def test_cipher_is_invertible_permutation_for_any_domain_size(size):
    ciphertexts = [
        FeistelCipher(KEY).permute(value, size, "t") for value in range(size)
    ]
    assert sorted(ciphertexts) == list(range(size))
    assert [
        FeistelCipher(KEY, inverse=True).permute(ciphertext, size, "t")
        for ciphertext in ciphertexts
    ] == list(range(size))
    assert size < 10 or ciphertexts != [
        FeistelCipher(KEY).permute(value, size, "u") for value in range(size)
    ]


def test_replaces_values_preserving_format_and_checksum_validity(replaced):
    def get_format_mask(text: str) -> str:
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", text)))

    for kind, values in _PII_VALUES.items():
        for value, pseudonym in zip(values, replaced[kind], strict=True):
            assert pseudonym != value and (
                "Feb" in value or get_format_mask(pseudonym) == get_format_mask(value)
            )
    assert [luhn_remainder(extract_digits(card)) for card in replaced["card"]] == [
        0,
        0,
        0,
    ]
    assert [
        iban_remainder(account.replace(" ", "")) for account in replaced["bank_account"]
    ] == [1, 1]


def test_pseudonyms_are_consistent_across_formats(replaced):
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d %B %Y", "%B %d, %Y"]
    assert (
        len(
            {
                datetime.strptime(text, fmt)
                for text, fmt in zip(replaced["date"], date_formats)
            }
        )
        == 1
    )
    assert len({extract_digits(phone)[-10:] for phone in replaced["phone"][:3]}) == 1
    assert len({extract_digits(card) for card in replaced["card"][:2]}) == 1
    assert len({address.lower() for address in replaced["email"]}) == 1


def test_pseudonyms_are_key_dependent_and_reversible(spark, replaced):
    assert get_pseudonyms(spark, _PII_VALUES["card"][:1], KEY + b"2") != [
        ("card", replaced["card"][0])
    ]
    rows = [
        (
            1,
            f"{random_text(1, 50_000)} {', '.join(sum(_PII_VALUES.values(), []))} {_NON_PII_TEXT}",
        )
    ]
    pseudonymised_df = pseudonymise(make_documents_df(spark, rows), KEY)
    assert pseudonymised_df.first().n_replaced == sum(map(len, _PII_VALUES.values()))
    assert counted(depseudonymise(pseudonymised_df, KEY), "doc_id", "text") == Counter(
        rows
    )
    with pytest.raises(ValueError):
        FeistelCipher(b"short")


def test_detects_pii_adjacent_to_other_numbers(spark):
    card = "4111 1111 1111 1111"
    account = "BE68 5390 0754 7034"
    cases = [
        ("paid 2023 {} twice", card),
        ("to {} 2024", account),
        ("{} EURO 50", account),
    ]
    cases += [("AB12 {}", card), ("666-45-6789 {}", "123-45-6789")]
    pseudonyms = [
        pseudonym
        for _, pseudonym in get_pseudonyms(spark, [value for _, value in cases])
    ]
    rows = enumerate(template.format(value) for template, value in cases)
    expected = enumerate(
        template.format(pseudonym)
        for (template, _), pseudonym in zip(cases, pseudonyms, strict=True)
    )
    assert counted(
        pseudonymise(make_documents_df(spark, rows), KEY), "doc_id", "text"
    ) == Counter(expected)


def test_edge_case_rows_and_non_pii_are_unchanged(spark, odd_documents, no_documents):
    documents_df = odd_documents.unionByName(
        make_documents_df(spark, [(99, _NON_PII_TEXT)]), allowMissingColumns=True
    )
    expected = Counter((*row, 0) for row in [*EDGE_CASE_ROWS, (99, _NON_PII_TEXT)])
    assert (
        counted(pseudonymise(documents_df, KEY), "doc_id", "text", "n_replaced")
        == expected
    )
    assert pseudonymise(no_documents, KEY).isEmpty()


def test_query_replaces_all_pii(spark, sample_dir, sample_rows):
    pii_pattern = (
        r"[\w.]+@[\w.]+\w|\b[2-6]\d{15}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    output_texts = {
        row.doc_id: row.text
        for row in queries.pseudonymised_texts(spark, sample_dir).collect()
    }
    for doc_id, text in sample_rows:
        for value in re.findall(pii_pattern, text):
            is_invalid_card = value.isdigit() and luhn_remainder(value) != 0
            assert (value in output_texts[doc_id]) == is_invalid_card
        assert re.sub(pii_pattern, "", output_texts[doc_id]) == re.sub(
            pii_pattern, "", text
        )
