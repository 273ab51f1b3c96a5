"""Tests for PII pseudonymization. All personal data in this file is synthetic."""

import random
import re
import unicodedata
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, expr, lit

from plumecast.llm import jobs
from plumecast.llm.feistel import permute
from plumecast.llm.pseudonyms import pseudonymize
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_corpus, sort_rows
from tests.llm.plain_pseudonyms import (
    feistel,
    pseudonymize_text,
    with_check_digits,
    with_luhn_digit,
)

VALID_IDENTIFIERS = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
    ],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82 WEST 1234 5698 7654 32",
        "BE68 5390 0754 7034",
        "FR14 2004 1010 0505 0001 3M02 606",
    ],
    "social_security": ["123-45-6789", "899-01-0001"],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "(202) 555-0143",
        "+12025550143",
        "+49 30 5550 1234",
        "+33 1 23 45 67 89",
        "+4222222222222",
    ],
    "ip_address": ["192.0.2.17", "0.99.255.100"],
    "date": [
        "2020-02-29",
        "29.02.2020",
        "29/02/2020",
        "1900-01-01",
        "2099/12/31",
        "02/22/2000",
        "11/09/2000",
    ],
    "email": ["Jo.Doe42@mail.example.com", "jo.doe42@mail.example.com"],
}
INVALID_IDENTIFIERS = [
    "4111111111111112",
    "41111111111111111111111",
    "x4111111111111111",
    "DE88370400440532013000",
    "666-45-6789",
    "123-00-6789",
    "256.1.1.1",
    "1.2.3.4.5",
    "2021-02-29",
    "1899-12-31",
    "version 4.0 of 2020, 12345 items @ 3.50",
]


def digits(value: str) -> str:
    return re.sub(r"\D", "", value)


@pytest.fixture(scope="module")
def outcome(spark):
    values = [
        value for examples in VALID_IDENTIFIERS.values() for value in examples
    ] + INVALID_IDENTIFIERS
    rows = [
        (1000 + i, f"é {value}. And ({value})") for i, value in enumerate(values)
    ] + EDGE_CASE_ROWS
    result = pseudonymize(
        make_corpus(spark, rows).withColumn("replaced", lit(0)), "secret"
    ).collect()
    return (
        rows,
        result,
        {
            values[row.doc_id - 1000]: row
            for row in result
            if row.doc_id in range(1000, 2000)
        },
    )


@pytest.fixture(scope="module")
def new(outcome):
    return {
        value: re.fullmatch(r"é (.*)\. And \(\1\)", row.text)[1]
        for value, row in outcome[2].items()
    }


def test_feistel_network_is_a_keyed_permutation(spark):
    domain = spark.range(60).select(
        expr("array(id DIV 15, id DIV 5 % 3, id % 5)").alias("digits")
    )
    radices = lit([4, 3, 5])
    rows = domain.select(
        *(permute(col("digits"), radices, lit(key)) for key in "ab")
    ).collect()
    permuted_a, permuted_b = (
        [tuple(row[column]) for row in rows] for column in range(2)
    )
    assert (
        sorted(permuted_a)
        == sorted(permuted_b)
        == list(product(range(4), range(3), range(5)))
    )
    assert sorted(permuted_a) != permuted_a != permuted_b
    assert permuted_a == [
        tuple(feistel(plaintext, [4, 3, 5], "a")) for plaintext in sorted(permuted_a)
    ]


def test_replaces_valid_identifiers_and_preserves_format(outcome, new):
    def get_format_mask(value: str) -> str:
        return re.sub("[0-9]", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", value)))

    for kind, examples in VALID_IDENTIFIERS.items():
        for value in examples:
            assert outcome[2][value].replaced == [kind, kind]
            assert new[value] != value and get_format_mask(
                new[value]
            ) == get_format_mask(value)


def test_pseudonyms_pass_checksum_and_range_validation(new):
    for card in VALID_IDENTIFIERS["card"]:
        indexed_digits = enumerate(reversed(digits(new[card])))
        assert (
            sum(
                sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in indexed_digits
            )
            % 10
            == 0
        )
    for iban in (new[value].replace(" ", "") for value in VALID_IDENTIFIERS["iban"]):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert all(
        re.match(r"(?!000|666|9)\d+-(?!00)\d+-(?!0000)", new[value])
        for value in VALID_IDENTIFIERS["social_security"]
    )
    assert all(
        int(octet) <= 255
        for value in VALID_IDENTIFIERS["ip_address"]
        for octet in new[value].split(".")
    )


def test_pseudonyms_are_consistent_across_formats(new):
    assert len({digits(new[value]) for value in VALID_IDENTIFIERS["card"][:3]}) == 1
    assert len({digits(new[value]) for value in VALID_IDENTIFIERS["iban"][:2]}) == 1
    assert (
        len({digits(new[value])[-10:] for value in VALID_IDENTIFIERS["phone"][:4]}) == 1
    )
    assert len({new[value].lower() for value in VALID_IDENTIFIERS["email"]}) == 1
    formats = ["%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y"]
    assert (
        len(
            {
                datetime.strptime(new[value], fmt)
                for value, fmt in zip(VALID_IDENTIFIERS["date"], formats)
            }
        )
        == 1
    )


def test_invalid_identifiers_and_non_pii_data_are_unchanged(outcome, new):
    assert [new[value] for value in INVALID_IDENTIFIERS] == INVALID_IDENTIFIERS
    non_pii_rows = [row for row in outcome[1] if row.doc_id not in range(1000, 2000)]
    assert sort_rows(row[:2] for row in non_pii_rows) == sort_rows(EDGE_CASE_ROWS)
    assert all(row.replaced == [] and row.key == "clash" for row in non_pii_rows)


def test_restore_recovers_original_texts(spark, outcome):
    rows, result, _ = outcome
    restored = pseudonymize(
        make_corpus(spark, [row[:2] for row in result]), "secret", restore=True
    )
    assert sort_rows(row[:2] for row in restored.collect()) == sort_rows(rows)


def test_job_replaces_all_emails_and_phone_numbers_without_python_udfs(
    spark, small_dir, capsys
):
    result = jobs.pseudonymized_documents(spark, small_dir)
    result.explain()
    assert "Python" not in capsys.readouterr().out
    before, after = (
        set(
            re.findall(
                r"\S+@\S+|\+1 \(\d+\) [\d-]+",
                " ".join(row.text for row in df.collect()),
            )
        )
        for df in (spark.read.parquet(f"{small_dir}/documents.parquet"), result)
    )
    assert before and len(before) == len(after) and not before & after


def test_overlapping_candidates_resolve_to_first_valid_match(spark, new):
    card = "4111 1111 1111 1111"
    phone = "+1 (202) 555-0143"
    email = "jo.doe42@mail.example.com"
    templates = [
        "{card}",
        "valid until 2027 {card} thanks",
        "XY12 {card}",
        "{card} {card} 2027",
        "🙂 {email},{phone} 2027 {card}",
        "{phone} 東京 {email} 8812 {card}\n" * 3000,
    ]
    rows = [
        (doc_id, template.format(card=card, phone=phone, email=email))
        for doc_id, template in enumerate(templates)
    ]
    result = sorted(pseudonymize(make_corpus(spark, rows), "secret").collect())
    for template, row in zip(templates, result, strict=True):
        assert row.text == template.format(
            card=new[card], phone=new[phone], email=new[email]
        )
        assert row.replaced == re.findall(r"{(\w+)}", template)


def test_pseudonyms_are_independent_of_surrounding_text(spark, new):
    texts = [
        ["BE68 5390 0754 7034", " 50 EUR"],
        ["+33 1 23 45 67 89", " ", "4111 1111 1111 1111"],
        ["+49 30 5550 1234", " ", "123-45-6789"],
        ["+49 30 5550 1234", ". 20 people"],
        ["+49 30 5550 1234", " ", "202-555-0143", " ", "29.02.2020", " ", "192.0.2.17"],
        [LONG_TEXT, " ", "FR14 2004 1010 0505 0001 3M02 606", " 1000"],
    ]
    result = sorted(
        pseudonymize(
            make_corpus(spark, list(enumerate(map("".join, texts)))), "secret"
        ).collect()
    )
    assert [row.text for row in result] == [
        "".join(new.get(part, part) for part in parts) for parts in texts
    ]


def test_matches_reference_on_random_adjacent_identifiers(spark):
    rng = random.Random(0)

    def fill_digits(template: str) -> str:
        return re.sub("#", lambda _: str(rng.randrange(10)), template)

    factories = [
        lambda: " ".join(
            re.findall("....", with_luhn_digit(fill_digits("4" + "#" * 14)))
        ),
        lambda: with_check_digits("BE", fill_digits(" ####" * 3)),
        lambda: with_check_digits("DE", fill_digits(" ####" * 4 + " ##")),
        lambda: fill_digits(
            rng.choice(["###-##-####", "+49 ## #### ####", "+33 # ## ## ## ##"])
        ),
        lambda: fill_digits(
            rng.choice(["##", "####", "#### ####", "EUR", "4242 " * 6 + "4242"])
        ),
    ]
    parts = [
        [rng.choice(factories)() + rng.choice([" ", " ", ", ", ". "]) for _ in range(6)]
        for _ in range(300)
    ]
    texts = list(map("".join, parts))
    result = sorted(
        pseudonymize(make_corpus(spark, list(enumerate(texts))), "secret").collect()
    )
    assert [row.text for row in result] == [
        pseudonymize_text(text, "secret") for text in texts
    ]


def test_all_dates_are_permuted_consistently_across_formats(spark):
    days = [date(1900, 1, 1) + timedelta(offset) for offset in range(73_049)]
    formats = "%Y-%m-%d,%d/%m/%Y,%m/%d/%Y"
    texts = [" ".join(f"{day:{formats}}" for day in days[part::8]) for part in range(8)]
    result = pseudonymize(
        make_corpus(spark, list(enumerate(texts))), "secret", ("date",)
    ).collect()
    pseudonyms = [day for row in result for day in row.text.split()]
    assert sorted(pseudonyms) == [f"{day:{formats}}" for day in days]
    assert (
        sum(
            original == pseudonym
            for original, pseudonym in zip(" ".join(texts).split(), pseudonyms)
        )
        < 20
    )


def test_email_local_parts_of_any_length_are_permuted_within_their_script(spark):
    def get_char_classes(name: str) -> list[tuple]:
        return [
            (unicodedata.category(character), ord(character) // 128)
            for character in name
        ]

    names = ["иван.петров", "Zoë.Müller-7", "山田太郎", "𝐚𝐛𝐜𝐝", "x9." * 3000 + "jo"]
    documents = make_corpus(
        spark, [(doc_id, f"to {name}@example.com") for doc_id, name in enumerate(names)]
    )
    pseudonymized_rows = sorted(
        row[:2] for row in pseudonymize(documents, "secret", ("email",)).collect()
    )
    for name, (_, text) in zip(names, pseudonymized_rows, strict=True):
        pseudonym = re.fullmatch("to (.*)@example.com", text)[1]
        assert (
            get_char_classes(pseudonym) == get_char_classes(name)
            and sum(map(str.__ne__, pseudonym, name)) > len(name) / 2
        )
    restored = pseudonymize(
        make_corpus(spark, pseudonymized_rows), "secret", ("email",), restore=True
    )
    assert sorted(restored.select("doc_id", "text").collect()) == sorted(
        documents.select("doc_id", "text").collect()
    )
