"""Format-preserving pseudonyms. All numbers, addresses and keys are made up for the tests."""

import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cohortkit.llm import queries
from cohortkit.llm.__main__ import main
from cohortkit.llm.feistel import FeistelCipher
from cohortkit.llm.pseudonyms import pseudonymise, pseudonymise_text
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    read_sample_rows,
)
from tests.llm.plain_pseudonyms import ReferencePseudonymizer, digits, luhn_sum
from tests.support.compare import to_multiset
from tests.support.plans import get_executed_plan

SECRET_KEY = "made up for the tests"
VALID_PII = {
    "email": [
        "kim.42@mail7.example.com",
        "KIM.42@Mail7.Example.com",
        "a@b.org",
        "иван@почта.ru",
    ],
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "6011000990139424",
    ],
    "iban": [
        "GB82 WEST 1234 5698 7654 32",
        "GB82WEST12345698765432",
        "DE89370400440532013000",
    ],
    "ssn": ["078-05-1120", "899-99-9999", "667-01-0001", "078 05 1120"],
    "date": [
        "2020-02-29",
        "29.02.2020",
        "02/29/2020",
        "2020/02/29",
        "1900-01-01",
        "2099-12-31",
    ],
    "ip_address": ["192.0.2.10", "0.0.0.0", "255.255.255.255"],
    "phone": ["+1 (212) 555-0142", "212-555-0142", "+12125550142", "+44 20 7946 0958"],
}
VALID_PII["date"].append("25/12/1980")
VALID_PII["phone"].append("212 555 0142")
INVALID_PII = [
    "4111111111111112",
    "GB83WEST12345698765432",
    "666-05-1120 078-00-1120",
    "2021-02-29 31.04.2020 1899-12-31 0000-00-00",
    "256.1.1.1 1.2.3.4.5 01.2.3.4",
    "Version 2.0. of 1999, id x4111111111111111, @home",
]


def shape(text):
    text = re.sub("[а-я]", "я", text)
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def is_valid_card_number(number):
    return number[0] in "23456" and luhn_sum(number) % 10 == 0


@pytest.fixture(scope="module")
def replaced(spark):
    """Return a mapping from each valid PII value to its pseudonym."""
    values = [(kind, value) for kind, values in VALID_PII.items() for value in values]
    docs_df = make_documents_df(
        spark, ((n, f"see {value}.") for n, (_, value) in enumerate(values))
    )
    rows = sorted(pseudonymise(docs_df, SECRET_KEY).collect())
    assert all(
        row.n_replaced == row[f"n_{kind}"] == 1 for (kind, _), row in zip(values, rows)
    )
    return {value: row.text[4:-1] for (_, value), row in zip(values, rows)}


def test_pseudonyms_differ_but_preserve_format(replaced):
    assert all(
        original != pseudonym and shape(original) == shape(pseudonym)
        for original, pseudonym in replaced.items()
    )


def test_pseudonyms_are_valid(replaced):
    assert all(
        is_valid_card_number(digits(replaced[card])) for card in VALID_PII["card"]
    )
    for iban in VALID_PII["iban"]:
        compact = replaced[iban].replace(" ", "")
        assert (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        )
    assert all(
        int(octet) < 256
        for ip in VALID_PII["ip_address"]
        for octet in replaced[ip].split(".")
    )


def test_pseudonyms_are_consistent_across_formats(replaced):
    def get_pseudonyms(kind, n):
        return [replaced[value] for value in VALID_PII[kind][:n]]

    assert len({digits(card) for card in get_pseudonyms("card", 2)}) == 1
    assert len({digits(iban) for iban in get_pseudonyms("iban", 2)}) == 1
    assert len({digits(phone)[-10:] for phone in get_pseudonyms("phone", 3)}) == 1
    assert len({address.lower() for address in get_pseudonyms("email", 2)}) == 1
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%Y/%m/%d"]
    [parsed_date] = {
        datetime.strptime(*pair).date()
        for pair in zip(get_pseudonyms("date", 4), date_formats)
    }
    assert date(1900, 1, 1) <= parsed_date <= date(2099, 12, 31)


def test_only_correct_key_restores_original_text(spark):
    text = ", ".join(
        [
            *sum(VALID_PII.values(), []),
            *INVALID_PII,
            random_text(50_000, 1),
            "2001-02-03T04:05",
        ]
    )
    pseudonymised_df = pseudonymise(make_documents_df(spark, [(1, text)]), SECRET_KEY)
    inverse_cols = (
        pseudonymise_text(F.col("text"), key, inverse=True)["text"]
        for key in (SECRET_KEY, "another")
    )
    pseudonymised, restored, wrong_key_result = pseudonymised_df.select(
        "text", *inverse_cols
    ).first()
    assert "2001-02-03" not in pseudonymised
    assert restored == text != wrong_key_result


def test_invalid_candidate_does_not_shadow_valid_match(spark):
    templates = {
        "4111 1111 1111 1111": "paid in 2024 {}",
        "BE68 5390 0754 7034": "IBAN {} 100 EUR",
        "5500 0000 0000 0004": "order 4711 {} 12 25",
    }
    texts = [
        text
        for value, template in templates.items()
        for text in (value, template.format(value))
    ]
    pseudonymised_df = pseudonymise(
        make_documents_df(spark, enumerate(texts)), SECRET_KEY
    )
    inverse_col = pseudonymise_text(F.col("text"), SECRET_KEY, inverse=True)["text"]
    _, pseudonymised, restored = zip(
        *sorted(pseudonymised_df.select("doc_id", "text", inverse_col).collect())
    )
    assert [
        template.format(x)
        for template, x in zip(templates.values(), pseudonymised[::2])
    ] == list(pseudonymised[1::2])
    assert not set(pseudonymised) & set(texts) and list(restored) == texts


def test_day_first_parses_ambiguous_dates_as_day_month(spark):
    docs_df = make_documents_df(spark, [(1, "2020-06-05 05/06/2020 12/25/1980")])
    iso, ambiguous, month_first = (
        pseudonymise(docs_df, SECRET_KEY, ["date"], day_first=True).first().text.split()
    )
    assert datetime.strptime(ambiguous, "%d/%m/%Y") == datetime.fromisoformat(iso)
    assert (
        month_first != "12/25/1980"
        and datetime.strptime(month_first, "%m/%d/%Y").day > 12
    )


def test_random_inputs_match_reference_implementation(spark):
    rng = random.Random(5)
    fragments = [
        *sum(VALID_PII.values(), []),
        *INVALID_PII,
        "2024",
        "4711",
        "1",
        "EUR",
        "ab",
        "王@例.中国",
    ]
    texts = [
        "".join(
            fragment + rng.choice([*"   ,-./x", "", "\n"])
            for fragment in rng.choices(fragments, k=6)
        )
        for _ in range(400)
    ]
    pseudonymised_df = pseudonymise(
        make_documents_df(spark, enumerate(texts)), SECRET_KEY
    ).select("doc_id", "text")
    assert sorted(pseudonymised_df.collect()) == list(
        enumerate(map(ReferencePseudonymizer(SECRET_KEY).rewrite, texts))
    )


def test_cli_requires_secret_key(spark, sample_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "pseudonymised_texts",
                "--corpus-dir",
                sample_dir,
                "--save",
                f"{tmp_path}/x",
            ],
            spark,
        )
    assert queries.PSEUDONYM_KEY_CONF in capsys.readouterr().err


def test_invalid_values_and_edge_case_rows_are_unchanged(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*INVALID_PII, "1" * 50_000, "@a." * 20_000], 100),
    ]
    result_df = pseudonymise(make_documents_df(spark, rows), SECRET_KEY).select(
        "doc_id", "text", "n_replaced"
    )
    assert to_multiset(result_df) == to_multiset((*row, 0) for row in rows)


def test_feistel_networks_are_permutations(spark):
    cipher = FeistelCipher(SECRET_KEY)
    tweak = F.lit("t")
    id_col = F.col("id")
    padded_col = F.format_string("%03d", id_col)
    encrypted_df = spark.range(1000).select(
        cipher.number(id_col, F.lit(8), F.lit(125), tweak),
        cipher.digits(padded_col, tweak).cast("long"),
        cipher.characters(padded_col, tweak).cast("long"),
    )
    for values in zip(*encrypted_df.collect()):
        assert sorted(values) == list(range(1000))
        assert sum(i == value for i, value in enumerate(values)) < 10


def test_replaces_sample_pii_and_preserves_other_text(spark, sample_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    with pytest.warns(UserWarning, match="anyone can undo"):
        result_df = queries.pseudonymised_texts(spark, sample_dir)
    assert not re.search("Python|Arrow", get_executed_plan(result_df))
    pseudonymised_by_id = dict(result_df.select("doc_id", "text").collect())
    for doc_id, text in read_sample_rows(sample_dir):
        for value in pii_pattern.findall(text):
            assert (value in pseudonymised_by_id[doc_id]) == (
                value.isdigit() and not is_valid_card_number(value)
            )
        assert pii_pattern.sub("", pseudonymised_by_id[doc_id]) == pii_pattern.sub(
            "", text
        )


def test_handles_empty_input_and_rejects_empty_key(no_docs):
    assert pseudonymise(no_docs, SECRET_KEY).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymise(no_docs, "")
