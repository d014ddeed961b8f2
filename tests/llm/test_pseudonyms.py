import datetime as dt
import hashlib
import ipaddress
import random
import re

import pytest

from tallylake.llm import queries
from tallylake.llm.pseudonyms import pseudonymize, restore
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_colliding_columns,
    make_corpus,
    has_no_python_udfs,
    sample,
    with_colliding_columns,
)
from tests.support import to_multiset, get_physical_plan

# The key and all PII in this file are fake test values.
KEY = "made-up key"
VALUES = {
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "4222222222222": "card",
    "9807915762804491": "account",
    "123-45-6789": "ssn",
    "+1 (017) 555-7713": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip",
    "1984-02-29": "date",
    "31.12.1999": "date",
    "07/04/2021": "date",
}


def collect_texts(df):
    return [row.text for row in df.orderBy("doc_id").collect()]


def masked(spark, texts, key=KEY, **options):
    return collect_texts(pseudonymize(make_corpus(spark, texts), key, **options))


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def test_each_pii_kind_preserves_format_and_is_reversible_with_key(spark):
    result = pseudonymize(
        make_corpus(spark, [f"é ({value})." for value in VALUES]), KEY
    )
    for (value, kind), row in zip(VALUES.items(), result.orderBy("doc_id").collect()):
        pseudonym = row.text.removeprefix("é (").removesuffix(").")
        assert pseudonym != value and row[f"n_{kind}"] == row.n_replaced == 1
        assert kind == "ip" or re.sub(r"\d", "0", pseudonym) == re.sub(
            r"\d", "0", value
        )
        assert kind not in ("card", "account") or passes_luhn(pseudonym) == (
            kind == "card"
        )
    assert collect_texts(restore(result, KEY)) == [f"é ({value})." for value in VALUES]


def test_feistel_network_matches_documented_algorithm(spark):
    derived_key = hashlib.sha256(f"pseudonyms|{KEY}".encode()).hexdigest()
    halves = list(divmod(int(ipaddress.ip_address("192.0.2.17")), 65536))
    for round_index in range(10):
        digest = hashlib.sha256(
            f"{derived_key}|ip|65536|65536|{round_index}|{halves[1 - round_index % 2]}".encode()
        )
        halves[round_index % 2] = (
            halves[round_index % 2] + int(digest.hexdigest()[:15], 16)
        ) % 65536
    assert masked(spark, ["192.0.2.17"]) == [
        str(ipaddress.ip_address(halves[0] * 65536 + halves[1]))
    ]


def test_date_pseudonyms_are_a_permutation_of_valid_dates(spark):
    dates = [
        str(dt.date(1900, 1, 1) + dt.timedelta(offset)) for offset in range(270 * 271)
    ]
    texts = [
        " ".join(dates[start : start + 1000]) for start in range(0, len(dates), 1000)
    ]
    permuted = " ".join(masked(spark, texts)).split()
    assert sorted(permuted) == dates
    assert (
        sum(original == pseudonym for original, pseudonym in zip(dates, permuted)) < 10
    )


def test_round_trip_restores_random_values(spark):
    rng = random.Random(3)
    templates = [
        "#" * 16,
        "5" + "#" * 18,
        "###-##-####",
        "###.###.####",
        "+3# ### ######",
        "1#.#.2#.1",
    ]
    texts = [
        re.sub("#", lambda _: str(rng.randrange(10)), "; ".join(templates))
        for _ in range(400)
    ]
    pseudonymized_df = pseudonymize(make_corpus(spark, texts), KEY)
    assert not set(texts) & set(collect_texts(pseudonymized_df))
    assert collect_texts(restore(pseudonymized_df, KEY)) == texts


def test_pseudonyms_are_consistent_across_formats_but_differ_across_keys(spark):
    texts = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "+1 (415) 555-0100",
        "415.555.0100",
    ]
    texts += ["2021-07-04T10:30", "04.07.2021", "Ada@Mail.test", "ada@mail.test"]
    (
        card,
        dashed_card,
        phone,
        dotted_phone,
        iso_date,
        eu_date,
        mixed_case_email,
        email,
    ) = result = masked(spark, texts)
    assert card == dashed_card.replace("-", "") and re.sub(r"\D", "", phone)[
        1:
    ] == dotted_phone.replace(".", "")
    assert iso_date == "-".join(reversed(eu_date.split("."))) + "T10:30"
    assert mixed_case_email == email and re.fullmatch(
        r"[a-z]{20}@[a-z]{12}\.example", email
    )
    assert not set(result) & set(masked(spark, texts, "another key"))


def test_invalid_values_and_unselected_kinds_are_unchanged(spark):
    texts = [
        "4111111111111",
        "666-12-3456",
        "123-00-4567",
        "256.1.1.1",
        "1.2.3.4.5",
        "2023-02-29",
    ]
    texts += [
        "1899-12-31",
        "0000-00-00",
        "3.1415926535897932",
        "x4111111111111111",
        "v2.0",
        "a@b",
    ]
    assert masked(spark, texts) == texts
    assert masked(spark, ["192.0.2.17"], kinds=["date"]) == ["192.0.2.17"]


def test_preserves_edge_case_and_duplicate_rows_without_shuffle(spark):
    docs = make_corpus(
        spark, EDGE_CASE_TEXTS * 2, ids=[None] * len(EDGE_CASE_TEXTS) * 2
    )
    result = pseudonymize(with_colliding_columns(docs), KEY)
    assert to_multiset(result.select("text", "n_replaced")) == to_multiset(
        (text, 0) for text in EDGE_CASE_TEXTS * 2
    )
    assert preserves_colliding_columns(result) and has_no_python_udfs(result)
    assert "Exchange" not in get_physical_plan(result)
    assert pseudonymize(make_corpus(spark, []), KEY).isEmpty()


def test_long_near_matches_are_unchanged(spark):
    texts = ["1" * 200_000, "a@" + "b-" * 100_000, "+1 " * 50_000]
    assert masked(spark, texts) == texts


def test_rejects_empty_key_and_unknown_kind(spark):
    with pytest.raises(ValueError, match="key"):
        pseudonymize(make_corpus(spark, []), "")
    with pytest.raises(ValueError, match="passport"):
        pseudonymize(make_corpus(spark, []), KEY, ["passport"])


def test_query_replaces_all_pii_and_preserves_other_text(spark, data_dir):
    pii_pattern = (
        r"\b\d{16}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|[\w.]+@[\w.]+\w"
    )
    pseudonymized_texts = {
        row.doc_id: row.text
        for row in queries.pseudonymize_texts(spark, f"{data_dir}/sf0.01").collect()
    }
    for doc in sample(data_dir, "documents"):
        text = pseudonymized_texts[doc["doc_id"]]
        assert not [
            value for value in re.findall(pii_pattern, doc["text"]) if value in text
        ]
        assert re.sub(pii_pattern, "", text) == re.sub(pii_pattern, "", doc["text"])
