"""Tests for duplicate customer detection. All names and email addresses are fictional."""

import random

import pytest
from pyspark.sql.functions import soundex

from tallylake.operators import matching, skew
from tallylake.operators.matching import find_duplicate_customers
from tallylake.schemas import CUSTOMER
from tests.support import create_df


def find_matches(spark, customers):
    matches = find_duplicate_customers(create_df(spark, CUSTOMER, customers)).collect()
    assert all(0 < row.similarity <= 1 for row in matches)
    return {row.customer_id: (row.matched_customer_id, row.rule) for row in matches}


def test_matches_spelling_variants_but_not_on_name_alone(spark):
    customers = [
        (1, "Zoë Quill", "zoe.quill7@mail.test"),
        (2, "Dr. QUILL, Zoe", " ZoeQuill7+shop@other.test"),
        (3, "Zoe Qiull", "zoe.quill7@mail.test"),
        (4, "Zoe Quill", "zoe.quil7 at mail.test"),
        (5, "Zoe Quill", "zoe.quill8@mail.test"),
        (6, "Max Quill", "zoe.quill7@mail.test"),
        (7, "Zoe Quill", None),
        (8, "Zoe Quill", None),
        (9, None, "zoe.quill7@mail.test"),
        (10, "", ""),
    ]
    expected = {2: (1, "same_mailbox"), 3: (1, "same_mailbox"), 4: (1, "same_name")}
    assert find_matches(spark, customers) == expected


def test_weak_matches_require_same_email_domain(spark):
    customers = [
        (1, "Jon Smith", "jon.smith@a.test"),
        (2, "John Smith", "john.smith@A.test"),
        (3, "Joan Smith", "joan.smith@b.test"),
        (4, "Ron Smith", "ron.smith@a.test"),
        (5, "Ann Lee", "info@a.test"),
        (6, "Dan Lee", "info@b.test"),
        (7, "Anne Lee", "info@a.test"),
    ]
    assert find_matches(spark, customers) == {
        2: (1, "both_near"),
        7: (5, "same_mailbox"),
    }


def test_blocking_agrees_with_brute_force_matching(spark):
    rng = random.Random(6)

    def random_word():
        return "".join(rng.choices("abc", k=rng.randrange(2, 5)))

    def get_deletion_variants(text):
        return {text[:i] + text[i + 1 :] for i in range(len(text) + 1)}

    customers = [
        (customer_id, random_word(), random_word()) for customer_id in range(300)
    ]
    expected = {}
    for customer_id, name, mailbox in customers:
        for other_id, other_name, other_mailbox in reversed(customers[:customer_id]):
            if mailbox == other_mailbox and get_deletion_variants(
                name
            ) & get_deletion_variants(other_name):
                expected[customer_id] = other_id, "same_mailbox"
            elif name == other_name and get_deletion_variants(
                mailbox
            ) & get_deletion_variants(other_mailbox):
                expected[customer_id] = other_id, "same_name"
    assert (
        find_matches(
            spark, [(n, name, f"{mailbox}@{n}.test") for n, name, mailbox in customers]
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.MOST_BROADCAST_BYTES, -1])
def test_fuzzy_name_and_mailbox_matching_agrees_with_brute_force(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(7)

    def random_word():
        return "".join(rng.choices("abeo", k=rng.randrange(1, 7)))

    customers = [
        (customer_id, random_word(), random_word()) for customer_id in range(400)
    ]
    customers += [(400, "quill", "info"), (401, "quill", "infos")]
    variants = {
        text: {text[:i] + text[i + 1 :] for i in range(len(text) + 1)}
        for customer in customers
        for text in customer[1:]
    }
    soundex_df = create_df(spark, CUSTOMER, customers).select(
        "full_name", soundex("full_name")
    )
    soundex_by_name = dict(soundex_df.collect())
    expected = {}
    for customer_id, name, mailbox in customers:
        for other_id, other_name, other_mailbox in reversed(customers[:customer_id]):
            if (
                variants[name] & variants[other_name]
                and variants[mailbox] & variants[other_mailbox]
            ):
                if mailbox == other_mailbox:
                    expected[customer_id] = other_id, "same_mailbox"
                elif soundex_by_name[name] == soundex_by_name[other_name]:
                    expected[customer_id] = other_id, (
                        "same_name" if name == other_name else "both_near"
                    )
    assert (
        find_matches(
            spark, [(n, name, f"{mailbox}@a.test") for n, name, mailbox in customers]
        )
        == expected
    )


def test_duplicates_and_soundex_collisions_do_not_cause_row_explosion(
    spark, monkeypatch
):
    rng = random.Random(8)
    checkpoints = []
    original_keep = matching.keep
    surnames = [
        "w" + "".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(100)
    ] * 2
    customers = [
        (n, f"Marlin {surname}", f"marlin.{surname}@a.test")
        for n, surname in enumerate(surnames)
    ]

    def record_checkpoint(df, label):
        checkpoints.append(original_keep(df, label))
        return checkpoints[-1]

    monkeypatch.setattr(matching, "keep", record_checkpoint)
    assert find_matches(spark, customers) == {
        n + 100: (n, "same_mailbox") for n in range(100)
    }
    assert max(df.count() for df in checkpoints) <= 3 * len(customers)
