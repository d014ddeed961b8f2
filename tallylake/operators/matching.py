"""Detect duplicate customer registrations by fuzzy matching on name and email.

Two customers match if their mailboxes are equal and their names are a fuzzy match, or vice versa.
The mailbox is the local part of the email, since a second account often uses another provider.
Its digits must match exactly, because they distinguish people with the same name; for the same
reason a name without an email never matches. Weaker matches also require the same domain: a role
mailbox such as ``info``, or a fuzzy match on both name and mailbox. In the latter case the names
must also have the same Soundex code.

Two strings are a fuzzy match if deleting at most one character from each makes them equal, which
covers a deletion, insertion, substitution or transposition. Each string is expanded into its
deletion variants, so matching reduces to grouping: there are no pairwise comparisons, however
common a name is, and no match is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    sort_array,
    soundex,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
)

from tallylake.functions.text import fold_case_and_accents
from tallylake.operators.skew import join_lookup_table, with_group_value
from tallylake.schemas import CUSTOMER
from tallylake.sources.workspace import keep

# Titles and suffixes, ignored because people enter them inconsistently.
NAME_EXTRAS = ("dr", "esq", "ii", "iii", "jr", "mr", "mrs", "ms", "sr")
# Mailboxes that belong to a role at a domain, not to a person.
ROLE_MAILBOXES = (
    "accounts admin billing contact enquiries hello help info mail noreply office orders sales "
    "service shop support team"
).split()


def name_key(name: Column) -> Column:
    """Normalize a name: fold case and accents, drop punctuation and titles, and sort its words."""
    words = split(
        regexp_replace(fold_case_and_accents(name), r"[^\p{L}\p{N}\s,]", ""), r"[\s,]+"
    )
    return array_join(sort_array(array_except(words, lit(list(NAME_EXTRAS)))), "")


def mailbox_key(email: Column) -> Column:
    """Extract the letters and digits before an email's ``@``, spelled-out "at", or ``+tag``."""
    mailbox = regexp_replace(fold_case_and_accents(email), r"(?s)(?:@|\sat\s|\+).*", "")
    return regexp_replace(mailbox, r"[^\p{L}\p{N}]", "")


def domain_key(email: Column) -> Column:
    """Extract the domain after an email's ``@`` or spelled-out "at"; empty if there is neither."""
    return trim(
        regexp_extract(fold_case_and_accents(email), r"(?s)(?:@|\sat\s)(.*)", 1)
    )


def _deletion_variants(text: Column) -> Column:
    """Return all single-character deletions of ``text``. The last index yields the original."""
    positions = sequence(lit(0), length(text))
    return array_distinct(
        transform(
            positions, lambda pos: concat(F.left(text, pos), substr(text, pos + 2))
        )
    )


def _find_shared_variants(names: DataFrame) -> DataFrame:
    """Return a ``block`` for each deletion variant a name shares with another in its ``circle``.

    Names are deduplicated first, so a variant's group is bounded by length times alphabet size.
    """
    name_hash = xxhash64("circle", "name")
    block_key = xxhash64("circle", "form")
    return (
        names.select("circle", "name")
        .distinct()
        .withColumn("form", explode(_deletion_variants(col("name"))))
        .select(name_hash.alias("whole"), block_key.alias("block"))
        .withColumn("sharing", count("*").over(Window.partitionBy("block")))
        .filter("sharing > 1 AND block != whole")
        .drop("sharing")
    )


def _build_blocking_keys(customers: DataFrame) -> DataFrame:
    """Return each customer's blocking keys (``block``) with the text to fuzzy match (``near``).

    When both name and mailbox may differ, names are matched first, within groups that share a
    Soundex code, digits and domain (``circle``). Only shared name variants become blocks for the
    mailboxes, which avoids a cross product of name variants and mailbox variants.
    """
    customer_id, name, mailbox, domain = map(
        col, ("customer_id", "name", "mailbox", "domain")
    )
    digits = regexp_replace(mailbox, r"\D", "")
    letters = regexp_replace(mailbox, r"\d", "")
    role_domain = when(letters.isin(ROLE_MAILBOXES), domain)
    phonetic_key = xxhash64(soundex(name), digits, domain)
    name_hash = xxhash64("circle", "name")
    candidates = customers.filter((name != "") & (mailbox != "")).withColumn(
        "circle", phonetic_key
    )

    def build_block(fuzzy_col: Column, *exact_cols: Column) -> Column:
        return struct(xxhash64(*exact_cols).alias("block"), fuzzy_col.alias("near"))

    same_mailbox = build_block(name, lit(1), mailbox, role_domain)
    same_name = build_block(letters, lit(2), name, digits, role_domain)
    original_name = build_block(letters, col("circle"), name)
    mailboxes = candidates.select(
        customer_id, name_hash.alias("whole"), letters.alias("near")
    )
    variant_blocks = join_lookup_table(
        mailboxes,
        keep(_find_shared_variants(candidates), "name-forms"),
        ["whole"],
        customer_id,
    )
    blocks = candidates.select(
        customer_id, inline(array(same_mailbox, same_name, original_name))
    )
    return blocks.unionByName(keep(variant_blocks.drop("whole"), "near-names"))


def _expand_block_variants(customers: DataFrame) -> DataFrame:
    """Return each customer's blocking keys (``block``) with a hash of each deletion variant.

    Singleton blocks are dropped, and blocks whose strings are all identical skip variant
    expansion.
    """
    customer_id = col("customer_id")
    fuzzy_col = col("near")
    blocks = _build_blocking_keys(customers)
    values_differ = F.min(xxhash64(fuzzy_col)) != F.max(xxhash64(fuzzy_col))
    shared_blocks = (
        blocks.groupBy("block")
        .agg(count("*").alias("sharing"), values_differ.alias("is_varied"))
        .filter("sharing > 1")
        .drop("sharing")
    )
    variants = when(col("is_varied"), _deletion_variants(fuzzy_col)).otherwise(
        array(fuzzy_col)
    )
    return (
        join_lookup_table(
            blocks, keep(shared_blocks, "shared-blocks"), ["block"], customer_id
        )
        .withColumn("near", explode(variants))
        .select(customer_id, "block", xxhash64(fuzzy_col).alias("spelling"))
    )


def _similarity(left: Column, right: Column) -> Column:
    return 1 - levenshtein(left, right) / greatest(length(left), length(right))


def find_duplicate_customers(summary: DataFrame) -> DataFrame:
    """Return each customer that matches one with a lower id, paired with the lowest-id match.

    ``rule`` is 'same_mailbox', 'same_name' or 'both_near'. ``similarity`` is 1 minus the normalized
    Levenshtein distance of the combined name and mailbox. Deletion variants are shuffled only
    as hashes.
    """
    customer_id = col("customer_id")
    matched_id = col("matched_customer_id")
    email = col("email")
    match_keys = {
        "name": name_key(col("full_name")),
        "mailbox": mailbox_key(email),
        "domain": domain_key(email),
    }
    customers = keep(summary.select(*CUSTOMER.names).withColumns(match_keys), "people")
    variants = keep(_expand_block_variants(customers), "spellings")
    matches = (
        with_group_value(
            variants,
            ["block", "spelling"],
            "lowest",
            F.min,
            customer_id,
            spread=customer_id,
        )
        .filter(col("lowest") < customer_id)
        .groupBy(customer_id)
        .agg(F.min("lowest").alias("matched_customer_id"))
    )
    matches = keep(matches, "matches")
    matched_customers = customers.toDF(
        *[f"matched_{column}" for column in customers.columns]
    )
    matched_customers = keep(
        matched_customers.join(
            matches.select(matched_id).distinct(), "matched_customer_id"
        ),
        "matched",
    )
    rule = when(col("mailbox") == col("matched_mailbox"), "same_mailbox")
    rule = rule.when(col("name") == col("matched_name"), "same_name").otherwise(
        "both_near"
    )
    similarity = _similarity(
        concat_ws(" ", "name", "mailbox"),
        concat_ws(" ", "matched_name", "matched_mailbox"),
    )
    pairs = join_lookup_table(
        matches.join(customers, "customer_id"),
        matched_customers,
        ["matched_customer_id"],
        customer_id,
    )
    return pairs.select(
        *CUSTOMER.names,
        matched_id,
        "matched_full_name",
        "matched_email",
        rule.alias("rule"),
        similarity.alias("similarity"),
    )
