"""Small test corpora and pure Python reference implementations for the operators."""

import random
import re
import string

import pyarrow.parquet as pq

from tests.support import get_physical_plan

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = [
    "row",
    "cuts",
    "found",
    "clear",
    "set",
    "size",
    "line",
    "site",
    "salt",
    "x",
    "a.b",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\x0b\x0c\r",
    "one",
    " lead and trail ",
    "ÉCOLE école İstanbul ǅ straße",
    "日本語のテキスト 🙂🙂 \U0010ffff",
    "nul\x00inside \x00 \x1c\x85\xa0no break",
    "é ́combining",
    "x" * 70_000,
    "ab " * 30_000,
    "crlf one\r\ncrlf one\r\n",
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_corpus(spark, texts, ids=None, sources=None, langs=None):
    rows = zip(
        ids or range(len(texts)),
        texts,
        langs or ["en"] * len(texts),
        sources or ["site"] * len(texts),
        [text and len(text) or 0 for text in texts],
    )
    return spark.createDataFrame(list(rows), DOCUMENT_SCHEMA)


def with_colliding_columns(df):
    for name in COLLIDING_COLUMNS:
        df = df.selectExpr("*", f"'mine' AS `{name}`")
    return df


def preserves_colliding_columns(df):
    return {row[name] for row in df.collect() for name in COLLIDING_COLUMNS} == {"mine"}


def split_words(text, lower_case=False):
    text = (text or "").translate(_ASCII_LOWER if lower_case else {})
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def generate_text(seed, num_words):
    """Generate a text of random words that are unlikely to repeat."""
    rng = random.Random(seed)
    word_lengths = [rng.randint(3, 8) for _ in range(num_words)]
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=length))
        for length in word_lengths
    )


def sample(data_dir, table, scale="sf0.01"):
    return pq.read_table(f"{data_dir}/{scale}/{table}.parquet").to_pylist()


def has_no_python_udfs(df):
    return not re.search("Python|Pandas|Arrow", get_physical_plan(df))
