import hashlib
import random
import re

from tallylake.llm import queries
from tallylake.llm.credentials import find_credentials, redact_credentials
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_colliding_columns,
    make_corpus,
    has_no_python_udfs,
    sample,
    with_colliding_columns,
)
from tests.support import to_multiset

# All credentials in this file are fake test values.
ACCESS_ID = "AKIA" + "EXAMPLE234567890"
BARE_KEY = "Made0Up1" * 5
HEX = "0123456789abcdef"
ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
STRONG_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 12),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]


def find_strong_spans(text, group=1):
    spans = [
        (*match.span(group), kind)
        for kind, pattern, min_length in STRONG_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def detect_spans(spark, texts, **options):
    spans_by_doc = dict(
        find_credentials(make_corpus(spark, texts), **options).collect()
    )
    return [
        [tuple(span) for span in spans_by_doc[doc_id]] for doc_id in range(len(texts))
    ]


def detect_values(spark, texts):
    texts_with_spans = zip(texts, detect_spans(spark, texts))
    return [
        [(kind, text[start:end]) for start, end, kind in spans]
        for text, spans in texts_with_spans
    ]


def test_strong_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "ToKeN",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é🙂",
        "AKIA",
    ]
    fragments += ["ABCDEFG", "0123abcd", "x/y_z+1.2-3", "passwd="]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, f"token=token = {HEX}", f"🙂{HEX} " * 5000]
    for text, spans in zip(texts, detect_spans(spark, texts)):
        strong_spans = [
            span for span in spans if span[2] in ("assign", "access", "hex")
        ]
        assert strong_spans == find_strong_spans(text)


def test_weak_matches_require_nearby_complementary_match(spark, either_join):
    cases = {
        "pwd=hunter2!": [],
        "user=ada host=db.test": [],
        f"see {BARE_KEY} here": [],
        "pwd=hunter2! secret=swordfish": [],
        "user=ada\n\npwd=hunter2!": [],
        "user=ada" + " " * 201 + "pwd=hunter2!": [],
        "é user=ada\npwd=hunter2!": [("login", "ada"), ("password", "hunter2!")],
        f"{ACCESS_ID} {BARE_KEY}": [("access", ACCESS_ID), ("key", BARE_KEY)],
        "db://ada:pw1@db.test:5432/x": [
            ("url_password", "pw1"),
            ("url_host", "db.test:5432"),
        ],
        "Server=db.test;token=made-up-token": [
            ("host", "db.test"),
            ("assign", "made-up-token"),
        ],
    }
    assert detect_values(spark, list(cases)) == list(cases.values())


def test_interval_join_matches_brute_force(spark):
    rng, texts, expected = random.Random(2), [], []
    for _ in range(150):
        text, spans, paragraph = "", [], 0
        for _ in range(12):
            kind, prefix = rng.choice([("login", "user="), ("password", "pwd=")])
            value = "z" * rng.randint(4, 50)
            separator = rng.choice([" ", " ", " ", "\n\n"])
            text += prefix + value
            spans.append((len(text) - len(value), len(text), kind, paragraph))
            text = text + separator + " " * rng.randint(0, 30)
            paragraph = paragraph + (separator != " ")
        texts.append(text)
        expected.append(
            [
                (start, end, kind)
                for start, end, kind, span_paragraph in spans
                if any(
                    k != kind and p == span_paragraph and max(s - end, start - e) <= 20
                    for s, e, k, p in spans
                )
            ]
        )
    assert detect_spans(spark, texts, reach=20) == expected


def test_redaction_merges_overlapping_spans_and_preserves_other_text(
    spark, either_join
):
    cases = {
        f'é token = "x{HEX}y" 🙂 {HEX}': 'é token = "[SECRET]" 🙂 [SECRET]',
        f"{HEX}{ACCESS_ID} end": "[SECRET] end",
        "user=ada pwd=hunter2!": "user=[SECRET] pwd=[SECRET]",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    result = redact_credentials(with_colliding_columns(make_corpus(spark, list(cases))))
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        enumerate(cases.values())
    )
    assert preserves_colliding_columns(result) and has_no_python_udfs(result)


def test_rows_with_duplicate_or_null_ids_are_scanned_independently(spark):
    docs = make_corpus(
        spark, [HEX, HEX, f" {HEX}", "clean", HEX], ids=[1, 1, 1, None, None]
    )
    actual = [
        (doc_id, *[span.start for span in spans])
        for doc_id, spans in find_credentials(docs).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        [(1, 0), (1, 0), (1, 1), (None,), (None, 0)]
    )


def test_empty_table(spark):
    assert find_credentials(make_corpus(spark, [])).isEmpty()
    assert redact_credentials(make_corpus(spark, [])).isEmpty()


def test_query_counts_and_hashes_strong_spans(spark, data_dir):
    expected = []
    for doc in sample(data_dir, "documents"):
        spans = find_strong_spans(doc["text"], group=0)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = [
            sum(span[2] == kind for span in spans) for kind, _, _ in STRONG_PATTERNS
        ]
        expected.append(
            (doc["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    result = queries.scan_credentials(spark, f"{data_dir}/sf0.01")
    assert to_multiset(result.drop("spans", "n_linked")) == to_multiset(expected)


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    cases = {
        f'🙂 Token = "{HEX}"': (1, 0, 1, "assign:2:27,hex:11:27", ""),
        f"my_API_KEY':{ACCESS_ID}": (1, 1, 0, "assign:3:32,access:12:32", ""),
        "passwd=twelve-chars user=ada": (1, 0, 0, "assign:0:19", ",login:25:28"),
        "password=eleven-char": (0, 0, 0, "", ""),
        None: (0, 0, 0, "", ""),
    }
    make_corpus(spark, list(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (
            doc_id,
            *counts,
            hashlib.sha256(strong_spans.encode()).hexdigest(),
            strong_spans + linked_spans,
        )
        for doc_id, (*counts, strong_spans, linked_spans) in enumerate(cases.values())
    ]
    assert to_multiset(
        queries.scan_credentials(spark, str(tmp_path)).drop("n_linked")
    ) == to_multiset(expected)
