"""Detect and redact credentials, including those only identifiable from a combination of parts.

A credential has up to three parts: an identifier, a secret and an endpoint. Matches of strong rules
are always reported. Weak matches, such as a short password, a user name or a host, are common in
harmless text, so they are reported only if a complementary part is nearby in the same paragraph:
a secret needs an identifier or an endpoint, and vice versa.

Texts are scanned within their input partitions, and only match offsets are shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    exists,
    explode,
    expr,
    floor,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallylake.llm.frames import (
    broadcast_if_small,
    join_on_row_key,
    let,
    row_key,
    unique_column_name,
)
from tallylake.sources.workspace import keep

PROXIMITY_CHARS = 200
PLACEHOLDER = "[SECRET]"


class CredentialRule(NamedTuple):
    """A regex rule whose only capture group defines the span and must end the match.

    Spans shorter than ``least`` characters are discarded. ``marks`` is a substring prefilter: a
    text that contains none of them cannot match, so the regex is skipped.
    """

    name: str
    pattern: str
    is_secret: bool
    least: int = 1
    marks: tuple[str, ...] = ("",)


def _build_assignment_pattern(name_pattern: str, value_pattern: str) -> str:
    return rf"""(?i:{name_pattern})["']?\x20*[:=]\x20*["']?({value_pattern})"""


_ASSIGNMENT_OPERATORS = (":", "=")
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_WEAK_NAMES = (
    rf"{_SECRET_NAMES}|passphrase|pwd|(?<![a-z])pass|(?:secret|access|account)_?key"
)
_LOGIN_NAMES = (
    r"(?<![a-z])(?:user(?:_?name|[_ ]?id)?|uid|login|(?:client|app|account|key)_?id)"
)
_HOST_NAMES = r"(?<![a-z])(?:host(?:name)?|server|endpoint)"
_UNQUOTED_VALUE = r"""[!-~&&[^"',;]]+"""
_BASE64 = "[A-Za-z0-9+/]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64}{{0,87}}[{char_range}])" for char_range in ("A-Z", "a-z", "0-9")
)
_BARE_KEY = rf"(?<!{_BASE64})(?={_BASE64}{{32}}){_MIXED_CHARS_LOOKAHEAD}({_BASE64}{{32,88}}+={{0,2}})(?!{_BASE64})"
_SCHEME = r"(?<=[a-z0-9])://"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*(?<![.-])(?::[0-9]{1,5})?"
_URL_USER = "[A-Za-z0-9._~%+-]"

STRONG_RULES = (
    CredentialRule(
        "assign",
        _build_assignment_pattern(_SECRET_NAMES, "[A-Za-z0-9+/_.=-]+"),
        True,
        12,
        _ASSIGNMENT_OPERATORS,
    ),
    CredentialRule("access", "(AKIA[A-Z0-9]{14,})", False, marks=("AKIA",)),
    CredentialRule("hex", "([0-9a-f]{16,})", True),
)
WEAK_RULES = (
    CredentialRule(
        "password",
        _build_assignment_pattern(_WEAK_NAMES, _UNQUOTED_VALUE),
        True,
        4,
        _ASSIGNMENT_OPERATORS,
    ),
    CredentialRule(
        "url_password",
        rf"{_SCHEME}{_URL_USER}*+:([!-~&&[^@/]]++)(?=@)",
        True,
        marks=("://",),
    ),
    CredentialRule("key", _BARE_KEY, True),
    CredentialRule(
        "login",
        _build_assignment_pattern(_LOGIN_NAMES, _UNQUOTED_VALUE),
        False,
        2,
        _ASSIGNMENT_OPERATORS,
    ),
    CredentialRule(
        "host",
        _build_assignment_pattern(_HOST_NAMES, rf"(?![a-z]+://){_HOST}"),
        False,
        2,
        _ASSIGNMENT_OPERATORS,
    ),
    CredentialRule(
        "url_host", rf"{_SCHEME}(?:[!-~&&[^@/]]++@)?({_HOST})", False, marks=("://",)
    ),
)
_PARAGRAPH_END = CredentialRule("paragraph_end", r"(\n[\x20\t\r]*\n)", False)
_ALL_RULES = (*STRONG_RULES, *WEAK_RULES, _PARAGRAPH_END)


def find_credentials(
    docs: DataFrame, reach: int = PROXIMITY_CHARS, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, a list of ``(start, end, kind)``, for each row of ``docs``.

    Offsets are zero-based, in code points, and the end is exclusive. A span covers the value, not
    the name it is assigned to. Spans are ordered by start, then by rule order. Spans of the same
    kind never overlap. Two parts count as nearby if at most ``reach`` characters separate them.

    With ``whole_matches``, a strong span covers the full regex match, so an assignment starts at
    its name. The same matches are reported either way.

    Null and empty texts have no spans. Duplicate rows, and rows with a null or duplicate id, are
    each evaluated on their own text. Other columns are ignored.
    """
    matches = _filter_confirmed_matches(docs, reach)
    if whole_matches:
        matches = matches.withColumn(
            "start", expr("if(is_strong, start - lead_in, start)")
        )
    spans_per_row = matches.groupBy("row").agg(
        _collect_sorted_spans("start", "kind", "end")
    )
    rule_names = lit([rule.name for rule in _ALL_RULES])
    spans = transform(
        coalesce("spans", array()),
        lambda span: struct(
            span.start.alias("start"),
            span.end.alias("end"),
            rule_names[span.kind].alias("kind"),
        ),
    )
    return (
        docs.select(row_key().alias("row"))
        .join(broadcast_if_small(keep(spans_per_row, "credentials")), "row", "left")
        .select("row.doc_id", spans.alias("spans"))
    )


def redact_credentials(
    docs: DataFrame, placeholder: str = PLACEHOLDER, reach: int = PROXIMITY_CHARS
) -> DataFrame:
    """Replace each credential span with ``placeholder``, merging overlapping or adjacent spans.

    All rows and columns are returned, and a null text stays null.
    """
    span_window = Window.partitionBy("row").orderBy("byte_start", "byte_end", "kind")
    max_previous_end = F.max("byte_end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = struct(
        coalesce("covered", lit(0)).alias("start"), col("byte_start").alias("end")
    )
    follows_gap = expr("(byte_start <= covered) IS NOT TRUE")
    ranges_col = unique_column_name(docs, "clear")
    unredacted_ranges = struct(
        sort_array(collect_list(when(follows_gap, gap))).alias("gaps"),
        F.max("byte_end").alias("rest"),
    )
    spans = _filter_confirmed_matches(docs, reach).withColumn(
        "covered", max_previous_end
    )
    ranges_per_row = keep(
        spans.groupBy("row").agg(unredacted_ranges.alias(ranges_col)), "redactions"
    )

    # Slice by byte offset for random access; character offsets need a scan from the start.
    def redact(text_bytes: Column) -> Column:
        def decode_range(start: Column, end: Column) -> Column:
            return text_bytes.substr(
                (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        segments = transform(
            col(ranges_col).gaps, lambda gap: decode_range(gap.start, gap.end)
        )
        return concat_ws(
            placeholder,
            segments,
            decode_range(col(ranges_col).rest, F.length(text_bytes)),
        )

    redacted_text = when(
        col(ranges_col).isNotNull(), let(col("text").cast("binary"), redact)
    )
    return (
        join_on_row_key(docs, ranges_per_row)
        .withColumn("text", coalesce(redacted_text, "text"))
        .drop(ranges_col)
    )


def _collect_sorted_spans(*fields: str) -> Column:
    return sort_array(collect_list(struct(*fields))).alias("spans")


def _extract_matches(kind: CredentialRule) -> Column:
    """Extract a rule's matches, each with its end offset relative to the previous match's end."""
    text, pattern = col("text"), lit(kind.pattern)
    matches = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, 1).alias("value"),
    )

    def to_match_struct(match: Column, index: Column) -> Column:
        consumed_text = concat(match.gap, match.whole)
        return struct(
            lit(_ALL_RULES.index(kind)).alias("kind"),
            index.alias("number"),
            F.length(consumed_text).alias("step"),
            octet_length(consumed_text).alias("byte_step"),
            F.length(match.value).alias("length"),
            (F.length(match.whole) - F.length(match.value)).alias("lead_in"),
        )

    has_marker = exists(lit(list(kind.marks)), lambda marker: text.contains(marker))
    match_structs = transform(
        F.filter(matches, lambda match: match.whole.isNotNull()), to_match_struct
    )
    return when(has_marker & text.rlike(kind.pattern), match_structs).otherwise(array())


def _explode_matches(docs: DataFrame) -> DataFrame:
    """Return one row per strong or weak match, with its offsets and paragraph index."""
    strong_matches, weak_matches = (
        concat(*map(_extract_matches, rules)) for rules in (STRONG_RULES, WEAK_RULES)
    )
    weak_with_paragraph_ends = let(
        weak_matches,
        lambda matches: when(size(matches) == 0, matches).otherwise(
            concat(matches, _extract_matches(_PARAGRAPH_END))
        ),
    )
    rule_index = col("kind")
    length = col("length")
    cumulative_window = Window.partitionBy("row", "kind").orderBy("number")
    is_paragraph_end = rule_index == _ALL_RULES.index(_PARAGRAPH_END)
    is_strong = rule_index < len(STRONG_RULES)
    return (
        docs.select(row_key().alias("row"), "text")
        .select("row", inline(concat(strong_matches, weak_with_paragraph_ends)))
        .distinct()
        .repartition("row")
        .withColumns(
            {
                "end": F.sum("step").over(cumulative_window),
                "byte_end": F.sum("byte_step").over(cumulative_window),
            }
        )
        .filter(length >= lit([rule.least for rule in _ALL_RULES])[rule_index])
        .select(
            "row",
            "kind",
            (col("end") - length).alias("start"),
            "end",
            "lead_in",
            # Values are ASCII, so byte length equals character length.
            (col("byte_end") - length).alias("byte_start"),
            "byte_end",
            is_strong.alias("is_strong"),
            lit([rule.is_secret for rule in _ALL_RULES])[rule_index].alias("is_secret"),
            count_if(is_paragraph_end)
            .over(Window.partitionBy("row").orderBy("end"))
            .alias("scope"),
            F.max(is_strong)
            .over(Window.partitionBy("row", "end", "length"))
            .alias("is_known"),
        )
        .filter(~is_paragraph_end & (is_strong | ~col("is_known")))
        .drop("is_known")
    )


def _filter_confirmed_matches(docs: DataFrame, reach: int) -> DataFrame:
    """Return all strong matches, plus the weak matches that have a complementary part nearby.

    Uses a binned range join. Each paragraph is split into bins narrower than any match's search
    range (``reach`` on both sides). A search range therefore cannot fall between two matches that
    overlap the same bin, so testing their bounding interval is exact. Each weak match joins at most
    one row per bin, however many matches the paragraph has.
    """
    matches = keep(_explode_matches(docs), "credential-parts")
    start, end = col("start"), col("end")

    def explode_bins(lower: Column, upper: Column) -> Column:
        return explode(sequence(floor(lower / (reach + 1)), floor(upper / (reach + 1))))

    bin_bounds = (
        matches.withColumn("cell", explode_bins(start, end))
        .groupBy("row", "scope", "cell", (~col("is_secret")).alias("is_secret"))
        .agg(F.min(start).alias("first"), F.max(end).alias("last"))
    )
    confirmed_weak_matches = (
        matches.filter(~col("is_strong"))
        .withColumn("cell", explode_bins(start - reach, end + reach))
        .join(bin_bounds, ["row", "scope", "cell", "is_secret"])
        .filter((col("first") <= end + reach) & (col("last") >= start - reach))
        .select(matches.columns)
        .distinct()
    )
    return matches.filter("is_strong").unionByName(confirmed_weak_matches)
