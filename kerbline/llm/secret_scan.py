"""Credential detection and redaction using only built-in Spark functions.

Each rule's regex runs on the candidate documents returned by the trigram index. Only rules with no
required trigrams, such as the one for long hexadecimal numbers, scan every document.
"""

import codecs
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    expr,
    flatten,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from kerbline.llm import trigrams
from kerbline.llm.corpus import text_or_empty
from kerbline.operators.lineage import materialize

_SPANS_SCHEMA = "array<struct<start: int, rule: int, end: int>>"
# The decoder strips a leading BOM, so prepend one to preserve any BOM in the text itself.
_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


class SecretRule(NamedTuple):
    """A kind of secret and the Java regex that detects it, which must not match the empty string.

    A match is reported if its capture ``group`` has at least ``min_length`` characters. Shorter
    matches are discarded but still consume the matched text.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"\bgh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abpr]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]{10,}"),
    SecretRule("url_login", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` references it for every element of an array."""
    return transform(array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative values, doubling the stride log2(n) times."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    levels = sequence(lit(0), log2(size(values) + 1).cast("int"))
    return aggregate(levels, values.cast("array<int>"), scan_step)


def _utf32_substring(utf32_text: Column, start: Column, length: Column) -> Column:
    """Extract a substring from UTF-32 text. UTF-8 would require a scan from the start each time."""
    substring_bytes = substring(utf32_text, 4 * start + 1, 4 * length)
    return decode(concat(lit(_BYTE_ORDER_MARK), substring_bytes), "UTF-32")


def _find_match_spans(
    text: Column, rule: SecretRule, rule_index: int, is_candidate: Column
) -> Column:
    """Return a rule's match spans, computing offsets as running sums of gap and match lengths."""
    pattern = lit(rule.pattern)
    lengths = zip_with(
        split(text, rule.pattern),
        regexp_extract_all(text, pattern, 0),
        lambda gap, match: array(F.length(gap), coalesce(F.length(match), lit(0))),
    )

    def build_spans(offsets: Column) -> Column:
        return transform(
            regexp_extract_all(text, pattern, rule.group),
            lambda value, i: when(
                F.length(value) >= rule.min_length,
                struct(offsets[2 * i], lit(rule_index), offsets[2 * i + 1]),
            ),
        )

    spans = array_compact(
        _bind_once(_prefix_scan(flatten(lengths), lambda a, b: a + b), build_spans)
    )
    has_match = is_candidate & text.rlike(rule.pattern)
    return when(has_match, spans.cast(_SPANS_SCHEMA)).otherwise(
        array().cast(_SPANS_SCHEMA)
    )


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each input row as a ``doc`` struct, with the sorted match ``spans`` of all rules."""
    queries = [trigrams.trigram_query(rule.pattern) for rule in rules]
    indexed_queries = [query for query in queries if query is not None]
    df = docs.select(
        struct("*").alias("doc"),
        trigrams.doc_block_id().alias("block"),
        trigrams.doc_bit_mask().alias("bit"),
    )
    if indexed_queries:
        if index is None:
            index = trigrams.build_trigram_index(
                docs, set().union(*map(trigrams.trigrams_of, indexed_queries))
            )
        # Materialize the candidates so Spark can use their actual size to decide on a broadcast.
        df = df.join(
            materialize(trigrams.search_index(index, indexed_queries)), "block", "left"
        )

    def is_candidate(query: trigrams.Query) -> Column:
        if query is None:
            return lit(True)
        return expr(
            f"(coalesce(candidates[{indexed_queries.index(query)}], 0L) & bit) <> 0"
        )

    text = coalesce(col("doc.text").cast("string"), lit(""))
    spans_per_rule = [
        _find_match_spans(text, rule, rule_index, is_candidate(queries[rule_index]))
        for rule_index, rule in enumerate(rules)
    ]
    spans = sort_array(concat(array().cast(_SPANS_SCHEMA), *spans_per_rule))
    return df.select("doc", spans.alias("spans"))


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of (``kind``, ``start``, ``end``), for every row.

    Each rule finds its leftmost non-overlapping matches; matches of different rules may overlap.
    Offsets are zero-based code point positions and the end is exclusive. Secrets are sorted by
    start, then by rule order. ``index`` may be a stored ``build_trigram_index`` result for the same
    documents; otherwise an index is built for the rules' trigrams.

    Null or empty text has no secrets. Rows with duplicate or null ids are scanned independently,
    other columns are ignored, and empty input returns an empty result.
    """
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")
    secrets = transform(
        "spans",
        lambda span: struct(
            kinds[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    scanned = _scan_documents(
        docs.select("doc_id", text_or_empty().alias("text")), rules, index
    )
    return scanned.select("doc.doc_id", secrets.alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    marker: str = "[REDACTED]",
    index: DataFrame | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, preserving all rows and columns.

    Overlapping secrets share one marker. Text without secrets, including null, is left unchanged.
    """
    text, spans = col("doc.text"), col("spans")

    def redact_text(precomputed: Column) -> Column:
        utf32_text = precomputed["wide_text"]
        max_ends = precomputed["covered"]

        def redact_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            prefix = _utf32_substring(utf32_text, prev_end, span.start - prev_end)
            return when(span.start >= prev_end, concat(prefix, lit(marker)))

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(spans, redact_span), ""), suffix)

    ends = _prefix_scan(spans.getField("end"), greatest).alias("covered")
    redacted = _bind_once(
        struct(encode(text, "UTF-32").alias("wide_text"), ends), redact_text
    )
    doc = col("doc").withField("text", when(size(spans) > 0, redacted).otherwise(text))
    return _scan_documents(docs, rules, index).select(doc.alias("doc")).select("doc.*")
