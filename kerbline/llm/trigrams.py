"""A trigram inverted index and the translation of regular expressions into Boolean index queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and queries are
lowercased, so one index serves patterns of either case. A query may return false positives, but
never false negatives.
"""

import re
from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    bit_or,
    col,
    collect_list,
    explode,
    expr,
    is_valid_utf8,
    length,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    struct,
)

from kerbline.llm.corpus import text_or_empty

# Subpatterns that can match more strings than this are not expanded.
_MAX_STRINGS = 32
# Chunks of 1,024 characters plus a two-character overlap, so no trigram is lost at a boundary.
_OVERLAPPING_CHUNKS_PATTERN = r"(?s)(?=(.{3,1026})).{1,1024}"
# Syntax that Java and Python parse differently: nested or intersected character classes, octal
# escapes, and the flags for comments and Unicode case folding.
_UNSUPPORTED_SYNTAX_PATTERN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\[|&&|\\0|\(\?[a-zA-Z-]*[ux]"
)


class Clause(NamedTuple):
    """A conjunction (``&``) or disjunction (``|``) of subqueries."""

    sign: str
    parts: frozenset


# A trigram, a clause, or None if no trigram is required.
type Query = str | Clause | None


def _build_clause(operator: str, operands: set) -> Query:
    return (
        Clause(operator, frozenset(operands))
        if len(operands) > 1
        else next(iter(operands), None)
    )


def _all_of(queries: Iterable[Query]) -> Query:
    return _build_clause("&", set(queries) - {None})


def _any_of(queries: Iterable[Query]) -> Query:
    operands = set(queries)
    return None if None in operands else _build_clause("|", operands)


def _contains_any_query(strings: set[str]) -> Query:
    minimal_strings = [
        s for s in strings if not any(other in s for other in strings - {s})
    ]
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in minimal_strings
    )


def _cross_concat(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_STRINGS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_alternatives(alternatives: list[set[str] | None]) -> set[str] | None:
    return (
        None
        if None in alternatives
        else _cross_concat(set().union(*alternatives), {""})
    )


def _expand_sequence(nodes: Iterable) -> set[str] | None:
    return reduce(_cross_concat, map(_expand_node, nodes), {""})


def _expand_node(node: tuple) -> set[str] | None:
    """Return all strings a node matches if they are few and printable ASCII, otherwise None."""
    match node:
        case (syntax.LITERAL, code_point) if 0x20 <= code_point < 0x7F:
            return {chr(code_point).lower()}
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _):
            return {""}
        case (syntax.IN, members):
            return _union_alternatives([_expand_node(member) for member in members])
        case (syntax.BRANCH, (_, branches)):
            return _union_alternatives(
                [_expand_sequence(branch) for branch in branches]
            )
        case (syntax.SUBPATTERN, (*_, body)):
            return _expand_sequence(body)
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_count, max_count, body)) if (
            max_count <= 5
        ):
            return _union_alternatives(
                [_expand_sequence([*body] * n) for n in range(min_count, max_count + 1)]
            )
    return None


def _node_query(node: tuple) -> Query:
    match node:
        case (syntax.BRANCH, (_, branches)):
            return _any_of(map(_sequence_query, branches))
        case (syntax.SUBPATTERN, (*_, body)):
            return _sequence_query(body)
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_count, _, body)) if min_count:
            return _sequence_query([*body] * min(min_count, 3))
    return None


def _sequence_query(nodes: Iterable) -> Query:
    queries, literals = [], {""}
    for node in nodes:
        strings = _expand_node(node)
        if extended := _cross_concat(literals, strings):
            literals = extended
        else:
            queries += [
                _contains_any_query(literals),
                None if strings else _node_query(node),
            ]
            literals = strings or {""}
    return _all_of([*queries, _contains_any_query(literals)])


def trigram_query(pattern: str) -> Query:
    """Build the trigram query that a text must satisfy to match a Java regular expression.

    Uses Python's regex parser. Returns None (no constraint) if parsing fails or the pattern uses
    syntax that Python might interpret differently from Java.
    """
    if _UNSUPPORTED_SYNTAX_PATTERN.search(pattern):
        return None
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return None


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    if isinstance(query, Clause):
        return set().union(*map(trigrams_of, query.parts))
    return {query} - {None}


def doc_block_id() -> Column:
    """Return the index of the 64-id block containing ``doc_id``; a null id is treated as 0."""
    return expr("shiftright(coalesce(bigint(doc_id), 0), 6)")


def doc_bit_mask() -> Column:
    """Return the bit mask for ``doc_id`` in its block's postings bitmap."""
    return expr("shiftleft(1L, int(coalesce(bigint(doc_id), 0) & 63))")


def build_trigram_index(
    docs: DataFrame, include_trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build postings of ``trigram``, ``block`` and a bitmap of the block's matching ``documents``.

    Trigrams are three bytes of the lowercased text. Persist the full index for repeated searches,
    or pass ``include_trigrams`` to index only what one search needs. Posting lists are split into
    blocks, so a trigram that appears in every document does not become a hot key.
    """
    chunks = regexp_extract_all(
        lower(text_or_empty()), lit(_OVERLAPPING_CHUNKS_PATTERN), 1
    )
    trigrams = (
        docs.select(
            doc_block_id().alias("block"),
            doc_bit_mask().alias("bit"),
            explode(chunks.cast("array<binary>")).alias("piece"),
        )
        .withColumn("at", explode(sequence(lit(1), length("piece") - 2)))
        .selectExpr("block", "bit", "string(substring(piece, at, 3)) AS trigram")
    )
    predicate = (
        is_valid_utf8("trigram")
        if include_trigrams is None
        else col("trigram").isin(sorted(include_trigrams))
    )
    postings = trigrams.filter(predicate).groupBy("trigram", "block")
    return postings.agg(bit_or("bit").alias("documents"))


def _query_to_sql(query: str | Clause, trigram_ids: dict[str, int]) -> str:
    if isinstance(query, str):
        return f"coalesce(try_element_at(postings, {trigram_ids[query]}), 0L)"
    return f"({query.sign.join(sorted(_query_to_sql(part, trigram_ids) for part in query.parts))})"


def search_index(index: DataFrame, queries: Sequence[str | Clause]) -> DataFrame:
    """Return ``block`` and ``candidates`` (one bitmap per query) for blocks with any candidates."""
    trigrams = sorted(set().union(*map(trigrams_of, queries)))
    trigram_ids = {trigram: i for i, trigram in enumerate(trigrams, 1)}
    trigram_id = array_position(lit(trigrams), col("trigram")).cast("int")
    bitmaps_sql = ", ".join(_query_to_sql(query, trigram_ids) for query in queries)
    return (
        index.filter(col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct(trigram_id, "documents"))).alias(
                "postings"
            )
        )
        .selectExpr("block", f"array({bitmaps_sql}) AS candidates")
        .filter("exists(candidates, documents -> documents <> 0)")
    )
