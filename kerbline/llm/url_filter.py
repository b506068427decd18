"""Allow and block lists for URLs, matched in a trie of reversed host labels and path segments."""

from collections.abc import Iterable, Iterator
from itertools import batched
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    regexp_extract,
    struct,
    translate,
)

from kerbline.operators.lineage import materialize_and_release

VERDICTS = ("allow", "block")
RULES_PER_TRIE = 500_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)
# Field order defines precedence: matches are compared as structs and the greatest wins.
_MATCH_SCHEMA = "struct<length: int, host_length: int, verdict: string, rule: string>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
# Trie nodes are dicts keyed by host label plus a dot, or path segment plus a slash. This key holds
# the rules that end at the node, indexed by the path suffix after the last slash.
_TERMINAL_KEY = ""


class UrlRule(NamedTuple):
    """A verdict for the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def _split_host_and_path(host: str, path: str) -> tuple[list[str], list[str]]:
    return [f"{label}." for label in reversed(host.split("."))], path.split("/")


def build_trie(rules: Iterable[UrlRule]) -> dict:
    """Build a trie of nested dicts from the top-level domain to each rule's last path segment."""
    root: dict = {}
    for verdict, host, path in rules:
        if verdict not in VERDICTS:
            raise ValueError(
                f"A rule's verdict must be one of {VERDICTS}, not {verdict!r}."
            )
        host = (host or "").translate(_LOWER_CASE)
        path = path or ""
        labels, (*segments, last_segment) = _split_host_and_path(host, path)
        node = root
        for key in (*labels, *(f"{segment}/" for segment in segments)):
            node = node.setdefault(key, {})
        terminal_rules = node.setdefault(_TERMINAL_KEY, {})
        match = (len(host + path), len(host), verdict, host + path)
        terminal_rules[last_segment] = max(
            match, terminal_rules.get(last_segment, match)
        )
    return root


def _iter_matches(trie: dict, host: str, path: str) -> Iterator[tuple]:
    labels, segments = _split_host_and_path(host, path)
    host_node = trie
    for label in labels:
        if (host_node := host_node.get(label)) is None:
            return
        node = host_node
        for segment in segments:
            terminal_rules = node.get(_TERMINAL_KEY, {})
            if len(terminal_rules) <= len(segment):
                prefixes = filter(segment.startswith, terminal_rules)
            else:
                prefixes = terminal_rules.keys() & (
                    segment[:end] for end in range(len(segment) + 1)
                )
            yield from map(terminal_rules.get, prefixes)
            if (node := node.get(f"{segment}/")) is None:
                break


def _longest_match(trie: Broadcast) -> Column:
    @arrow_udf(_MATCH_SCHEMA)
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        matches = [max(_iter_matches(trie.value, *url), default=None) for url in urls]
        return pa.array(matches, _MATCH_ARROW_TYPE)

    return longest_match("host", "path")


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = "allow",
    rules_per_trie: int = RULES_PER_TRIE,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` based on ``url``.

    The host follows the first ``://`` and has A-Z lowercased; the path ends before ``?`` or ``#``.
    The rule with the longest host plus path wins. Ties go to the longer host, then to block rules.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    Requires no shuffle. Each broadcast trie holds at most ``rules_per_trie`` rules: a longer list,
    which may be a lazy iterator, takes one pass over the pages per trie.

    A null URL, or one without ``://``, has an empty host and path. The row count is preserved, and
    input columns with the same names as the four new ones are replaced.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}, not {default!r}.")
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    materialized = classified = pages.select(
        struct("*").alias("page"),
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
        lit(None).cast(_MATCH_SCHEMA).alias("best"),
    )
    for batch_index, rule_batch in enumerate(batched(rules, rules_per_trie)):
        if batch_index:
            materialized = classified = materialize_and_release(
                materialized, classified
            )
        trie = pages.sparkSession.sparkContext.broadcast(build_trie(rule_batch))
        classified = classified.withColumn(
            "best", greatest("best", _longest_match(trie))
        )
    return classified.withColumn(
        "page", col("page").dropFields("host", "path", "rule", "verdict")
    ).select(
        "page.*",
        "host",
        "path",
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )
