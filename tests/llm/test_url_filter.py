import random

import pytest

from kerbline.llm.jobs import URL_RULES, url_verdicts
from kerbline.llm.url_filter import UrlRule, build_trie, classify_urls
from tests.llm.samples import run_reference_sql, table
from tests.support import assert_same_rows

VERDICT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def create_pages_df(spark, urls):
    return table(spark, [(url, 7, 8) for url in urls], "url string, rule int, best int")


def test_url_verdicts_job_matches_reference_sql(spark, city):
    assert_same_rows(
        url_verdicts(spark, city), run_reference_sql(city, "pages", "url_verdicts")
    )


def test_parses_and_matches_urls_on_host_and_path_boundaries(spark):
    long_path = "/es/" + "a/" * 100_000
    expected = [
        (
            "x://WWW.Example.com/en/a?x",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.example.com/en/#/",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.example.com/en/#/",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None, "allow"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("://É.NET/fr/\n", "É.net", "/fr/\n", "net/fr/", "block"),
        (f"ftp://net{long_path}", "net", long_path, "net/es/", "block"),
        ("a.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        create_pages_df(spark, [row[0] for row in expected]), URL_RULES
    )
    assert_same_rows(
        classified_df.select(*VERDICT_COLUMNS, "best"), [(*row, 8) for row in expected]
    )


@pytest.mark.parametrize("rules_per_trie", [1000, 25])
def test_trie_lookup_matches_brute_force(spark, rules_per_trie):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("ab/.", k=rng.randint(0, 3)))

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *generate_host_and_path())
        for _ in range(70)
    ]
    expected = []
    for host, path in (generate_host_and_path() for _ in range(400)):
        matching_rules = [
            (
                len(rule.host + rule.path),
                len(rule.host),
                rule.verdict,
                rule.host + rule.path,
            )
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        *_, verdict, rule_name = max(matching_rules, default=("block", None))
        expected.append((f"x://{host}{path}", host, path, rule_name, verdict))
    classified_df = classify_urls(
        create_pages_df(spark, [row[0] for row in expected]),
        rules,
        "block",
        rules_per_trie,
    )
    assert_same_rows(classified_df.select(*VERDICT_COLUMNS), expected)


def test_handles_empty_inputs_and_rejects_unknown_verdicts(spark):
    assert classify_urls(create_pages_df(spark, []), URL_RULES).isEmpty()
    assert (
        classify_urls(create_pages_df(spark, ["x://a/"]), []).first().verdict == "allow"
    )
    with pytest.raises(ValueError, match="maybe"):
        build_trie([UrlRule("maybe", "com")])
