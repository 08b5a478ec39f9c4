"""All URLs in these tests are made up."""

import random
import re
from collections import Counter

import pytest

from lendscope.llm import queries
from lendscope.llm.settings import URL_RULES
from lendscope.llm.specs import URL_VERDICTS_SQL
from lendscope.llm.url_filter import RULES_SCHEMA, classify_urls
from tests.llm.corpora import assert_matches_sql, table
from tests.support import to_multiset, index_by_key


def run_url_filter(spark, pages, rules, **options):
    pages = table(spark, pages, "page_id long, url string")
    return classify_urls(pages, table(spark, rules, RULES_SCHEMA), **options)


def reference_url_filter(pages, rules):
    results = Counter()
    for page_id, url in pages:
        host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = host.encode().lower().decode(), slash + path
        matching_rules = [
            (len(suffix + prefix), verdict, len(suffix), suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
        results[page_id, host, path, rule, verdict] += 1
    return results


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.NET/en/a?b#c": ("example.net/en/", "allow"),
        "https://badexample.net/en/": ("net/", "block"),
        "https://example.net/EN/": ("net/", "block"),
        "https://example.net?/en/": (None, "allow"),
        "https://example.com/de": (None, "allow"),
        "https://example.com:80/de/": (None, "allow"),
        "https://a.org/fr/x://example.com/de/": ("org/fr/", "allow"),
        "example.com/de/": (None, "allow"),
    }
    actual = index_by_key(
        run_url_filter(spark, enumerate(cases), URL_RULES), "page_id", "rule", "verdict"
    )
    assert actual == dict(enumerate(cases.values()))


def test_many_rules_with_colliding_hash_prefixes(spark, as_if_large):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    pages = [
        (page_id, "http://" + "".join(generate_host_and_path()))
        for page_id in range(500)
    ]
    assert to_multiset(
        run_url_filter(spark, pages, rules, prefix_bytes=1)
    ) == reference_url_filter(pages, rules)


def test_edge_case_pages_and_rules_match_reference(spark):
    long_url = "http://" + "a." * 50_000 + "example.net/en/" + "b/" * 50_000
    pages = [
        (1, None),
        (2, ""),
        (3, "://"),
        (4, long_url),
        (None, "x://net/\n"),
        (5, "x://.net/"),
    ]
    pages += [(5, "x://.net/"), (5, "x://whole.test"), (6, "x://a.com/x")]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "/", None),
        ("co", "m/", "block"),
    ]
    actual = run_url_filter(
        spark,
        pages,
        [*URL_RULES, *URL_RULES, *invalid_rules, ("Whole.Test", None, "block")],
    )
    assert to_multiset(actual) == reference_url_filter(
        pages, [*URL_RULES, ("whole.test", "", "block")]
    )


def test_empty_inputs_and_default_verdict(spark):
    assert not to_multiset(run_url_filter(spark, [], URL_RULES))
    no_rules_df = run_url_filter(spark, [(1, "x://a/")], [], default="block")
    assert to_multiset(no_rules_df) == {(1, "a", "/", None, "block"): 1}
    with pytest.raises(ValueError):
        run_url_filter(spark, [], [], default="maybe")


def test_sample_pages_match_reference_sql(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    assert_matches_sql(result, sample_dir, "pages", URL_VERDICTS_SQL)
