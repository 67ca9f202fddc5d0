from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from swapmill.llm import queries
from swapmill.llm.sql import URL_VERDICTS_SQL
from swapmill.llm.url_filter import apply_url_rules
from tests.llm.corpus import counted, make_documents_df, with_conflicting_columns
from tests.llm.duck import count_sql_rows

# All URLs in this module are synthetic test data.
_EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "https://example.org",
    "https://example.org?next=/es/",
    "HTTP://Blog.EXAMPLE.org/es/1#x?y",
    "https://example.org/ES/",
    "https://badexample.org/es/",
    "https://example.org.evil.net/es/",
    "https://example.org:8080/es/",
    "https://É.com/fr/é?u=http://example.org/es/",
    "https://a\n.org/\n",
    "https://.org/",
    "https://" + "a." * 5000 + "example.org/en/1" + "0" * 50_000,
]


def reference_url_filter(pages, rules, default="allow") -> Counter:
    results = Counter()
    for page_id, url in pages:
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, _, verdict, rule = max(matching_rules, default=(0, 0, default, None))
        results[page_id, host, path, rule, verdict] += 1
    return results


def run_url_filter(spark, pages, rules, **options) -> Counter:
    pages_df = with_conflicting_columns(
        make_documents_df(spark, pages, ("page_id", "url"))
    )
    rules_df = spark.createDataFrame(rules, "host string, path string, verdict string")
    return counted(apply_url_rules(pages_df, rules_df, **options))


def test_handles_edge_case_urls_and_rules(spark):
    pages = [
        *enumerate(_EDGE_CASE_URLS),
        (6, _EDGE_CASE_URLS[6]),
        (None, _EDGE_CASE_URLS[6]),
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "/es/", None),
        ("org", "/ES/", "maybe"),
    ]
    raw_rules = [
        *queries.URL_RULES,
        *queries.URL_RULES,
        ("Evil.NET", None, "block"),
        *invalid_rules,
    ]
    normalised_rules = [*queries.URL_RULES, ("evil.net", "", "block")]
    assert run_url_filter(spark, pages, raw_rules) == reference_url_filter(
        pages, normalised_rules
    )


def test_deeply_nested_rules_apply_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(3)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "a-"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(1000)] + [
        f"http://a.b/x{n}" for n in range(500)
    ]
    pages = list(enumerate(urls))
    assert run_url_filter(spark, pages, rules, default="block") == reference_url_filter(
        pages, rules, "block"
    )


def test_handles_empty_inputs_and_rejects_invalid_default(spark):
    assert not run_url_filter(spark, [], queries.URL_RULES)
    assert set(run_url_filter(spark, [(1, "http://a.org/")], [])) == {
        (1, "a.org", "/", None, "allow")
    }
    with pytest.raises(ValueError):
        run_url_filter(spark, [], [], default="maybe")


def test_query_matches_reference_sql(spark, sample_dir):
    assert counted(queries.url_verdicts(spark, sample_dir)) == count_sql_rows(
        URL_VERDICTS_SQL, sample_dir
    )
