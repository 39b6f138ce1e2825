"""Tests for URL filter rules and their propagation to aliases. All URLs are fictitious."""

from urllib.parse import urljoin

from pyspark.sql import functions as F

from cartulary.llm import queries
from cartulary.llm.url_filter import classify_urls, resolve_url
from tests.llm.corpus import documents
from tests.support import get_extract_dir, values

URL_RULES_SQL = """VALUES ('block', 'bad.test', '/'), ('allow', 'BAD.test', '/ok/'), ('block', 'x.bad.test', '/ok/'),
    ('block', 'tie.test', NULL), ('allow', 'tie.test', ''), ('block', NULL, '/') AS rules(action, host, path)"""


def pages(spark, urls: list, htmls: list | None = None, ids: list | None = None):
    docs_df = documents(spark, htmls or [None] * len(urls), ids, url=urls, host=urls)
    return docs_df.toDF("page_id", "html", "url", "host")


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Bad.TEST/Page?q=/ok/#x": (
            "a.bad.test",
            "/Page",
            "bad.test/",
            "block",
        ),
        "https://bad.test/ok/1": ("bad.test", "/ok/1", "bad.test/ok/", "allow"),
        "https://x.bad.test/ok/1": ("x.bad.test", "/ok/1", "x.bad.test/ok/", "block"),
        "https://notbad.test/": ("notbad.test", "/", None, "allow"),
        "https://bad.test?to=http://b/": ("bad.test", "", None, "allow"),
        "https://tie.test/": ("tie.test", "/", "tie.test", "allow"),
        "https://É.test/"
        + "a" * 100_000: ("É.test", "/" + "a" * 100_000, None, "allow"),
        "bad.test/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        pages(spark, [*cases, None], ids=[*range(len(cases)), 8]),
        spark.sql(URL_RULES_SQL),
    )
    actual = values(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == [*cases.values(), cases[None]]
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_block_propagates_to_aliases_unless_one_is_explicitly_allowed(spark):
    canonical_link = '<LINK href="{}" rel=canonical>'.format
    cases = [
        ("http://a.test/1", canonical_link("//b.test/x/2"), "block"),
        (
            "https://b.test/x/2#top",
            "<meta http-equiv='Refresh' content='0; URL=../3?a=1&amp;b=2'>",
            "block",
        ),
        ("http://c.test/1", canonical_link("http://bad.test/4"), "allow"),
        ("http://bad.test/ok/5", canonical_link("/4"), "allow"),
        ("http://bad.test/4", "", "block"),
        ("http://d.test/", f"<!-- {canonical_link('http://bad.test/')} -->", "allow"),
    ]
    urls, htmls, expected_verdicts = map(list, zip(*cases))
    redirects_df = spark.sql(
        "VALUES ('http://b.test/3?a=1&b=2', 'http://bad.test/end'), (NULL, NULL) AS r(url, target)"
    )
    classified_df = classify_urls(
        pages(spark, urls, htmls), spark.sql(URL_RULES_SQL), redirects_df
    )
    actual = values(classified_df, "page_id", "verdict", "blocked_alias")
    assert [verdict for _, verdict, _ in actual] == expected_verdicts
    assert actual[0][2] == "bad.test/end"


def test_resolve_url_matches_urljoin(spark):
    base_url = "https://a.test/x/y/page?q=1#f"
    targets = [
        "z",
        "./z/",
        "../z?k=../v",
        "../../../z",
        "/z",
        "//b.test/z",
        "?k=2",
        "http://c.test",
    ]
    resolved_df = documents(spark, targets).select(
        "doc_id", resolve_url(F.lit(base_url), F.col("text")).alias("url")
    )
    assert values(resolved_df, "doc_id", "url") == [
        (doc_id, urljoin(base_url, url)) for doc_id, url in enumerate(targets)
    ]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, []), spark.sql(URL_RULES_SQL).limit(0)).isEmpty()


def test_query_applies_url_rules(spark):
    verdicts_df = (
        queries.url_verdicts(spark, get_extract_dir("sf0.01"))
        .select("rule", "verdict")
        .distinct()
    )
    assert dict(values(verdicts_df, "rule", "verdict")) == {
        None: "allow",
        "net/": "block",
        "example.net/en/": "allow",
        "example.com/de/": "block",
        "org/fr/": "allow",
    }
