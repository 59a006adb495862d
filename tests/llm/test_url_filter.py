"""Tests for URL rule matching and block propagation to aliases. URLs and pages are synthetic."""

import re

from plangap.llm.queries import URL_RULES
from plangap.llm.url_filter import apply_url_rules, build_rule_table
from tests.compare import physical_plan, collect_rows
from tests.llm.corpus import table

PAGE_SCHEMA = "page_id long, url string, html string"


def run_url_filter(spark, pages, rules=URL_RULES, redirects=None):
    pages_df = table(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGE_SCHEMA
    )
    redirects = redirects and table(spark, redirects, "url string, target string")
    return apply_url_rules(pages_df, build_rule_table(spark, rules), redirects).sort(
        "page_id"
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTPS://A.Example.COM/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?u=http://a.net/es/": ("example.com", "", None, "allow"),
        "x://net/es/\n": ("net", "/es/\n", "net/es/", "block"),
        "http://É.net:81/fr/": ("É.net:81", "/fr/", None, "allow"),
        f"http://{'a.' * 5000}net/fr/": (
            f"{'a.' * 5000}net",
            "/fr/",
            "net/fr/",
            "block",
        ),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = run_url_filter(spark, [(url, None) for url in cases])
    assert collect_rows(result_df, "host", "path", "rule", "verdict") == list(
        cases.values()
    )
    assert not re.search("Python|InArrow|Pandas|NestedLoop", physical_plan(result_df))


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, no_broadcasts):
    def build_canonical_link(target: str) -> str:
        return f'<link rel="canonical" href="{target}">'

    blocked = "http://bad.net/es/1?a=1&b=2"
    cases = [
        (
            "http://a.org/1",
            "x" * 10**6 + build_canonical_link(blocked.replace("&", "&amp;")),
            "net/es/",
        ),
        ("http://a.org/x/y/2", "<LINK href='../../1' REL=canonical>", "net/es/"),
        (
            "http://b.org/",
            '<meta content="0; URL=//a.org/x/y/2" http-equiv="refresh">',
            "net/es/",
        ),
        ("https://www.a.org:443/1/?utm_source=feed#top", "", "net/es/"),
        ("http://www.example.com/en/3", build_canonical_link(blocked), None),
        ("http://c.org/start", None, "net/fr/"),
        ("http://bad.net/fr/9", build_canonical_link("/de/9"), None),
        ("http://bad.net/de/9", build_canonical_link("#self"), "net/fr/"),
        (
            "http://a.org/1?page=2",
            f'<a href="{blocked}"><link rel="next" href="{blocked}">',
            None,
        ),
        ("http://d.org/1", f"<!-- {build_canonical_link(blocked)} -->", None),
        ("http://d.org/2", f"<script>{build_canonical_link(blocked)}</script>", None),
        ("http://e.org/1", build_canonical_link("2"), None),
        ("http://e.org/2", build_canonical_link("./1"), None),
        (None, build_canonical_link(blocked), None),
    ]
    hops = [
        "http://c.org/start",
        "http://short.org/1",
        "http://short.org/2",
        "http://bad.net/fr/",
    ]
    redirects = [*zip(hops, hops[1:]), (None, None)]
    result_df = run_url_filter(spark, [case[:2] for case in cases], redirects=redirects)
    assert collect_rows(result_df, "url", "verdict", "blocked_by") == [
        (
            url,
            "block" if blocked_by or url == "http://bad.net/fr/9" else "allow",
            blocked_by,
        )
        for url, _, blocked_by in cases
    ]


def test_handles_tied_duplicate_and_invalid_rules(spark):
    rules = [
        ("block", "A.org", None),
        ("block", "b.org", "/"),
        ("allow", "b.org", "/"),
    ] * 2
    rules += [("block", None, "/"), ("maybe", "c.org", "/"), (None, "c.org", "/")]
    pages = [(1, "http://a.org", ""), (1, "http://a.org", ""), (1, "http://b.org/", "")]
    pages = table(spark, [*pages, (None, "http://c.org/", None)], PAGE_SCHEMA)
    result_df = apply_url_rules(pages, build_rule_table(spark, rules)).sort("url")
    assert collect_rows(result_df, "page_id", "rule", "verdict") == [
        (1, "a.org", "block"),
        (1, "a.org", "block"),
        (1, "b.org/", "allow"),
        (None, None, "allow"),
    ]


def test_empty_tables(spark):
    assert run_url_filter(spark, []).count() == 0
    assert collect_rows(
        run_url_filter(spark, [("http://a.net/es/", "")], rules=[]), "verdict"
    ) == [("allow",)]
