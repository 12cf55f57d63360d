"""Tests for URL filtering and link extraction. All URLs are synthetic."""

from collections import Counter
from urllib.parse import urljoin

import pytest

from phenoloom.llm.jobs import URL_RULES
from phenoloom.llm.url_filter import RULE_SCHEMA, extract_declared_links, classify_urls
from tests.llm.support import count_row_occurrences, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string"
LINKS_SCHEMA = "source string, target string"


def test_longest_matching_rule_takes_precedence(table):
    cases = {
        "https://A.Example.ORG/en/12?x=/es/": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://example.org#/es/": ("example.org", "", None, "allow"),
        "x://com/de/\n://y/z": ("com", "/de/\n://y/z", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "http://a.net/bc": ("a.net", "/bc", "net/bc", "allow"),
        f"http://{'a.' * 50_000}com/de/": (
            f"{'a.' * 50_000}com",
            "/de/",
            "com/de/",
            "block",
        ),
        **dict.fromkeys(["example.org/es/", "", None], ("", "", None, "allow")),
    }
    rules = [
        *URL_RULES,
        *URL_RULES,
        ("block", "A.net", "/"),
        ("allow", "net", "/bc"),
        ("block", None, None),
    ]
    pages_df = with_clashing_columns(
        table(PAGES_SCHEMA, [(None, url) for url in cases] * 2)
    )
    classified_df = classify_urls(
        pages_df, table(RULE_SCHEMA, rules), table(LINKS_SCHEMA, [])
    )
    assert count_row_occurrences(
        classified_df, "host", "path", "rule", "verdict"
    ) == Counter([*cases.values()] * 2)


@pytest.mark.parametrize("allow_spreads", [True, False])
def test_blocks_propagate_to_aliases_without_overriding_allow_rules(
    table, request, allow_spreads
):
    if allow_spreads:
        request.getfixturevalue("nothing_is_small")
    chain = [f"http://hop{i}.net/" for i in (3, 9, 1, 7, 5, 2, 8)]
    links = [
        *zip(chain, [*chain[1:], "https://bad.com/de/uncrawled"], strict=True),
        (chain[4], chain[0]),
    ]
    links += [
        ("http://mixed.net/", "http://good.org/"),
        ("http://bad.com/de/2", "http://good.org/"),
    ]
    links += [
        ("http://free.net/", "http://free.net/"),
        ("http://free.net/", None),
        (None, "http://bad.com/de/2"),
    ]
    links += [("junk", "http://bad.com/de/2"), ("http://free.net/", "other junk")]
    urls = [
        "https://HOP3.net/#top",
        "http://hop3.net/?other",
        "http://good.org/",
        "http://bad.com/de/2",
    ]
    urls += ["http://mixed.net/", "http://free.net/", "junk"]
    pages_df = table(PAGES_SCHEMA, list(enumerate(urls)))
    rules_df = table(RULE_SCHEMA, URL_RULES)
    classified_rows = (
        classify_urls(pages_df, rules_df, table(LINKS_SCHEMA, links * 2), allow_spreads)
        .orderBy("page_id")
        .collect()
    )
    mixed_verdict = "allow" if allow_spreads else "block"
    assert [row.verdict for row in classified_rows] == [
        "block",
        "allow",
        "allow",
        "block",
        mixed_verdict,
        "allow",
        "allow",
    ]
    assert classified_rows[0].blocked_alias == "bad.com/de/uncrawled"


def test_extracts_canonical_and_meta_refresh_links(table):
    cases = {
        '<link rel="canonical" href="https://b.org/x?a=1&amp;b=2">': "https://b.org/x?a=1&b=2",
        "<link rel=icon href=i.png><LINK href='/root' REL='Canonical'/>": "http://a.org/root",
        '<meta content="0; URL=next.html" http-equiv="Refresh">': "http://a.org/dir/next.html",
        "<meta http-equiv=refresh content=\"5;url='//c.org/'\">": "http://c.org/",
        "<link rel=canonical href=?page=1>": "http://a.org/dir/page?page=1",
    }
    html_without_links = [
        '<meta http-equiv="refresh" content="30">',
        '<link data-rel="canonical" href="/no">',
        "",
        None,
    ]
    pages_df = table(
        "url string, html string",
        [
            ("http://a.org/dir/page?q=/1", html)
            for html in [*cases, *html_without_links]
        ],
    )
    assert count_row_occurrences(extract_declared_links(pages_df), "target") == Counter(
        (target,) for target in cases.values()
    )


def test_relative_link_resolution_matches_urljoin(table):
    base_url = "http://a.org/b/c/d?q"
    targets = [
        ".",
        "..",
        "./g",
        "../g",
        "../../../../g",
        "/./g",
        "g/.",
        "g/../h/",
        "g.",
        "..g",
        "g?y/../x",
        "g#s/./x",
    ]
    pages_df = table(
        "url string, html string",
        [(base_url, f'<link rel=canonical href="{target}">') for target in targets],
    )
    assert count_row_occurrences(extract_declared_links(pages_df), "target") == Counter(
        (urljoin(base_url, target),) for target in targets
    )


def test_handles_empty_tables_and_rejects_unknown_verdicts(table):
    pages_df = table(PAGES_SCHEMA, [(1, "http://a.org/")])
    links_df = table(LINKS_SCHEMA, [])
    assert (
        classify_urls(
            table(PAGES_SCHEMA, []), table(RULE_SCHEMA, URL_RULES), links_df
        ).count()
        == 0
    )
    assert (
        classify_urls(pages_df, table(RULE_SCHEMA, []), links_df).first().verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages_df, table(RULE_SCHEMA, [("deny", "org", "/")]), links_df)
