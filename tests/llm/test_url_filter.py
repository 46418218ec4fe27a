"""Tests for URL rules and their propagation to aliases, against hand-computed results. All URLs are synthetic."""

import random
from urllib.parse import urljoin, urlsplit

import pyarrow.parquet as pq

from millwright.llm import queries
from millwright.llm.url_filter import (
    extract_alias_links,
    filter_urls,
    resolve_url,
    create_rules_df,
)
from tests.llm import brute_force
from tests.support import assert_same_rows

LINKS_SCHEMA = "source string, target string"


def test_resolve_url_matches_urljoin(frame):
    bases = ["https://a.test/x/y/z.html?q=1#top", "http://a.test"]
    references = [
        "http://b.test/",
        "//c.test/d",
        "/e?f",
        "?g",
        "#h",
        "i/j",
        "./k",
        "../l",
        "../../../m",
    ]
    pairs = [(base, reference) for base in bases for reference in references]
    resolved_df = frame("base string, link string", pairs).select(
        resolve_url("base", "link")
    )
    assert_same_rows(resolved_df, [(urljoin(*pair),) for pair in pairs], ordered=True)


def test_resolve_url_matches_rfc_3986_examples(frame):
    # The normal and abnormal examples of RFC 3986, section 5.4, then dot segments in queries and absolute paths.
    examples = """
        g:h g:h   g /b/c/g   ./g /b/c/g   g/ /b/c/g/   /g /g   //g http://g   ?y /b/c/d;p?y   g?y /b/c/g?y
        #s /b/c/d;p?q#s   g#s /b/c/g#s   g?y#s /b/c/g?y#s   ;x /b/c/;x   g;x /b/c/g;x   g;x?y#s /b/c/g;x?y#s
        . /b/c/   ./ /b/c/   .. /b/   ../ /b/   ../g /b/g   ../.. /   ../../ /   ../../g /g
        ../../../g /g   ../../../../g /g   /./g /g   /../g /g   g. /b/c/g.   .g /b/c/.g   g.. /b/c/g..   ..g /b/c/..g
        ./../g /b/g   ./g/. /b/c/g/   g/./h /b/c/g/h   g/../h /b/c/h   g;x=1/./y /b/c/g;x=1/y   g;x=1/../y /b/c/y
        g?y/./x /b/c/g?y/./x   g?y/../x /b/c/g?y/../x   g#s/./x /b/c/g#s/./x   g#s/../x /b/c/g#s/../x   http:g http:g
        p?u=a/../b /b/c/p?u=a/../b   /en/../de/p /de/p   https://z/en/../de/p https://z/de/p   //z/./x/.. http://z/
    """.split()
    links = ["", *examples[::2]]
    targets = ["/b/c/d;p?q", *examples[1::2]]
    links_df = frame(
        "base string, link string", [("http://a/b/c/d;p?q", link) for link in links]
    )
    expected = [("http://a" * target.startswith("/") + target,) for target in targets]
    assert_same_rows(
        links_df.select(resolve_url("base", "link")), expected, ordered=True
    )


def test_extracts_alias_links_from_html(cluttered):
    target_by_html = {
        '<LINK href="/a?x=1&amp;y=2" REL="Canonical">': "http://site.test/a?x=1&y=2",
        "<p>" * 200_000 + "<link\nrel=canonical href=b>": "http://site.test/dir/b",
        """<meta http-equiv="Refresh" content="0; URL='https://c.test/'">""": "https://c.test/",
        '<meta http-equiv="refresh" content="30"><link rel="stylesheet" href="d.css"><link rel=canonical>': None,
        '<!-- <link rel="canonical" href="/e"> --><script>"<link rel=canonical href=/f>"</script>': None,
        "": None,
        None: None,
    }
    pages_df = cluttered(
        "url string, html string",
        [("http://site.test/dir/page", html) for html in target_by_html],
    )
    assert_same_rows(
        extract_alias_links(pages_df).select("target"),
        zip(filter(None, target_by_html.values())),
    )


def test_longest_matching_rule_applies_to_edge_case_urls(spark, cluttered, frame):
    rules = [
        *queries.URL_RULES,
        ("block", "ORG", "/fr/"),
        ("block", "all.test", None),
        (None, "com", "/"),
    ]
    expected = {
        "HTTP://WWW.Example.NET/en/A?x#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://É.example.com/de/\n": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "http://a.org/fr/": ("a.org", "/fr/", "org/fr/", "allow"),
        "x?to=://all.test": ("all.test", "", "all.test", "block"),
        "http://"
        + "a." * 50_000
        + "net/": ("a." * 50_000 + "net", "/", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = cluttered(
        "page_id long, url string", [(None, url) for url in expected] * 2
    )
    verdicts_df = filter_urls(
        pages_df, create_rules_df(spark, rules), frame(LINKS_SCHEMA, [])
    )
    assert_same_rows(
        verdicts_df.select("host", "path", "rule", "verdict"),
        list(expected.values()) * 2,
    )


def test_block_rules_propagate_to_aliases_unless_explicitly_allowed(spark, frame):
    links = [
        ("http://short.test/1", "http://uncrawled.test/"),
        ("https://UNCRAWLED.test#x", "http://spam.net/a"),
        ("http://mirror.test/", "http://short.test/1"),
        ("http://spam.net/a", "http://mirror.test/"),
        ("http://spam.net/b", "http://example.net/en/b"),
        ("http://copy.test/b", "http://spam.net/b"),
        ("http://plain.test/1", "http://plain.test/2"),
        (None, "http://spam.net/c"),
        ("broken", "http://spam.net/c"),
    ]
    expected = {
        "http://short.test/1": (None, "block", "net/"),
        "http://short.test/1?other": (None, "allow", None),
        "https://mirror.test/#top": (None, "block", "net/"),
        "http://spam.net/b": ("net/", "block", None),
        "http://example.net/en/b": ("example.net/en/", "allow", None),
        "http://copy.test/b": (None, "allow", "example.net/en/"),
        "http://plain.test/1": (None, "allow", None),
        "broken": (None, "allow", None),
        None: (None, "allow", None),
    }
    pages_df = frame("page_id long, url string", enumerate(expected))
    verdicts_df = filter_urls(
        pages_df,
        create_rules_df(spark, queries.URL_RULES),
        frame(LINKS_SCHEMA, links * 2),
    )
    assert_same_rows(
        verdicts_df.drop("host", "path"),
        [(i, *row) for i, row in enumerate(expected.values())],
    )


def test_filter_urls_handles_empty_inputs(spark, frame):
    assert filter_urls(
        frame("page_id long, url string", []),
        create_rules_df(spark, []),
        frame(LINKS_SCHEMA, []),
    ).isEmpty()


def test_url_verdicts(spark, corpus_dir):
    expected = []
    for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist():
        host, path = urlsplit(page["url"])[1:3]
        matches = [
            (h + p, a)
            for a, h, p in queries.URL_RULES
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(
            (
                page["page_id"],
                host,
                path,
                *max(matches, key=lambda m: len(m[0]), default=(None, "allow")),
            )
        )
    assert_same_rows(
        queries.url_verdicts(spark, corpus_dir).drop("inherited_rule"), expected
    )


def test_url_verdicts_propagate_through_alias_chains_cycles_and_hubs(
    spark, frame, tmp_path
):
    rng = random.Random(6)
    sites = ["a.test/x/"] * 12 + ["spam.net/x/", "example.net/en/", "example.com/de/"]
    urls = [
        f"http://{rng.choice(sites) if i >= 300 else 'a.test/x/'}{i}"
        for i in range(900)
    ] + ["http://spam.net/end"]
    chain = {i: i + 1 for i in range(99)} | {99: 900}
    hub = dict.fromkeys(range(100, 290), 301)
    cycle = {i: 290 + (i + 1) % 10 for i in range(290, 300)}
    targets = (
        chain | hub | cycle | {i: rng.randrange(300, 900) for i in range(300, 900, 2)}
    )
    tags = [
        '<link rel="canonical" href="{}">',
        '<meta http-equiv="refresh" content="0; url={}">',
    ]
    html_by_id = {
        i: rng.choice(tags).format(urls[j].replace("/x/", "/x/y/../"))
        for i, j in targets.items()
    }
    rows = [(i, url, html_by_id.get(i)) for i, url in enumerate(urls)]
    frame("page_id long, url string, html string", rows).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    direct_verdicts = [
        None if ".test" in url else "allow" if "/en/" in url else "block"
        for url in urls
    ]
    component = brute_force.components(range(len(urls)), targets.items())
    alias_verdicts = [
        {direct_verdicts[j] for j in component if component[j] == component[i]} - {None}
        for i in component
    ]
    expected = [
        (
            i,
            direct_verdicts[i]
            or ("block" if alias_verdicts[i] == {"block"} else "allow"),
        )
        for i in component
    ]
    assert expected[0] == (0, "block") and {"allow", "block"} in alias_verdicts
    assert_same_rows(
        queries.url_verdicts(spark, str(tmp_path)).select("page_id", "verdict"),
        expected,
    )
