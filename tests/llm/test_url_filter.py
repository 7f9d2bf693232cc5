from collections import Counter

from forecourt.llm import queries
from forecourt.llm.url_filter import (
    classify_urls,
    extract_alias_links,
    build_rule_table,
)
from tests.compare import assert_same_table
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_multiset,
    run_sql,
    with_clashing_columns,
)

# All URLs and pages in these tests are synthetic.
ALIAS_RULES = [("block", "bad.test/"), ("allow", "good.test/")]


def run_url_filter(spark, urls, rules, links=()):
    pages = with_clashing_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    links = spark.createDataFrame(list(links), "url string, target string")
    return pages, classify_urls(pages, build_rule_table(spark, rules), links)


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://A.Example.ORG/es/1?x",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/15#top",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/25", "example.org", "/en/25", "org/", "allow"),
        ("http://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
        ("http://myexample.org/es/1", "myexample.org", "/es/1", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("x://com/de/://org/", "com", "/de/://org/", "com/de/", "block"),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            f"http://a.com/de/{'x' * 100_000}",
            "a.com",
            f"/de/{'x' * 100_000}",
            "com/de/",
            "block",
        ),
    ]
    pages, classified_df = run_url_filter(
        spark, [row[0] for row in expected], queries.URL_RULES * 2
    )
    assert collect_multiset(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(expected)
    assert_input_columns_preserved(
        classified_df, pages, ["host", "path", "rule", "verdict", "inherited_rule"]
    )


def test_allow_rule_takes_precedence_on_tie(spark):
    rules = [
        ("block", "a.test/x"),
        ("allow", "A.test/x"),
        ("unsure", "a.test/xy"),
        (None, "a.test/xy"),
    ]
    assert collect_multiset(
        run_url_filter(spark, ["http://a.test/xyz"], rules)[1], "verdict"
    ) == {("allow",): 1}


def test_block_propagates_to_all_aliases_unless_one_is_allowlisted(strained):
    chain = [f"http://hop.test/{n}" for n in range(300)]
    star = [f"http://mirror{n}.test/" for n in range(300)]
    links = [*zip(chain, [*chain[1:], "https://bad.test/unfetched"])]
    links += [(url, "http://HOP.test/7#part") for url in star] * 2
    links += [
        ("http://both.test/", "http://bad.test/2"),
        ("http://both.test/", "http://good.test/"),
    ]
    links += [
        ("http://a.test/", "http://b.test/"),
        ("http://b.test/", "http://a.test/"),
    ]
    links += [
        (None, "http://bad.test/3"),
        ("junk", "http://bad.test/3"),
        ("http://a.test/", None),
    ]
    expected = dict.fromkeys(chain + star, ("block", "bad.test/")) | {
        "http://hop.test/7?other": ("allow", None),
        "http://both.test/": ("allow", "good.test/"),
        "http://bad.test/2": ("block", None),
        "http://good.test/": ("allow", None),
        "http://a.test/": ("allow", None),
        "junk": ("allow", None),
        None: ("allow", None),
    }
    _, classified_df = run_url_filter(strained, expected, ALIAS_RULES, links)
    assert {
        r.url: (r.verdict, r.inherited_rule) for r in classified_df.collect()
    } == expected


def test_extracts_links_from_canonical_and_meta_refresh_tags(spark):
    base_url = "https://site.test/a/b?q=1"
    targets = {
        '<link rel="canonical" href="http://bad.test/1?a=1&amp;b=2">': "http://bad.test/1?a=1&b=2",
        "<LINK HREF='/root' REL=Canonical />": "https://site.test/root",
        "<link\nrel=canonical\nhref=//other.test/x>": "https://other.test/x",
        '<meta http-equiv="Refresh" content="0; URL=./next">': "https://site.test/a/next",
        "<meta content='5;url=?page=2' http-equiv=refresh>": "https://site.test/a/b?page=2",
        "<link rel=canonical href=../de/./1?up=/../>": "https://site.test/de/1?up=/../",
        "<link rel=canonical href=../../../top>": "https://site.test/top",
        "<link rel=canonical href=c/d/..>": "https://site.test/a/c/",
        "<link rel=canonical href=http://x.test/a//../.../..b>": "http://x.test/a/.../..b",
        '<link rel="stylesheet" href="/style.css"><meta name="url" content="url=/no">': None,
        '<!-- <link rel="canonical" href="/commented"> -->': None,
        "<script>write('<link rel=canonical href=/scripted>')</script>": None,
        None: None,
    }
    pages = spark.createDataFrame(
        [(base_url, html) for html in targets], "url string, html string"
    )
    expected = Counter((base_url, target) for target in targets.values() if target)
    assert collect_multiset(extract_alias_links(pages), "url", "target") == expected


def test_handles_empty_input_and_empty_rules(spark):
    assert run_url_filter(spark, [], ALIAS_RULES)[1].count() == 0
    assert collect_multiset(
        run_url_filter(spark, ["http://bad.test/"], [])[1], "verdict"
    ) == {("allow",): 1}


def test_query_follows_alias_links(spark, sample_dir, tmp_path):
    pages = queries.read_table(spark, sample_dir, "pages")
    alias_row = (
        -1,
        "http://alias.test/",
        '<link rel="canonical" href="https://example.com/de/1">',
    )
    pages_with_alias = pages.union(spark.createDataFrame([alias_row], pages.schema))
    pages_with_alias.write.parquet(f"{tmp_path}/pages.parquet")
    classified_df = queries.url_verdicts(spark, str(tmp_path))
    expected = run_sql(queries.DIRECT_URL_VERDICTS_SQL, pages=pages)
    assert_same_table(
        classified_df.filter("page_id >= 0").drop("inherited_rule"), expected
    )
    assert collect_multiset(classified_df.filter("page_id < 0"), "rule", "verdict") == {
        (None, "block"): 1
    }
