"""Tests for URL rules and learned path templates. All hosts are fictitious."""

from tests.llm.support import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tillworks.llm.queries import URL_RULES
from tillworks.llm.url_filter import TemplateTreeConfig, classify_urls


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, spam boolean", rows)
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/a" * 20_000
    expected = {
        "https://WWW.Example.com/en/1?x=/#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/2": (
            "awww.example.com",
            "/en/2",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "ftp://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "http://É.com?q=/en/": ("É.com", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        f"http://deep.org{deep_path}": ("deep.org", deep_path, None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(expected)] + [
        (None, None, None)
    ] * 2
    classified_df = classify_urls(
        pages(spark, rows), URL_RULES, TemplateTreeConfig(max_depth=2)
    )
    assert collect_sorted_rows(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == [(n, *expected[url]) for n, url, _ in rows]
    assert classified_df.filter("host = 'deep.org'").first().template == "/*/*/**"


def test_templates_generalise_merge_and_block_spam(spark):
    names = [first + second for first in "abcdef" for second in "uvwxy"]
    labelled_paths = [
        (f"/user/{name}/{page}", page == "links")
        for name in names
        for page in ("links", "essay")
    ]
    labelled_paths += [
        (f"/tag/{tag}/{n}", n != 0)
        for tag in ("red", "blue", "green")
        for n in range(20)
    ]
    labelled_paths += [(f"/tag/news/{n}", False) for n in range(6)] + [
        ("/once/1", True)
    ]
    labelled_paths += [(f"/once/{n}", None) for n in range(2, 9)]
    unseen_urls = {
        "site.test/user/newcomer/links": ("/user/*/links", "block"),
        "site.test/user/newcomer/essay": ("/user/*/essay", "allow"),
        "site.test/tag/red/999": ("/tag/*/#", "block"),
        "site.test/tag/mauve/0a1b2c3d4e5f60718293": ("/tag/*/#", "block"),
        "site.test/tag/news/999": ("/tag/news/#", "allow"),
        "site.test/once/99": ("/*/#", "allow"),
        "other.test/tag/red/1": ("/*/*/*", "allow"),
    }
    rows = [(-1, f"http://site.test{path}", spam) for path, spam in labelled_paths]
    rows += [
        (page_id, f"http://{url}", None) for page_id, url in enumerate(unseen_urls)
    ]
    classified_df = classify_urls(pages(spark, rows), blocked_col="spam").filter(
        "page_id >= 0"
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(classified_df, "page_id", "template", "verdict")
    ] == list(unseen_urls.values())


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, []), URL_RULES).collect() == []
