"""Page operators, on pages made up for the test."""

import time

from aislewise.llm.layouts import sample_pages
from aislewise.llm.main_text import Page, decode, extract_main_text, node_features, node_model
from aislewise.llm.url_trust import UrlRule, judge_urls


def test_main_text_of_unseen_layouts():
    model, right = node_model(), 0
    for html, main in sample_pages(150, seed=77):
        page = Page(html)
        kept = decode(page.parents, model.predict(node_features(page)))
        right += {text for node, text, _ in page.texts if kept[node]} == main
    assert right >= 120


def test_main_text_of_untidy_pages(spark):
    article = "<article><h1>A  b&amp;c</h1><p>Some words\n here, and more of them.<p><b>Next.<br><p>Last one, with words.</article>"
    pages = [f'<nav><ul><li><a href="/x">Menu</a></ul></nav><script>var t="</p>";</script><div class="ad">Buy.</div>{article}<footer>&copy; x</footer>',
             None, "", "<p></p>", "<script>only()</script>"]
    frame = spark.createDataFrame([(i, h, "old") for i, h in enumerate(pages)], "page_id long, html string, text string")
    got = {r.page_id: r for r in extract_main_text(frame).collect()}
    assert got[0].text == "A b&c\n\nSome words here, and more of them.\n\nNext.\n\nLast one, with words."
    assert [got[i].n_chars for i in range(1, 5)] == [0] * 4


def test_head_without_end_tag():
    read = lambda html: [text for _, text, _ in Page(html).texts]
    head = "<html><head><meta charset=utf-8><title>Title</title><noscript><div>No script</div></noscript>"
    for start in ("<body>", "", "</head><body>"):
        assert read(f"{head}{start}<article><p>Some words.</article>") == ["Some words."]
    assert read(f"{head}\nBare <b>words</b>.") == ["Bare words."]
    assert read("<head><noscript>Unclosed<body><p>Words.") == ["Words."]


def test_deeply_nested_pages_take_time_in_proportion():
    start, deep = time.process_time(), 100_000
    page = Page("<div>" * deep + "<li>One.<li>Two." * 1_000 + "<p>Three.</p>" * 1_000 + "</div>" * deep + "<p>Last.")
    assert [text for _, text, _ in page.texts] == ["One.", "Two."] * 1_000 + ["Three."] * 1_000 + ["Last."]
    assert len(decode(page.parents, node_features(page)[:, 0])) == len(page.tags)
    assert time.process_time() - start < 60


def test_hosts_that_link_to_blocked_hosts_are_blocked(spark):
    bad, good = '<a href="http://bad.net/es/">x</a>', '<a href="http://good.com/">x</a>'
    rows = [("http://bad.net/es/1", None), ("http://good.com/1", None), ("http://fan.org/", bad * 3), ("http://friend.org/", '<a href="http://fan.org/">x</a>'),
            ("http://mixed.org/", bad + good * 9), ("http://alone.org/", None), ("http://part.net/es/", None)]
    rows += [(f"http://part.net/{i}", None) for i in range(4)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    got = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(got) == len(rows)
    assert [got[i].verdict for i in range(7)] == ["block", "allow", "block", "allow", "allow", "allow", "block"]
    assert got[2].rule is None and got[2].distrust == 1 and 0 < got[4].distrust < 0.5
    assert {got[i].verdict for i in range(7, 11)} == {"allow"}


def test_hosts_of_one_domain_are_no_links(spark):
    """Only links in pages spread distrust, those without a scheme too."""
    rows = [(f"http://spam{i}.co.uk/x/1", None) for i in range(6)]
    rows += [("http://innocent.co.uk/", None), ("http://fan.co.uk/", '<a href="//SPAM1.co.uk/x/">x</a>')]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    rules = tuple(UrlRule(f"spam{i}.co.uk", "/x/", "block") for i in range(6))
    got = {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()}
    assert got == {i: "block" for i in range(6)} | {6: "allow", 7: "block"}
    assert judge_urls(pages.limit(0)).count() == 0
    assert judge_urls(pages.union(pages)).count() == 2 * len(rows)


def test_url_rules_and_hosts(spark):
    urls = ["http://WWW.Example.com/en/1", "https://m.example.com/en/2", "http://example.com/de/", "http://a.net/es/1?x", "http://a.net/xx",
            "http://com", None, "no host", "http://b.org/", "ftp://x.net#/es/"]
    pages = spark.createDataFrame([(i, u, '<a href="http://a.net/es/1">x</a>' if i == 8 else None) for i, u in enumerate(urls)],
                                  "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[1] == ("m.example.com", "/en/2", "example.com/en/", "block")
    assert got[2][2:] == ("com/", "allow") and got[3] == ("a.net", "/es/1", "net/es/", "block")
    assert got[5] == ("com", "", None, "allow") and got[6][:3] == got[7][:3] == ("", "", None)
    assert got[9][:3] == ("x.net", "", None) and len(got) == len(urls)
