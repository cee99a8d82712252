"""Rules, and trust that spreads along links.  All addresses are made up."""

from scoreline.llm import url_filter
from scoreline.llm.url_filter import Rule

RULES = (Rule("allow", "com", "/"), Rule("block", "a.com", "/en/"), Rule("allow", "www.a.com", "/en/"), Rule("block", "bad.net", "/"))


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_the_longest_rule_wins(spark):
    urls = ["http://A.com/en/1", "https://www.a.com/en/?x=/", "http://xa.com/en/", "http://a.com/EN/", "http://a.com", None,
            "a.com/en/", "x://b.a.com/en/y#z", "http://h.org?u=http://a.com/en/", "http://é.org/ü?"]
    found = url_filter.judge(pages(spark, urls), spark.createDataFrame([], "source string, target string"), RULES).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {
        0: ("a.com", "/en/1", "a.com/en/", "block"), 1: ("www.a.com", "/en/", "www.a.com/en/", "allow"),
        2: ("xa.com", "/en/", "com/", "allow"), 3: ("a.com", "/EN/", "com/", "allow"), 4: ("a.com", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("b.a.com", "/en/y", "a.com/en/", "block"),
        8: ("h.org", "", None, "allow"), 9: ("é.org", "/ü", None, "allow")}


def test_hosts_that_link_to_blocked_hosts_are_blocked(spark):
    rows = pages(spark, ["http://bad.net/", "http://spam.org/1", "http://good.com/", "http://friend.org/", "http://far.org/"])
    links = spark.createDataFrame([("spam.org", "bad.net"), ("good.com", "friend.org"), ("far.org", "spam.org")],
                                  "source string, target string")
    found = {r.host: r.verdict for r in url_filter.judge(rows, links, RULES).collect()}
    assert found == {"bad.net": "block", "spam.org": "block", "good.com": "allow", "friend.org": "allow", "far.org": "block"}


def test_hosts_far_from_blocked_hosts_are_blocked(spark):
    chain = ["bad.net", *(f"h{k}.org" for k in range(27))]
    links = spark.createDataFrame(list(zip(chain[1:], chain)), "source string, target string")
    found = url_filter.judge(pages(spark, [f"http://{host}/" for host in chain]), links, RULES).collect()
    assert {r.verdict for r in found} == {"block"}


def test_links_between_hosts(spark):
    html = """<a href="http://B.org/x">.<a HREF='//c.org'>.<a href=/own><a href="https://a.org/2"><a href="mailto:x@y.org">"""
    rows = spark.createDataFrame([("http://a.org/", html), (None, html), ("http://a.org/", None)], "url string, html string")
    assert sorted(tuple(r) for r in url_filter.host_links(rows).collect()) == [("a.org", "b.org"), ("a.org", "c.org")]
