"""URL rules against plain string comparison and reference SQL."""

import duckdb
import pytest

from fleetwise.llm import queries, url_rules

URLS = [
    "https://A.Example.ORG/es/x?q", "http://example.org/en/12#a", "http://example.org/en/2", "http://notexample.org/es/", "ftp://com/de/?x", "com/de/", None, "",
    "x://y.com/fr/://z.org/", "://org/", "http://org", "http://com/de/\nb", "http://a.b.c.d.com/fr/a/b", "http://É.org/es/é",
]


def judged(url, rules, otherwise="allow"):
    rest = (url or "").partition("://")[2]
    host = rest[: min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))]
    rest = rest[len(host) :]
    path = rest[: min((rest.find(c) for c in "?#" if c in rest), default=len(rest))]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = []
    for verdict, rule in rules:
        h, _, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fits.append((len(rule), len(h), verdict == "block", rule, verdict))
    best = max(fits, default=(0, 0, 0, None, otherwise))
    return host, path, best[3], best[4]


@pytest.mark.parametrize("broadcast", [100_000, 0])
def test_urls(spark, monkeypatch, broadcast):
    monkeypatch.setattr(url_rules, "BROADCAST_RULES", broadcast)
    rules = [*queries.SITE_RULES, ("block", "d.com/fr/a"), ("allow", "c.d.com/fr/"), ("block", "org/es/x")]
    rows = [(i, u, "x", 1) for i, u in enumerate(URLS)] + [(0, URLS[0], "x", 1), (None, URLS[1], "x", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, row int")
    found = url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((i, *judged(u, rules))) for i, u, *_ in rows)


def test_no_pages_or_rules(spark):
    pages = spark.createDataFrame([(1, "http://example.org/es/")], "page_id long, url string")
    rules = url_rules.rule_table(spark, queries.SITE_RULES)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert [tuple(r) for r in url_rules.judge_urls(pages, rules.limit(0), "block").collect()] == [(1, "example.org", "/es/", None, "block")]


@pytest.mark.parametrize("name", ["judged_urls", "archived_pages"])
def test_reference_sql(spark, data_root, name):
    sql = queries.reference_sql({"archived_pages": "archived_records"}.get(name, name))
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW pages AS SELECT * FROM '{data_root}/sf0.01/pages.parquet'")
        wanted = db.execute(sql).fetchall()
    found = getattr(queries, name)(spark, f"{data_root}/sf0.01").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, wanted))
