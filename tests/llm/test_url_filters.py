"""Active list entries against a plain replay of the dated entries."""

from __future__ import annotations

from datetime import date

from strata.llm import url_filters

DAY = lambda n: date(2024, 1, n)
ENTRIES = [
    ("spam", "bad.org", DAY(5), True),
    ("spam", "bad.org", DAY(10), False),
    ("spam", "BAD.org/", DAY(20), True),
    ("ads", "shop.net/deals", DAY(1), True),
    ("ads", "shop.net/deals", DAY(8), True),
    ("ads", "bad.org", DAY(7), True),
    ("ads", "bad.org", DAY(7), False),
    ("ads", None, DAY(1), True),
    ("ads", "x.org", None, True),
]
URLS = {
    "http://bad.org": ["bad.org"],
    "https://user@www.Sub.bad.org:80/a?b=http://shop.net/deals": ["bad.org"],
    "http://notbad.org/bad.org": [],
    "https://shop.net/deals/today#x": ["shop.net/deals"],
    "https://shop.net/dealsmore": [],
    "x.org": [],
    "": [],
}


def test_entries_active_at_fetch_time(spark):
    rows = [(i * 100 + d, url, DAY(d)) for i, url in enumerate(URLS) for d in (1, 4, 5, 7, 9, 10, 19, 20, 30)]
    rows += [(9001, None, DAY(6)), (9002, "http://bad.org", None), rows[0]]
    captures = spark.createDataFrame([(*r, "x") for r in rows], "capture_id long, url string, fetched_at date, pattern string")
    entries = spark.createDataFrame(ENTRIES, "list string, pattern string, changed_at date, listed boolean")

    def lists(url: str | None, at: date | None) -> list[str]:
        on = set()
        for name in ("spam", "ads"):
            for pattern in URLS.get(url, []) if at else []:
                past = [(day, listed) for n, p, day, listed in ENTRIES if n == name and p and p.lower().rstrip("/") == pattern and day and day <= at]
                if past and max(past)[1]:
                    on.add(name)
        return sorted(on)

    got = {r.capture_id: (r.lists, r.blocked) for r in url_filters.active_entries(captures, entries).collect()}
    assert got == {c: (lists(u, at), bool(lists(u, at))) for c, u, at in rows}
    assert {x for v, _ in got.values() for x in v} == {"spam", "ads"}


def test_empty_tables(spark):
    entries = spark.createDataFrame(ENTRIES, "list string, pattern string, changed_at date, listed boolean")
    captures = spark.createDataFrame([(1, "http://bad.org", DAY(6))], "capture_id long, url string, fetched_at date")
    assert url_filters.active_entries(captures.limit(0), entries).collect() == []
    assert [r.blocked for r in url_filters.active_entries(captures, entries.limit(0)).collect()] == [False]
