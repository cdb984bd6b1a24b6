"""Jobs without exact reference SQL, checked against brute force in pandas and numpy."""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pandas as pd
import pytest

from strata.plans import customers, customers_sql, flights, flights_sql, network

from conftest import data_root, duckdb_views

ROOT = data_root("sf0.01")


@pytest.fixture(scope="module")
def flight_pdf():
    return duckdb_views(ROOT).sql(flights_sql.FLIGHT_LINES_INGEST_SQL).df()


@pytest.fixture(scope="module")
def current_pdf():
    return duckdb_views(ROOT).sql(customers_sql.CUSTOMER_UPSERT_SQL).df()


def test_percentiles_within_rank_bounds(spark, flight_pdf):
    got = flights.approx_delay_percentiles(spark, ROOT).toPandas().set_index("airport")
    timed = flight_pdf.dropna(subset=["delay"])
    for airport, grp in timed.groupby("airport"):
        d = np.sort(grp["delay"].to_numpy())
        n = len(d)
        row = got.loc[airport]
        assert row["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            m = math.ceil(q * n)
            v = row[col]
            assert v in set(d)
            assert (d < v).sum() < m + 0.01 * n and (d <= v).sum() >= m - 0.01 * n


def test_distinct_flights_within_five_percent(spark, flight_pdf):
    got = flights.approx_distinct_flight_numbers(spark, ROOT).toPandas().set_index("airport")["distinct_flights"]
    pairs = flight_pdf.dropna(subset=["airline_id", "flight_number"])
    exact = pairs.drop_duplicates(["airport", "airline_id", "flight_number"]).groupby("airport").size()
    for airport, n in exact.items():
        assert abs(got[airport] - n) <= 0.05 * n


def test_distinct_zips_within_five_percent(spark, current_pdf):
    got = customers.approx_distinct_zips_per_state(spark, ROOT).toPandas()
    state = current_pdf["state"].str.strip(" ").str.upper().replace("", None)
    exact = current_pdf.assign(st=state).groupby("st", dropna=False)["zip_code"].nunique()
    got_map = {(None if s is None else s): v for s, v in zip(got["state"], got["est_zips"])}
    for st, n in exact.items():
        key = None if (st is None or (isinstance(st, float) and math.isnan(st))) else st
        assert abs(got_map[key] - n) <= 0.05 * n


def test_outliers_match_pandas(spark, flight_pdf):
    got = flights.delay_outliers(spark, ROOT).toPandas()
    timed = flight_pdf.dropna(subset=["delay"]).copy()
    stats = timed.groupby("airport")["delay"].agg(mu="mean", sigma=lambda s: s.std(ddof=0))
    t = timed.join(stats, on="airport")
    exp = t[(t.sigma > 0) & (t.delay > t.mu + 3 * t.sigma)]
    assert sorted(zip(got.drop_file, got.line_no)) == sorted(zip(exp.drop_file, exp.line_no))
    z = dict(zip(zip(got.drop_file, got.line_no), got.z))
    for _, r in exp.iterrows():
        assert z[(r.drop_file, r.line_no)] == pytest.approx((r.delay - r.mu) / r.sigma, rel=1e-9)


def test_regression_matches_numpy(spark, flight_pdf):
    got = flights.delay_regression_by_airport(spark, ROOT).toPandas().set_index("airport")
    both = flight_pdf.dropna(subset=["delay", "departure_delay"])
    for airport, g in both.groupby("airport"):
        x = g.departure_delay.to_numpy(float)
        y = g.delay.to_numpy(float)
        row = got.loc[airport]
        assert row["n"] == len(x)
        if np.var(x) == 0:
            assert pd.isna(row["slope"])
            continue
        slope, intercept = np.polyfit(x, y, 1)
        assert row["slope"] == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert row["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-9)
        if np.var(y) > 0:
            assert row["r2"] == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2, rel=1e-6)


def test_sample_is_reproducible_and_within_bounds(spark, flight_pdf):
    a = flights.flight_sample(spark, ROOT)
    keys = sorted((r.drop_file, r.line_no) for r in a.select("drop_file", "line_no").collect())
    again = sorted((r.drop_file, r.line_no) for r in flights.flight_sample(spark, ROOT).select("drop_file", "line_no").collect())
    assert keys == again and len(set(keys)) == len(keys)
    kept = a.toPandas().groupby("airport").size()
    for airport, n in flight_pdf.groupby("airport").size().items():
        k = kept.get(airport, 0)
        assert abs(k - 0.01 * n) <= 5 * math.sqrt(0.0099 * n) + 1


def test_heavy_hitters(spark, flight_pdf):
    got = {(r.origin, r.airport): r.est_rows for r in flights.heavy_hitter_routes(spark, ROOT).collect()}
    total = len(flight_pdf)
    counts = flight_pdf.groupby(["origin", "airport"]).size()
    for route, n in counts.items():
        if n >= 0.003 * total:
            assert route in got
        if n < 0.0025 * total:
            assert route not in got
        if route in got:
            assert abs(got[route] - n) <= 0.0005 * total


def test_airport_rank_solves_the_rank_equation(spark, flight_pdf):
    got = dict((r.airport, r.rank) for r in network.airport_rank(spark, ROOT).collect())
    w = flight_pdf.groupby(["origin", "airport"]).size()
    nodes = sorted(set(flight_pdf.origin) | set(flight_pdf.airport))
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (u, v), c in w.items():
        m[idx[v], idx[u]] += c
    out = m.sum(axis=0)
    dangling = out == 0
    p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    a = np.eye(n) - 0.85 * (p + np.outer(np.ones(n), dangling) / n)
    r = np.linalg.solve(a, np.full(n, 0.15 / n))
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)
    for node, i in idx.items():
        assert got[node] == pytest.approx(r[i], rel=1e-4)


def fold(s):
    if s is None:
        return None
    d = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
    return " ".join(d.lower().split())


def test_city_counts_normalized(spark, current_pdf):
    got = {(r.state, r.city_key): (r.customers, r.spellings) for r in customers.city_counts_normalized(spark, ROOT).collect()}
    exp = {}
    for st, city in zip(current_pdf.state, current_pdf.city):
        s = None if st is None else (st.strip(" ").upper() or None)
        city = None if (city is None or (isinstance(city, float) and math.isnan(city))) else city
        key = (s, fold(city))
        c, sp = exp.get(key, (0, set()))
        exp[key] = (c + 1, sp | ({city} if city is not None else set()))
    assert got == {k: (c, len(sp)) for k, (c, sp) in exp.items()}
