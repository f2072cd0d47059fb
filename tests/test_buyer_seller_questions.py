"""Delay shifts, category sets and city names beside plain versions on small invented tables."""

from __future__ import annotations

import math
import random
import unicodedata
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderlens.plans import delay_shifts
from orderlens.plans.bought_together import bought_together, categories_per_person
from orderlens.plans.cities import city_spellings
from orderlens.plans.nearest_sellers import nearest_sellers


def periods(delays, start=0):
    """Pettitt's test by its definition, cut after cut: (first position, orders, mean, p)."""
    n = len(delays)
    rank = {v: sum(d < v for d in delays) + (delays.count(v) + 1) / 2 for v in set(delays)}
    heights, sums = [], 0.0
    for t, d in enumerate(delays[:-1], 1):
        sums += rank[d]
        heights.append(abs(2 * sums - t * (n + 1)))
    k = max(heights, default=0)
    p = min(1.0, 2 * math.exp(-6 * k * k / (n**3 + n**2))) if n > 1 else 1.0
    if p >= 0.01:
        return [(start, n, sum(delays) / n, p)]
    cut = heights.index(k) + 1
    return periods(delays[:cut], start) + periods(delays[cut:], start + cut)


def test_deliveries_are_cut_where_their_delay_shifts(spark, monkeypatch):
    monkeypatch.setattr(delay_shifts, "BLOCK", 16)
    rng = random.Random(4)
    sellers = {  # invented delays: one slower, one steady, one up and down, and single orders
        "slower": [rng.randint(-9, -5) for _ in range(60)] + [rng.randint(1, 6) for _ in range(50)],
        "steady": [rng.randint(-9, 3) for _ in range(80)], "same": [2] * 40, "one": [5], "two": [1, 9],
        "waves": [rng.randint(0, 4) + (9 if i // 35 % 2 else 0) for i in range(210)],
    }
    # Two orders a day, so that the order id decides; null sellers and delays are left out.
    rows = [(s, f"{i:04}", i // 2, d) for s, delays in sellers.items() for i, d in enumerate(delays)]
    rows += [(None, "x", 1, 1), ("slower", "y", 3, None)]
    clean = spark.createDataFrame(rows, "first_seller_id string, order_id string, day int, delay_days long").select(
        "*", F.date_add(F.lit("2020-01-01").cast("date"), F.col("day")).cast("timestamp_ntz").alias("order_delivered_customer_date"))
    got = {}
    for r in sorted(delay_shifts.seller_delay_shifts(clean.repartition(5)).collect()):
        got.setdefault(r["first_seller_id"], []).append(r)
    assert set(got) == set(sellers)
    for s, delays in sellers.items():
        want = periods(delays)
        assert [r["period"] for r in got[s]] == list(range(1, len(want) + 1))
        assert [r["orders"] for r in got[s]] == [w[1] for w in want]
        assert [(r["starts_at"] - got[s][0]["starts_at"]).days for r in got[s]] == [w[0] // 2 for w in want]
        assert [(r["mean_delay_days"], r["p_value"]) for r in got[s]] == [pytest.approx(w[2:]) for w in want]
    assert len(got["slower"]) == 2 and len(got["steady"]) == 1 and len(got["waves"]) > 3
    assert delay_shifts.seller_delay_shifts(clean.limit(0)).count() == 0


def test_category_sets_equal_counting_all_subsets(spark):
    rng = random.Random(6)
    names = ["Toys", " toys", "books ", "art", "Pets", "garden", None, " "]
    products = [(f"p{i}", name) for i, name in enumerate(names)]
    headers = [(f"o{i}", f"c{i}") for i in range(300)] + [("o1", "c1")]
    buyers = [(f"c{i}", f"u{i % 120}" if i % 50 else None) for i in range(299)]
    items = [(f"o{rng.randrange(310)}", f"p{int(rng.random() ** 2 * 9)}") for _ in range(500)]
    people, category, person, order = {}, dict(products), dict(buyers), dict(headers)
    for o, p in items:
        name, who = (category.get(p) or "").strip().lower(), person.get(order.get(o))
        if name and who:
            people.setdefault(who, set()).add(name)
    every = sorted(set().union(*people.values()))
    bought = lambda s: sum(set(s) <= b for b in people.values())
    n, want = len(people), {}
    for size in range(2, len(every) + 1):
        for s in combinations(every, size):
            if bought(s) >= 3:
                want[s] = (bought(s), bought(s) / n, bought(s) / n / math.prod(bought([c]) / n for c in s))
    baskets = categories_per_person(
        spark.createDataFrame(headers, "order_id string, customer_id string"),
        spark.createDataFrame(buyers, "customer_id string, customer_unique_id string"),
        spark.createDataFrame(items, "order_id string, product_id string"),
        spark.createDataFrame(products, "product_id string, product_category_name string"))
    got = {tuple(r["categories"]): tuple(r)[1:] for r in bought_together(baskets).collect()}
    assert len(want) > 5 and got == {s: pytest.approx(v) for s, v in want.items()}
    assert bought_together(baskets.limit(0)).count() == bought_together(baskets.limit(2)).count() == 0


def test_spellings_of_a_city_share_its_most_frequent_name(spark):
    # Invented spellings; one spells its accent as a letter and a combining mark.
    rows = [("SP", "São Paulo")] * 3 + [("SP", " São Paulo")] * 2 + [("SP", "sao paulo")] * 4 + [("SP", "SAO-PAULO"), ("SP", unicodedata.normalize("NFD", "São  Paulo"))]
    rows += [("RJ", "sao paulo"), ("SP", "--"), ("SP", None), (None, "Itu"), (None, "itu"), ("SP", "Embu 2"), ("SP", "embu")]
    table = lambda of, part: spark.createDataFrame(part, f"{of}_state string, {of}_city string")
    got = {(r["state"], r["spelling"]): (r["spelling_rows"], r["city"]) for r in city_spellings(
        table("customer", rows[::2]), table("seller", rows[1::4]), table("geolocation", rows[3::4])).collect()}
    assert {k: v[0] for k, v in got.items()} == {r: rows.count(r) for r in rows}
    names = {k: v[1] for k, v in got.items()}
    assert {names[k] for k in names if k[0] == "SP" and k[1] and "aulo" in k[1].lower()} == {"São Paulo"}
    assert names[("RJ", "sao paulo")] == "sao paulo" and names[("SP", "--")] is None and names[("SP", None)] is None
    assert names[(None, "Itu")] == names[(None, "itu")] == "Itu" and names[("SP", "embu")] == "embu"


def test_fewer_sellers_than_asked_for_are_all_listed(spark):
    buyers = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "customer_zip_code_prefix long")
    sellers = spark.createDataFrame([("b", 1), ("a", 1), ("far", 2), ("lost", 3)], "seller_id string, seller_zip_code_prefix long")
    places = spark.createDataFrame([(1, -23.5, 179.9), (2, 60.0, -179.9), (3, None, 1.0)], "zip_code_prefix long, lat double, lng double")
    got = sorted(tuple(r)[:3] for r in nearest_sellers(buyers, sellers, places).collect())
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "far"), (2, 1, "far"), (2, 2, "a"), (2, 3, "b")]
    assert nearest_sellers(buyers, sellers.limit(0), places).count() == 0
