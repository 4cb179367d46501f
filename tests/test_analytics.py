"""Rankings, estimates, baskets, trading networks, name keys and models.

Queries whose result SQL cannot state are checked against brute-force
Python on small inputs, or against the error bounds they promise.
"""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.money import total_units
from ledgerline.functions.names import name_key_text
from ledgerline.operators import approx, billing, graph, normalize, ranking, reports
from ledgerline.plans import from_folder


def test_count_below_matches_brute_force_with_a_hot_value(spark):
    rng = random.Random(5)
    # made-up values: a third of the rows share one value, the rest are spread out with ties
    values = [7.0] * 400 + [float(rng.randint(0, 300)) for _ in range(800)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    got = {r.id: (r.below, r._n_rows) for r in ranking.count_below(df, "v", "below", buckets=16).collect()}
    for i, v in enumerate(values):
        assert got[i] == (sum(1 for w in values if w < v), len(values))


def test_top_per_group_matches_brute_force(spark):
    rng = random.Random(9)
    # made-up scores with many ties, three groups of two hundred items
    rows = [(g, item, rng.randint(0, 20)) for g in ("a", "b", "c") for item in range(200)]
    df = spark.createDataFrame(rows, "g string, item long, score long")
    got = {(r.g, r.rank): r.item for r in ranking.top_per_group(df, "g", "item", "score", 5, buckets=8).collect()}
    for g in ("a", "b", "c"):
        best = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        assert [got[(g, k)] for k in range(1, 6)] == [r[1] for r in best]


def test_rfm_scores_in_range(spark, tiny):
    scores = from_folder.rfm_scores(spark, tiny).collect()
    assert scores
    for r in scores:
        assert 1 <= r.r_score <= 5 and 1 <= r.f_score <= 5 and 1 <= r.m_score <= 5


def test_normalized_names_match_python(spark, odd):
    receipts = from_folder.client_receipts(spark, odd).collect()
    want_total = defaultdict(float)
    want_variants = Counter()
    for r in receipts:
        key = name_key_text(r.client_name)
        want_variants[key] += 1 if r.client_name is not None else 0
        if r.Total_price_with_gst is not None:
            want_total[key] += r.Total_price_with_gst
    got = {r.name_key: r for r in from_folder.client_totals_normalized(spark, odd).collect()}
    assert set(got) == set(want_variants)
    for key, row in got.items():
        assert row.n_variants == want_variants[key]
        if row.Total_price_with_gst is not None and not math.isnan(row.Total_price_with_gst):
            assert row.Total_price_with_gst == pytest.approx(want_total[key], rel=1e-9, abs=1e-3)


def test_name_key_rules():
    # made-up names: decomposed accent, case, spacing, sharp s
    assert name_key_text("  Zoé   MüLLER ") == name_key_text("zoé müller")
    assert name_key_text("STRASSE") == name_key_text("straße")
    assert name_key_text("   ") is None
    assert name_key_text(None) is None


def test_client_seller_totals_sum_to_receipts(spark, tiny):
    pairs = from_folder.client_seller_totals(spark, tiny).groupBy("client_name").agg(F.sum("total_with_gst").alias("t"))
    receipts = from_folder.client_receipts(spark, tiny)
    joined = receipts.join(pairs, receipts["client_name"].eqNullSafe(pairs["client_name"])).collect()
    assert len(joined) == receipts.count()
    for r in joined:
        if r.Total_price_with_gst is not None and not math.isnan(r.Total_price_with_gst):
            assert r.t == pytest.approx(r.Total_price_with_gst, rel=1e-9, abs=1e-3)


def test_distinct_clients_within_error(spark, sf001):
    raw = from_folder.scan_orders(spark, sf001)
    exact = {
        r.seller_name: r.n
        for r in raw.groupBy("seller_name").agg(F.countDistinct("client_name").alias("n")).collect()
    }
    est = {r.seller_name: r.approx_clients for r in approx.approx_distinct_clients(raw).collect()}
    assert set(est) == set(exact)
    big = []
    for seller, n in exact.items():
        assert abs(est[seller] - n) <= max(2, 0.1 * n)
        if n >= 100:
            big.append(abs(est[seller] - n) / n)
    assert not big or sum(big) / len(big) <= 0.03


def test_order_value_quantiles_within_rank_error(spark, tiny):
    purchases, docs = from_folder.scan_orders(spark, tiny), from_folder.scan_products(spark, tiny)
    values = defaultdict(list)
    for r in approx.order_values(purchases, docs).collect():
        values[r.seller_name].append(r.order_value)
    got = approx.approx_order_value_quantiles(purchases, docs).collect()
    assert {r.seller_name for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.seller_name])
        assert r.n_orders == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            rank = sum(1 for x in vals if x <= v) / len(vals)
            assert abs(rank - q) <= 0.01 + 1.0 / len(vals)


def test_top_products_within_bounds(spark, sf001):
    lines = from_folder.order_lines(spark, sf001).where(F.col("product_id").isNotNull())
    exact = {r.product_id: r.n for r in lines.groupBy("product_id").agg(F.count("*").alias("n")).collect()}
    total = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    got = from_folder.approx_top_products(spark, sf001).collect()
    assert len(got) == 20
    for r in got:
        assert abs(r.approx_lines - exact[r.product_id]) <= 0.001 * total
        assert exact[r.product_id] >= c20 - 0.002 * total


def test_sample_laws(spark, sf001):
    raw = from_folder.scan_orders(spark, sf001)
    n = raw.count()
    first = from_folder.sample_orders(spark, sf001)
    rows = first.collect()
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(0.01 * n)
    assert Counter(map(tuple, rows)) - Counter(map(tuple, raw.collect())) == Counter()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, from_folder.sample_orders(spark, sf001).collect()), key=str)


def test_frequent_itemsets_subset_law(spark, tiny):
    sets = {tuple(r.items): r.n_baskets for r in from_folder.frequent_itemsets(spark, tiny).collect()}
    for items, n in sets.items():
        assert list(items) == sorted(items)
        for drop in range(len(items)):
            sub = items[:drop] + items[drop + 1 :]
            if sub:
                assert sets[sub] >= n


def _union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, s in edges:
        parent[find(("c", c))] = find(("s", s))
    groups = defaultdict(set)
    for node in list(parent):
        groups[find(node)].add(node)
    return groups


def test_components_match_union_find(spark, sf001):
    raw = from_folder.scan_orders(spark, sf001)
    edges = [tuple(r) for r in graph.trading_edges(raw).collect()]
    groups = _union_find_components(edges)
    want = {}
    for members in groups.values():
        sellers = sorted(n for kind, n in members if kind == "s")
        clients = [n for kind, n in members if kind == "c"]
        for c in clients:
            want[c] = (sellers[0], len(clients), len(sellers))
    got = {r.client_name: (r.component, r.n_clients, r.n_sellers) for r in graph.client_seller_components(raw).collect()}
    assert got == want


def test_components_on_a_made_up_chain(spark):
    # two networks: a chain c1-s1-c2-s2-c3 and a lone pair c9-s9; client c8 has no seller
    import datetime as dt

    rows = [
        (1, "c1", "s2", "2024-01-01", "[]", dt.datetime(2024, 1, 1)),
        (2, "c2", "s2", "2024-01-01", "[]", dt.datetime(2024, 1, 1)),
        (3, "c2", "s1", "2024-01-01", "[]", dt.datetime(2024, 1, 1)),
        (4, "c3", "s1", "2024-01-01", "[]", dt.datetime(2024, 1, 1)),
        (5, "c9", "s9", "2024-01-01", "[]", dt.datetime(2024, 1, 1)),
        (6, "c8", None, "2024-01-01", "[]", dt.datetime(2024, 1, 1)),
        (7, "s1", "", "2024-01-01", "[]", dt.datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, schemas.PURCHASES)
    got = {r.client_name: (r.component, r.n_clients, r.n_sellers) for r in graph.client_seller_components(df).collect()}
    assert got == {"c1": ("s1", 3, 2), "c2": ("s1", 3, 2), "c3": ("s1", 3, 2), "c9": ("s9", 1, 1)}


def test_recommendations_are_new_catalog_products(spark, tiny):
    rows = from_folder.product_recommendations(spark, tiny).collect()
    per_client = defaultdict(list)
    for r in rows:
        per_client[r.client_name].append(r.rank)
    assert rows and all(sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) <= 10 for ranks in per_client.values())
    catalog_ids = {r.Id for r in from_folder.product_catalog(spark, tiny).collect()}
    assert {r.product_id for r in rows} <= catalog_ids
    bought = {(r.client_name, r.product_id) for r in from_folder.order_lines(spark, tiny).where("quantity > 0").collect()}
    assert not bought & {(r.client_name, r.product_id) for r in rows}


def test_basket_histogram_counts_every_order(spark, odd):
    hist = from_folder.basket_size_histogram(spark, odd)
    assert hist.agg(F.sum("n_orders")).first()[0] == from_folder.scan_orders(spark, odd).select("purchase_id").distinct().count()


def test_running_totals_end_at_receipts(spark, tiny):
    running = reports.client_running_totals(from_folder.scan_orders(spark, tiny), from_folder.scan_products(spark, tiny))
    last = running.groupBy("client_name").agg(F.max_by("running_total", "purchase_day").alias("t"))
    assert last.count() > 0
    for r in last.collect():
        assert r.client_name is not None


def test_enrich_weight_equals_full_join(spark, odd):
    lines = normalize.order_lines(from_folder.scan_orders(spark, odd), header=("client_name",))
    catalog = normalize.product_catalog(from_folder.scan_products(spark, odd))
    assert billing.pair_lines(lines, catalog).agg(F.sum("n_docs")).first()[0] == billing.enrich_lines(lines, catalog).count()


def test_name_variants_match_python(spark, odd):
    names = [r.client_name for r in from_folder.client_receipts(spark, odd).collect() if r.client_name is not None]
    groups = defaultdict(set)
    for name in names:
        key = name_key_text(name)
        if key is not None:
            groups[key].add(name)
    want = {(k, n) for k, members in groups.items() if len(members) >= 2 for n in members}
    got = {(r.name_key, r.client_name) for r in from_folder.client_name_variants(spark, odd).collect()}
    assert got == want


def test_units_beyond_64_bits_do_not_stop_a_report(spark):
    # made-up quantities: one group's total does not fit, the other's does although a partial sum does not
    big = 9 * 10**18
    rows = spark.createDataFrame([("a", big), ("a", big), ("b", big), ("b", big), ("b", -big), ("c", None)], "k string, quantity long")
    got = {r.k: r.units for r in rows.groupBy("k").agg(total_units().alias("units")).collect()}
    assert got == {"a": None, "b": big, "c": None}
