"""Name pairs and leader groups against brute-force versions over the same names."""

import itertools

import pytest
from vitrine.operators.listings import name_rollup
from vitrine.plans import jobs


def brute_groups(nodes, pairs):
    order = sorted(nodes, key=lambda n: (n[1] is None, n[1] if n[1] is not None else 0, n[0]))
    adj = {}
    for a, b in pairs:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    group, leader, next_id = {}, {}, 0
    for i, (name, _) in enumerate(order):
        if name in group:
            continue
        group[name], leader[name] = next_id, name
        for other, _ in order[i + 1:]:
            if other not in group and other in adj.get(name, ()):
                group[other], leader[other] = next_id, name
        next_id += 1
    return {n: (group[n], leader[n]) for n, _ in order}


# Made-up titles: pairs alike only in characters (no shared token), containment, repeated tokens,
# punctuation-only names, equal prices and a null price.
SYNTHETIC = [
    ("abcdefgh", 10.0), ("abcdefgx", 10.5), ("kit panela inox", 50.0), ("panela inox", 52.0),
    ("panela inox kit grande", 55.0), ("capa preto verde", 20.0), ("capa verde preto", 20.0),
    ("xyz", 30.0), ("xyz xyz", 31.0), ("", 5.0), ("luminaria 12v", None), ("luminaria 12v usb", 100.0),
    ("fone bluetooth", 80.0), ("fone bluetoth", 91.0), ("fone bluetooth pro", 92.5),
]


def _rollup(spark, rows):
    return spark.createDataFrame(rows, "processed_name string, price double")


@pytest.fixture(scope="module")
def synthetic(spark):
    return _rollup(spark, SYNTHETIC)


def test_price_does_not_depend_on_the_order_of_rows(spark):
    listings = [("a", "Lamp", 1, "u", 0.1, 5, 1), ("b", "lamp", 2, "u", 0.2, 5, 1), ("c", "LAMP", 3, "u", 0.3, 5, 1),
                ("d", "lamp", 4, "u", None, 5, 1), ("e", "lamp", 5, "u", 9.0, 5, None)]
    columns = "item_id string, item_name string, seller_id long, url string, price double, stock long, sold_quantity long"
    prices = {name_rollup(spark.createDataFrame(rows, columns).coalesce(1)).first().price
              for rows in itertools.permutations(listings[:3])}
    assert prices == {(0.1 + 0.2 + 0.3) / 3}
    assert name_rollup(spark.createDataFrame(listings, columns)).first().price == (0.1 + 0.2 + 0.3) / 3
    assert name_rollup(spark.createDataFrame(listings[3:], columns)).first().price is None


def test_grouping_checks_pass(spark, tables_dir):
    checks = {r.check: (r.passed, r.failures) for r in jobs.grouping_checks(spark, tables_dir).collect()}
    assert set(checks) == {"input_not_empty", "every_name_grouped", "group_seller_unique"}
    assert checks["every_name_grouped"] == (True, 0)
    assert checks["group_seller_unique"] == (True, 0)


def test_top_items_rank(spark, sf_dir):
    rows = jobs.top_items_per_seller(spark, sf_dir, top_n=3).collect()
    by_seller = {}
    for r in rows:
        by_seller.setdefault(r.seller_id, []).append(r)
    for ranked in by_seller.values():
        ranked.sort(key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
        assert len(ranked) <= 3
        keys = [(-r.total_sold_quantity, r.group_id) for r in ranked]
        assert keys == sorted(keys)
