"""Column functions: title normalisation, price text, listing ids in links, title likeness."""

import itertools
from vitrine.functions.text import listing_id_from_link, normalize_name, parse_offer_price


def lcs_table(s: str, t: str) -> int:
    prev = [0] * (len(t) + 1)
    for a in s:
        cur = [0]
        for j, b in enumerate(t):
            cur.append(prev[j] + 1 if a == b else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def _one(spark, col_fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(col_fn("v")).collect()]


def test_normalize_name(spark):
    assert _one(spark, normalize_name, ["Câmera Wi-Fi,  2.0", "  KIT   (3) Panelas!! "]) == ["câmera wifi 20", "kit 3 panelas"]


def test_parse_offer_price(spark):
    texts = ["R$ 1.234,56", "R$ 10,00/mês", "R$ 50,00 + impostos", "R$ 10,00/mês + frete", "grátis", "R$ 80,00 usado", None]
    assert _one(spark, parse_offer_price, texts) == [1234.56, 120.0, 50.0, None, None, 80.0, None]


def test_listing_id_from_link(spark):
    links = ["https://x.example/MLB-123-kit", "https://x.example/mlb-555-kit", "https://x/MLB-1 and MLB-2", "no id"]
    assert _one(spark, listing_id_from_link, links) == ["MLB123", None, "MLB1", None]
