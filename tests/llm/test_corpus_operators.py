"""Each operator against a brute-force version on small rows, odd ones included, and on no rows."""

import os
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, frame, template_pages
from vitrine.llm import chat, exact_dedup, mixing, near_dedup, personal_data, quality, repeats, tokens, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WITH_ID = [r for r in documents() if r[0] is not None]


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_targets_and_taken_words(spark):
    rows = mixing.mix_sources(frame(spark)).collect()
    size, target = Counter(), {}
    for r in rows:
        size[r.source] += r.size
        target[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    order = sorted((s for s in size if s), key=str) + [None]
    weight, want, free = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}, 1.5 * sum(size.values())
    while open_ := [s for s in order if s not in want]:  # share, cut at the cap, share again
        level = free / sum(weight[s] for s in open_)
        full = [s for s in open_ if level * weight[s] > 2 * size[s]]
        want |= {s: 2 * size[s] for s in full} if full else {s: level * weight[s] for s in open_}
        free -= sum(2 * size[s] for s in full)
    assert target == pytest.approx(want)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(frame(spark).repartition(5)).collect()))
    mixed = mixing.mixed_documents(frame(spark))
    assert mixed.columns == frame(spark).columns and mixed.count() == sum(r.copies for r in rows)


def test_exact_copies(spark):
    got, bare = by_id(exact_dedup.exact_duplicates(frame(spark))), {r[0]: re.sub(r"[\x20\x09-\x0D]", "", r[1] or "") for r in documents()}
    for i, text, *_ in WITH_ID:
        group = [(-len(t or ""), j) for j, t, *_ in WITH_ID if bare[j] == bare[i]]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(group)[1], len(group), min(group)[1] == i)
    repeated = frame(spark).unionByName(frame(spark))
    assert exact_dedup.unique_documents(repeated).count() == len(set(bare.values()))


def test_quality_measures_and_hosts(spark):
    got = by_id(quality.judge_documents(frame(spark)))
    for i, text, *_ in documents():
        w = WORD.findall(text or "")
        windows = list(zip(w, w[1:], w[2:]))
        twice = Counter(windows)
        covered = {k + j for k, x in enumerate(windows) if twice[x] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(w) < 50 or 2 * len(covered) > len(w))
    good = quality.good_documents(frame(spark))
    assert good.columns == frame(spark).columns
    assert {r.doc_id for r in good.collect()} == {i for i, r in got.items() if r.kept}


def test_bad_host_takes_its_good_documents_along(spark):
    prose = " ".join(f"word{i}" for i in range(80))
    rows = [(i, prose if i == 0 else "short", "bad", None, 0) for i in range(40)]
    rows += [(100 + i, f"{prose} {i}", "good", None, 0) for i in range(200)]
    assert {r.source for r in quality.good_documents(frame(spark, rows)).collect()} == {"good"}


def brute_components(rows):
    sets, place = {}, {}
    for i, text, *_ in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        place[i] = i
    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((place[i], place[j]))
                place = {k: a if v == b else v for k, v in place.items()}
    return {i: (len(sets[i]), place[i], place[i] == i) for i in sets}


def test_near_copies(spark):
    got = {i: (r.n_shingles, r.component_id, r.kept) for i, r in by_id(near_dedup.near_duplicates(frame(spark))).items() if i is not None}
    assert got == brute_components(WITH_ID)


def dropped_pages(spark, n, pairs, seed=""):
    rows = template_pages(n, pairs, seed)
    dropped = {i for i, r in by_id(near_dedup.near_duplicates(frame(spark, rows))).items() if not r.kept}
    return dropped, {max(rows[k][0], rows[k + 1][0]) for k in range(0, 2 * pairs, 2)}


def test_all_near_copies_among_pages_of_one_template(spark):
    got, expected = dropped_pages(spark, 300, 40)
    assert got == expected


def test_only_near_copies_of_a_corpus_are_no_neighbours(spark):
    got, expected = dropped_pages(spark, 300, 1, seed="8")
    assert got == expected


def test_only_texts_that_share_a_region_are_compared(spark, monkeypatch):
    prose = lambda name: " ".join(f"{name}{k}" for k in range(120))
    rows = [(i, prose(f"own{i}w"), "a", None, i) for i in range(20)] + [(20, prose("w") + " end", "a", None, 20), (21, prose("w"), "a", None, 21)]
    seen, staged = {}, near_dedup.staged
    monkeypatch.setattr(near_dedup, "staged", lambda df, name: seen.setdefault(name, staged(df, name)))
    dropped = [r.doc_id for r in near_dedup.near_duplicates(frame(spark, rows)).collect() if not r.kept]
    assert dropped == [21]
    assert {r.doc_id for r in seen["texts"].collect()} == {20, 21}


def test_near_copies_of_texts_with_one_id(spark):
    prose = lambda name: " ".join(f"{name}{k}" for k in range(120))
    texts = [(5, prose("a")), (5, prose("b")), (7, prose("a") + " end"), (8, prose("b") + " end"), (9, prose("c")), (9, None)]
    got = near_dedup.near_duplicates(frame(spark, [(i, text, "a", None, k) for k, (i, text) in enumerate(texts)])).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == [
        (5, 116, 5, True), (5, 116, 5, True), (7, 117, 5, False), (8, 117, 5, False), (9, 0, 9, True), (9, 116, 9, True)]


@pytest.mark.parametrize("kind, size, units, join", [
    (repeats.WORDS, 20, lambda t: t.encode().split(), b" ".join), (repeats.BYTES, 100, lambda t: t.encode(), bytes)])
def test_repeated_passages(spark, kind, size, units, join):
    got, seen = by_id(repeats.remove_repeats(frame(spark), kind)), set()
    for i, text, *_ in WITH_ID:
        own = units(text or "")
        gone = [False] * len(own)
        for k in range(len(own) - size + 1):
            window = tuple(own[k:k + size])
            if window in seen:
                gone[k:k + size] = [True] * size
            seen.add(window)
        assert (got[i].n_units, got[i].n_removed, got[i].kept) == (len(own), sum(gone), join([x for x, g in zip(own, gone) if not g]))


def test_tokens_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for i, r in by_id(tokens.encode_documents(frame(spark), path)).items():
        ids = library.encode(next(t for j, t, *_ in documents() if j == i) or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_one_worker_encodes_and_decodes(spark):
    plan = tokens.encode_documents(frame(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_personal_spans():
    # Made up for the test: no real person, card or account.
    text = "mail a.b@x.example.org, ip 10.0.0.255 or 1.2.3.999, card 4111 1111 1111 1111, tel +49 (30) 1234567"
    assert [(k, text[a:b]) for k, a, b, _ in personal_data.find_spans(text)] == [
        ("email", "a.b@x.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234567")]
    assert [k for k, *_ in personal_data.find_spans("account GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert personal_data.find_spans("account GB83 WEST 1234 5698 7654 32") == []
    assert [k for k, *_ in personal_data.find_spans("phone 030 1234 5678")] == ["local_phone"]
    assert personal_data.find_spans("part 030 1234 5678") == []
    for after in (" USA", " FOR RENT", ""):
        assert [x[:3] for x in personal_data.find_spans("account AT611904300234573201" + after)] == [("iban", 8, 28)]
    assert personal_data.find_spans("0" * 5_000 + ".1.1.1")[0][:3] == ("ip", 0, 5_006)
    assert personal_data.find_spans("0" * 5_000 + "256.1.1.1") == []
    assert personal_data.find_spans("@" * 50_000 + "a" * 50_000 + "1" * 50_000) == []


def test_url_rules(spark):
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow")], "rule string, verdict string")
    urls = {"http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"), "https://b.net/q#t": ("b.net", "/q", "net/", "block"),
            "https://b.net": ("b.net", "", None, "allow"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow"),
            "http://knet/": ("knet", "/", None, "allow")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))


def test_url_rules_in_several_cascades(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "MAX_KEYS", 20)
    rules = {f"h{i}.org/": ("allow", "block")[i % 2] for i in range(60)} | {f"h{i}.org/a/": ("block", "allow")[i % 2] for i in range(0, 60, 3)}
    pages = spark.createDataFrame([(i, f"http://x.h{i % 80}.org/{'ab'[i % 2]}/") for i in range(400)], "page_id long, url string")
    listed = spark.createDataFrame(list(rules.items()), "rule string, verdict string")
    for r in url_rules.judge_urls(pages, listed).collect():
        rule = next((k for k in (r.host[2:] + r.path, r.host[2:] + "/") if k in rules), None)
        assert (r.rule, r.verdict) == (rule, rules.get(rule, "allow"))
    assert {(r.rule, r.verdict) for r in url_rules.judge_urls(pages, listed.where("false"), "block").collect()} == {(None, "block")}


def test_cascade_is_exact_for_its_universe(spark):
    import numpy as np
    from pyspark.sql import functions as F
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    cascade = url_rules.Cascade.build(universe.where("cast(key AS int) % 37 = 0"), universe)
    rows = universe.select("key", F.xxhash64("key").alias("a"), F.xxhash64("key", F.lit(1)).alias("b")).toPandas()
    assert (cascade.contains(rows.a.to_numpy(), rows.b.to_numpy()) == (rows.key.astype(int) % 37 == 0).to_numpy()).all()
    assert len(cascade.levels) > 1 and not cascade.contains(np.array([], np.int64), np.array([], np.int64)).any()


def test_preference_pairs(spark):
    # Invented chat turns.
    rows = [(1, s, 0, "user", "hi") for s in ("chosen", "rejected", "rejected")]
    rows += [(1, "chosen", 1, "assistant", "good"), (1, "rejected", 1, "assistant", None), (1, "rejected", 2, "user", "why"), (2, "chosen", 0, None, "x")]
    got = {r.pair_id: r for r in chat.preference_pairs(spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string")).collect()}
    assert got[1].prompt == "<|user|>\nhi<|end|>\n" and got[1].n_common == 1
    assert [tuple(x) for x in got[1].chosen] == [("<|assistant|>\ngood<|end|>\n", True)]
    assert [tuple(x) for x in got[1].rejected] == [("<|assistant|>\n<|end|>\n", True), ("<|user|>\nwhy<|end|>\n", False)]
    assert (got[2].prompt, len(got[2].chosen), got[2].rejected) == ("", 1, [])


@pytest.mark.parametrize("operator", [
    mixing.mix_sources, exact_dedup.exact_duplicates, quality.judge_documents, near_dedup.near_duplicates, personal_data.personal_spans,
    tokens.encode_documents, lambda d: repeats.remove_repeats(d, repeats.WORDS), mixing.mixed_documents, quality.good_documents])
def test_no_rows(spark, operator):
    assert operator(frame(spark, [])).count() == 0
