"""Jobs without SQL checked against brute-force Python restatements of their rules."""

import json
import re
from collections import Counter

import pytest

import restated_cleaning as ref
from pasarlens import jobs
from pasarlens.sources.tables import Tables

FOLDERS = ["small_dir", "odd_dir"]


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_dedup_and_region(spark, folder):
    t = Tables(spark, folder)
    raw = rows(t.raw_listings)
    first = {}
    for r in sorted(raw, key=lambda r: (r["source_file"], r["file_pos"])):
        first.setdefault(r["product_url"] or None, r)
    got = rows(jobs.dedup_listings(spark, folder))
    assert Counter((r["source_file"], r["file_pos"]) for r in got) == \
        Counter((r["source_file"], r["file_pos"]) for r in first.values())
    gaz = rows(t.gazetteer)
    tokens = {re.sub(r"^kab\. ", "", n.lower()) for g in gaz for n in (g["city"], g["province"]) if n}
    tokens.discard("")
    keep = [r for r in raw if r["shop_location"] and any(tok in r["shop_location"].lower() for tok in tokens)]
    assert len(rows(jobs.filter_region(spark, folder))) == len(keep)


def test_provinces_buckets_and_titles(spark, folder):
    t = Tables(spark, folder)
    raw, gaz, terms = rows(t.raw_listings), rows(t.gazetteer), rows(t.spec_terms)
    got = {r["shop_location"]: (r["shop_city"], r["shop_province"]) for r in rows(jobs.resolve_provinces(spark, folder))}
    assert got == {r["shop_location"]: ref.province(r["shop_location"], gaz) for r in raw}
    ordered = sorted(terms, key=lambda x: (x["priority"], x["term_id"]))
    flavors = [x["term"] for x in ordered if x["kind"] == "flavor"]
    variants = [x["term"] for x in ordered if x["kind"] == "variant"]
    titles = {r["product_name"] for r in raw if r["product_name"] is not None}
    assert {r["product_name"]: r["flavor"] for r in rows(jobs.extract_flavors(spark, folder))} == \
        {x: ref.first_term(x, flavors, True) for x in titles}
    assert {r["product_name"]: r["variant"] for r in rows(jobs.extract_variants(spark, folder))} == \
        {x: ref.first_term(x, variants, False) for x in titles}
    assert {r["product_name"]: r["weight"] for r in rows(jobs.extract_weights(spark, folder))} == \
        {x: ref.weight(x) for x in titles}
    records = {(r["source_file"], r["file_pos"]): r for r in raw}
    assert {(r["source_file"], r["file_pos"]): r["price"] for r in rows(jobs.normalize_prices(spark, folder))} == \
        {k: ref.price(r["price"]) for k, r in records.items()}
    assert {(r["source_file"], r["file_pos"]): r["sold_count"] for r in rows(jobs.normalize_sold_counts(spark, folder))} == \
        {k: ref.sold(r["sold_count"]) for k, r in records.items()}


def test_relative_buckets(spark, folder):
    import statistics

    t = Tables(spark, folder)
    kw = {}
    for k in rows(t.search_keywords):
        kw.setdefault(k["keyword"], k["subcategory"])
    first = {}
    for r in sorted(rows(t.raw_listings), key=lambda r: (r["source_file"], r["file_pos"])):
        first.setdefault(r["product_url"] or None, r)
    kept = [(u, kw.get(r["_keyword"], "snacks"), ref.price(r["price"])) for u, r in first.items()
            if not (ref.blank_json(r["price"]) or ref.blank_json(r["sold_count"]))]
    med = {}
    for _, s, p in kept:
        med.setdefault(s, []).append(p)
    med = {s: statistics.median(v) for s, v in med.items()}
    want = {}
    for u, s, p in kept:
        m = med[s]
        want[u] = "mid" if m == 0 else "cheap" if p < 0.6 * m else "expensive" if p > 1.5 * m else "mid"
    got = {r["product_url"]: r["price_bucket"] for r in rows(jobs.relative_price_buckets(spark, folder))}
    assert got == want


def _whole(v):
    if v is None or v == "":
        return 0
    return int(v) if re.fullmatch(r"[+-]?[0-9]+", v) else None


def _dec(v):
    if v is None or v == "":
        return 0.0
    return float(v) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v) else None


def _flat(t):
    gaz = rows(t.gazetteer)
    tokens = {re.sub(r"^kab\. ", "", n.lower()) for g in gaz for n in (g["city"], g["province"]) if n}
    kw = {}
    for k in rows(t.search_keywords):
        kw.setdefault(k["keyword"], k["subcategory"])
    out = []
    for r in rows(t.search_results):
        nums = {c: _whole(r[c]) for c in ("price", "sold_count", "review_count", "total_stock")}
        rating = _dec(r["rating"])
        if None in nums.values() or rating is None:
            continue
        shop = r["shop"] or {}
        loc = (shop["city"] if shop else None) or ""
        region = bool(loc) and any(tok in loc.lower() for tok in tokens)
        out.append({"url": r["url"] or "", "keyword": r["keyword"], "at": r["collected_at"],
                    "pos": r["position"], "region": region, "sub": kw.get(r["keyword"], "snacks")})
    return out


def test_collect_listings(spark, small_dir):
    t = Tables(spark, small_dir)
    first = {}
    for r in sorted(_flat(t), key=lambda r: (r["at"], r["pos"], r["keyword"])):
        if r["region"]:
            first.setdefault(r["url"], r)
    got = rows(jobs.collect_listings(spark, small_dir))
    assert Counter((r["product_url"], r["_keyword"], r["subcategory"]) for r in got) == \
        Counter((u, r["keyword"], r["sub"]) for u, r in first.items())


def test_cap_collection(spark, small_dir):
    t = Tables(spark, small_dir)
    order = [r["keyword"] for r in rows(t.search_keywords)]
    flat = _flat(t)
    for target in (1000, 40):
        cap = max(target // 11, 100) + 50
        kept, seen = [], set()
        for kw in order:
            mine = sorted((r for r in flat if r["keyword"] == kw), key=lambda r: (r["at"], r["pos"]))[:cap]
            for r in mine:
                if r["region"] and r["url"] not in seen and len(kept) < target:
                    seen.add(r["url"])
                    kept.append(r)
        got = rows(jobs.cap_collection(spark, small_dir, target))
        assert Counter((r["product_url"], r["_keyword"]) for r in got) == \
            Counter((r["url"], r["keyword"]) for r in kept)


def _decode(reply):
    content, reasoning = reply["content"], reply["reasoning_content"]
    if content is not None and content.strip():
        text = content
    elif reasoning and "[" in reasoning and "]" in reasoning[reasoning.index("["):]:
        text = reasoning[reasoning.index("["):reasoning.rindex("]") + 1]
    else:
        return None
    s = text.strip()
    if s.startswith("```"):
        parts = s.split("```")
        text = parts[1].removeprefix("json").strip()
    text = re.sub(r",(\s*[}\]])", r"\1", text)
    try:
        v = json.loads(text)
    except ValueError:
        return None
    if not isinstance(v, list) or not all(isinstance(e, dict) for e in v) or len(v) != len(reply["titles"]):
        return None

    def val(e, k):
        x = e.get(k)
        return x if isinstance(x, str) and x.strip() else None
    out = []
    for i, e in enumerate(v):
        f, w, var = val(e, "flavor"), val(e, "weight"), val(e, "variant")
        out.append((i, reply["titles"][i], f.lower().strip().replace(" ", "_") if f else None,
                    ref.weight(w) if w else None, var.lower().strip() if var else None))
    return out


def test_decode_model_replies(spark, folder):
    replies = rows(Tables(spark, folder).model_replies)
    want = {}
    for r in sorted(replies, key=lambda r: (r["batch_id"], r["attempt"])):
        if r["batch_id"] in want:
            continue
        d = _decode(r)
        if d is not None:
            want[r["batch_id"]] = (r["attempt"], d)
    expected = Counter((b, a, *x) for b, (a, d) in want.items() for x in d)
    got = Counter((r["batch_id"], r["attempt"], r["pos"], r["title"], r["flavor"], r["weight"], r["variant"])
                  for r in rows(jobs.decode_model_replies(spark, folder)))
    assert got == expected


def test_approximations_stay_within_bounds(spark, folder):
    exact = jobs.market_overview(spark, folder).first()
    approx = jobs.approx_market_overview(spark, folder).first()
    assert approx["listings"] == exact["listings"]
    for c in ("shops", "locations"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    prices = {}
    for r in rows(Tables(spark, folder).products):
        prices.setdefault(r["subcategory"], []).append(r["price"])
    for r in rows(jobs.approx_price_medians(spark, folder)):
        p = prices[r["subcategory"]]
        n, m = len(p), r["median_price"]
        assert r["listings"] == n and m in p
        assert sum(x < m for x in p) <= 0.51 * n and sum(x <= m for x in p) >= 0.49 * n


def test_dataset_profile(spark, folder):
    prods = rows(Tables(spark, folder).products)
    row = jobs.dataset_profile(spark, folder).first()
    assert row["row_count"] == len(prods)
    assert row["subcategories"] == sorted({p["subcategory"] for p in prods if p["subcategory"]})
    top = sorted(prods, key=lambda p: (-p["sold_count"], p["product_url"] or ""))[:3]
    assert row["top_titles"] == [p["product_name"] for p in top]
    assert row["columns"][:3] == ["timestamp", "shop_location", "shop_city"]
