"""Brute-force, row-by-row restatement of the cleaning rules, used to test the Spark jobs.

It is deliberately naive (plain Python over collected rows) and only suited to
small test tables.
"""

from __future__ import annotations

import json
import re
import statistics
from datetime import datetime

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def ustrip(s):
    return s.strip() if s is not None else None


def price(raw):
    if raw is None or raw.strip() == "null":
        return 0
    v = json.loads(raw)
    if isinstance(v, str):
        s = re.sub(r"[rRpP.,]|\s", "", v)
        return int(s) if re.fullmatch(r"[+-]?[0-9]+", s) else 0
    if isinstance(v, (int, float)):
        return int(v)
    return 0


def sold(raw):
    if raw is None or raw.strip() == "null":
        return 0
    v = json.loads(raw)
    if not isinstance(v, str):
        return int(v) if isinstance(v, (int, float)) else 0
    s = v.lower().strip().replace("+", "").strip().replace(".", "")

    def num(t, f):
        t = t.strip()
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
            return int(float(t) * f) if f == 1 else int(int(t) * f) if t.lstrip("+-").isdigit() else int(float(t) * f)
        return 0
    if "jt" in s or "juta" in s:
        return num(s.replace("juta", "").replace("jt", ""), 1_000_000)
    if "rb" in s or "ribu" in s:
        return num(s.replace("ribu", "").replace("rb", ""), 1_000)
    return num(s, 1)


def blank_json(raw):
    if raw is None or raw.strip() == "null":
        return True
    v = json.loads(raw)
    return isinstance(v, str) and v.strip() == ""


def rating(t):
    if t is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return float(t)
    return 0.0


def whole(t):
    return int(t) if t is not None and re.fullmatch(r"[+-]?[0-9]+", t) else 0


WEIGHT = re.compile(r"([0-9]+(?:[.,][0-9]+)?)\s*(kilogram|gram|liter|ltr|kg|gr|ml|g|l)(?![^\W_]|_)",
                    re.IGNORECASE)
UNITS = {"g": "g", "gr": "g", "gram": "g", "kg": "kg", "kilogram": "kg",
         "ml": "ml", "l": "ml", "ltr": "ml", "liter": "ml"}


def weight(title):
    if title is None:
        return None
    m = WEIGHT.search(title)
    return m.group(1).replace(",", ".") + UNITS[m.group(2).lower()] if m else None


def first_term(title, terms, label):
    if title is None:
        return None
    low = title.lower()
    for t in terms:
        if t in low:
            return t.replace(" ", "_") if label else t
    return None


def province(loc, gaz):
    city = ustrip(loc)
    if not city:
        return None, None
    best = {}
    folded = {}
    for g in sorted(gaz, key=lambda g: (g["priority"], g["place_id"])):
        best.setdefault(g["city"], g["province"])
        folded.setdefault(g["city"].lower(), g["province"])
    if city in best:
        return city, best[city]
    m = re.match(r"Kab\.\s*(.*)$", city, re.S)
    if m and m.group(1) in best:
        return city, best[m.group(1)]
    return city, folded.get(city.lower())


def clean(raw_rows, keywords, gaz, terms):
    kw = {}
    for k in keywords:
        kw.setdefault(k["keyword"], k["subcategory"])
    flavors = [t["term"] for t in sorted(terms, key=lambda t: (t["priority"], t["term_id"])) if t["kind"] == "flavor"]
    variants = [t["term"] for t in sorted(terms, key=lambda t: (t["priority"], t["term_id"])) if t["kind"] == "variant"]
    first = {}
    for r in sorted(raw_rows, key=lambda r: (r["source_file"], r["file_pos"])):
        key = r["product_url"] or None
        first.setdefault(key, r)
    rows = []
    for r in first.values():
        if blank_json(r["price"]) or blank_json(r["sold_count"]):
            continue
        d = dict(r)
        d["subcategory"] = kw.get(r["_keyword"], "snacks")
        d["price"] = price(r["price"])
        d["sold_count"] = sold(r["sold_count"])
        rows.append(d)
    by_sub = {}
    for d in rows:
        by_sub.setdefault(d["subcategory"], []).append(d["price"])
    med = {k: statistics.median(v) for k, v in by_sub.items()}
    out = []
    for d in rows:
        m = med[d["subcategory"]]
        p = d["price"]
        bucket = "mid" if m == 0 else "cheap" if p < 0.6 * m else "expensive" if p > 1.5 * m else "mid"
        if p <= 0:
            continue
        city, prov = province(d["shop_location"], gaz)
        rt = rating(d["rating"])
        rec = {
            "timestamp": datetime.fromisoformat(d["timestamp"]),
            "shop_location": d["shop_location"], "shop_city": city, "shop_province": prov,
            "product_name": d["product_name"], "category": d["category"],
            "subcategory": d["subcategory"], "price": p, "rating": rt,
            "sold_count": d["sold_count"], "review_count": whole(d["review_count"]),
            "shop_name": d["shop_name"], "shop_rating": 0.0, "product_url": d["product_url"],
            "flavor": first_term(d["product_name"], flavors, True),
            "weight": weight(d["product_name"]),
            "variant": first_term(d["product_name"], variants, False),
            "price_bucket": bucket,
            "rating_category": "high" if rt >= 4.5 else "medium" if rt >= 3.5 else "low",
        }
        out.append({k: (None if v == "" else v) for k, v in rec.items()})
    return out
