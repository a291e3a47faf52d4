"""Learned operators: held-out accuracy, exact inference on small cases, and odd rows."""

import html
import itertools
import math
import re
import textwrap
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from pasarlens.llm import extraction, languages, licenses, queries, severity


# ------------------------------------------------------------- page text

def article_blocks(page):
    """Headings and paragraphs of the article element, by patterns that suit the test tables only."""
    body = re.search(r"<article>(.*?)</article>", page or "", re.S)
    parts = re.split(r"</?(?:p|h1)>", body[1] if body else "")
    texts = (" ".join(html.unescape(re.sub(r"<[^>]*>", " ", p)).split()) for p in parts)
    return "\n\n".join(filter(None, texts))


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_page_text_is_the_article(spark, folder, request):
    folder = request.getfixturevalue(folder)
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = queries.page_text(spark, folder).collect()
    assert len(got) == len(pages)
    for r in got:
        assert r["text"] == article_blocks(pages[r["page_id"]]) and r["n_chars"] == len(r["text"])


def test_messages_give_exact_marginals():
    nodes = [extraction.Node(p, [f]) for p, f in [(-1, "a"), (0, "b"), (0, "a"), (1, "c"), (1, "b"), (2, "c")]]
    model = extraction.PageModel({"a": 0.7, "b": -1.1, "c": 0.4}, [[0.3, -0.8], [-0.2, 1.5]])
    weight = {}
    for states in itertools.product((0, 1), repeat=len(nodes)):
        score = sum(s * model.features[n.features[0]] for s, n in zip(states, nodes))
        weight[states] = math.exp(score + sum(model.pairs[states[n.parent]][states[i]]
                                              for i, n in enumerate(nodes) if i))
    for i, odds in enumerate(model.beliefs(nodes)[2]):
        on = sum(w for s, w in weight.items() if s[i])
        assert odds == pytest.approx(math.log(on / (sum(weight.values()) - on)))


def test_unseen_layout_and_broken_markup():
    model = extraction.train()
    body = "A long enough sentence about something, that goes on for a while. And then another one follows it."
    page = f"""<html><head><title>no</title></head><body><div class="menu"><a href=x>Home</a></div>
        <div class="post-content"><h1>Title &amp; more</h1><p>{body}<p>Second&nbsp;one <b>bold<i> text</p><script>var x="</p>"
        </script></div><div class="comment-list"><p>{body}</p></div><div id=footer>Imprint"""
    assert extraction.extract(page, model) == f"Title & more\n\n{body}\n\nSecond one bold text"
    assert [extraction.extract(x, model) for x in (None, "", "<", "</p></div>", "<!-- x -->")][:2] == ["", ""]
    assert isinstance(extraction.extract("<div>" * 3000 + "deep", model), str)


STORY = "The council met on Tuesday to talk about the bridge. It costs more than planned, and it opens a year late."
MENU = '<div class="menu"><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></div>'


@pytest.mark.parametrize("page, expected", [
    (f"{MENU}<article><h1><a href='/b'>Bridge</a></h1><p>{STORY}</p><p><a href='/r'>Read the report</a></p></article>",
     ["Bridge", STORY, "Read the report"]),
    (f"{MENU}<article><h1>Bridge</h1><p>{STORY}</p><h2>Sources</h2><ul><li><a href='1'>Minutes</a></li><li><a href='2'>Costs</a>"
     "</li></ul></article><footer>Imprint</footer>", ["Bridge", STORY, "Sources", "Minutes", "Costs"]),
    (f"Bridge\n\n{STORY}", [f"Bridge {STORY}"]),
    ("Hello there", ["Hello there"]),
    (f"<html><body><pre>Notes\n  {STORY}</pre></body></html>", [f"Notes {STORY}"]),
    (f"<html><body>{STORY}<br><br>{STORY}<br>End.</body></html>", [f"{STORY} {STORY} End."]),
    (f"<html><body>{MENU}<section id='comments-on-policy'><h1>Comments on policy</h1><p>{STORY}</p></section>"
     f"<div id='comments'><div class='comment'><p>{STORY}</p></div></div></body></html>", ["Comments on policy", STORY]),
])
def test_plain_and_linked_layouts(page, expected):
    """Layouts of made-up pages that the model has not seen."""
    assert extraction.extract(page, extraction.train()) == "\n\n".join(expected)


def test_time_grows_with_the_page_only():
    model = extraction.train()
    seconds = []
    for n in (20_000, 200_000):
        page = "<b>" * n + "text" + "</i>" * n + "<p>" + STORY * (n // 100)
        start = time.perf_counter()
        assert extraction.extract(page, model).startswith("text")
        seconds.append(time.perf_counter() - start)
    assert seconds[1] < 40 * seconds[0]  # ten times the page; a quadratic parser would take a hundred times as long


def test_head_without_an_end_tag():
    model = extraction.train()
    body = "A long enough sentence about something, that goes on for a while. And then another one follows it."
    article = f"<article><h1>Title</h1><p>{body}</p></article>"
    head = "<html><head><title>no</title><noscript><div>no script</div></noscript><style>p {}</style>"
    for rest in (f"</head><body>{article}</body>", f"<body>{article}</body>", article, f"<noscript><link><body>{article}"):
        assert extraction.extract(head + rest, model) == f"Title\n\n{body}"
    for rest in (body, f"<b>{body}</b>"):
        assert [n.text for n in extraction.page_nodes(head + rest) if n.text] == [[body]]


# ------------------------------------------------------------- severity

def test_severity_of_held_out_documents():
    """Made-up words: two mark mild and one strong grades."""
    rng = np.random.default_rng(1)
    memo = severity.Memo(lambda w: severity.word_features(w, 1 << 16))
    grades = rng.integers(0, 3, 1500)
    marks = [["plain"], ["rudish"], ["rudish", "vilest"]]
    texts = [" ".join([*(f"w{x:c}".replace(" ", "") for x in rng.integers(97, 122, 30)), *marks[g]]) for g in grades]
    features = [severity.text_features(t, memo) for t in texts]
    model = severity.fit(features[:1000], grades[:1000], 1 << 16)
    score = np.array([sum(model.weights.get(f, 0) for f in x) for x in features[1000:]])
    above = model.above(score)
    assert np.all(np.diff(model.thresholds) > 0) and np.mean((above > 0.5).sum(axis=1) == grades[1000:]) > 0.97
    expected = above.sum(axis=1)
    assert expected[grades[1000:] == 0].max() < expected[grades[1000:] == 2].min()


def test_severity_fit_reaches_the_best_likelihood():
    """Against all combinations of two weights and two thresholds on a fine grid."""
    counts = {(): (20, 2, 1), (0,): (5, 9, 4), (2,): (2, 3, 9), (0, 2): (1, 2, 12)}  # features: documents of each grade
    features = [list(f) for f, grades in counts.items() for n in grades for _ in range(n)]
    grades = np.array([g for row in counts.values() for g, n in enumerate(row) for _ in range(n)])
    penalty = 2e-3

    def loss(a, b, low, high):
        total = penalty * (np.abs(a) + np.abs(b))
        for f, row in counts.items():
            score = a * (0 in f) + b * (2 in f)
            first, second = 1 / (1 + np.exp(low - score)), 1 / (1 + np.exp(high - score))
            for n, chance in zip(row, (1 - first, first - second, second)):
                total = total - n * np.log(np.maximum(chance, 1e-12)) / len(grades)
        return total

    model = severity.fit(features, grades, 1 << 10, penalty=penalty, rounds=4000, least=1)
    grid = np.arange(-1, 5, 0.2)
    best = loss(*np.meshgrid(grid, grid, grid, grid, indexing="ij", sparse=True)).min()
    assert loss(model.weights.get(0, 0.0), model.weights.get(2, 0.0), *model.thresholds) <= best + 1e-4


def test_severity_finds_labelled_documents(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    found = queries.document_severity(spark, folder).join(labels, "doc_id")
    right, flagged, toxic = found.agg(F.count_if(F.expr("toxic and label = 1")), F.count_if("toxic"), F.sum("label")).first()
    assert right / flagged > 0.97 and right / toxic > 0.9


def test_severity_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "word", "x"), (2, None, "x"), (None, "", "x")], "doc_id long, text string, chance string")
    none = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, grade int")
    out = severity.grade_documents(docs, severity.train(docs, none)).collect()
    assert [r["severity"] for r in out] == [0, 0, 0] and not any(r["toxic"] for r in out)


# ------------------------------------------------------------- languages

def test_languages_of_held_out_documents(spark, tables_dir):
    rows = (queries.document_languages(spark, tables_dir).where("held_out")
            .join(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang"), "doc_id").collect())
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_documents_have_a_language(spark, odd_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    for r in queries.document_languages(spark, odd_dir).collect():
        text = texts[r["doc_id"]]
        assert (r["lang_pred"] == "und") == (text is None or not any(map(str.isalpha, text)))


def test_forward_pass_sums_all_segmentations():
    pieces = {"▁": 0, "a": 1, "b": 2, "▁a": 3, "ab": 4, "▁ab": 5, "ba": 6}
    chances = np.random.default_rng(0).random((len(pieces) + 1, 2))
    model = languages.LanguageModel(["x", "y"], pieces, chances)

    def brute(text):
        if not text:
            return np.ones(2)
        total = sum((chances[n] * brute(text[len(p):]) for p, n in pieces.items() if text.startswith(p)), np.zeros(2))
        return total if text[0] in pieces else total + chances[-1] * brute(text[1:])

    words = ["ab", "abba", "a", "zab", "b" * 40]
    assert model.word_scores(words[:4]) == pytest.approx(np.log([brute("▁" + w) for w in words[:4]]))
    assert np.isfinite(model.word_scores(words)).all()


def test_long_words_keep_pieces_at_every_place():
    pieces = {"▁": 0, "a": 1, "b": 2, "ab": 3, "bab": 4, "abba": 5}
    chances = np.random.default_rng(1).random((len(pieces) + 1, 2)) / 10
    words = ["abbab" * n for n in (6, 7, 13, 30)] + ["ab" * 31 + "a", "z" * 2000]

    def brute(word, chances):
        total = [np.ones(2)]
        for end in range(1, len(word) + 1):
            total.append(sum((total[end - len(p)] * chances[n] for p, n in pieces.items()
                              if word[:end].endswith(p)), np.zeros(2)))
        return np.log(total[-1])

    got = languages.LanguageModel(["x", "y"], pieces, chances).word_scores(words)
    assert got[:5] == pytest.approx(np.array([brute("▁" + w, chances) for w in words[:5]]))
    assert got[5] == pytest.approx(np.log(chances[0]) + 2000 * np.log(chances[-1]))
    # Expected uses are the slope of the log chance by the log of a piece's chance.
    runs = ["▁" + w for w in words[:5]]
    uses = languages.Segmenter(pieces).expected(runs, chances, np.ones((5, 2)))
    for n in pieces.values():
        up, down = chances.copy(), chances.copy()
        up[n] *= np.exp(1e-5)
        down[n] *= np.exp(-1e-5)
        slope = sum(brute(r, up) - brute(r, down) for r in runs) / 2e-5
        assert uses[n] == pytest.approx(slope, rel=1e-4)


# ------------------------------------------------------------- licences

def expected_licenses(text, least=0.8):
    """Best value of every run of words, each compared with all templates."""
    words = lambda t: re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    pairs = lambda w: list(zip(w, w[1:]))
    templates = [(name, set(pairs(words(t)))) for name, texts in licenses.LICENSE_TEMPLATES.items() for t in texts]
    holders = defaultdict(list)
    for number, (_, known) in enumerate(templates):
        for pair in known:
            holders[pair].append(number)
    most = max(len(known) for _, known in templates) * (2 - least) / least
    mine, found = pairs(words(text)), {}
    for start in range(len(mine)):
        seen, shared = set(), Counter()
        for pair in mine[start:]:
            if pair not in seen:
                seen.add(pair)
                if len(seen) > most:
                    break
                for number in holders.get(pair, ()):
                    shared[number] += 1
                    name, known = templates[number]
                    alike = 2 * shared[number] / (len(seen) + len(known))
                    if alike >= least:
                        found[name] = max(alike, found.get(name, 0))
    return found


def test_licences_match_a_plain_comparison(spark, tables_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    got = queries.license_scan(spark, tables_dir).collect()
    assert sum(r["license"] is not None for r in got) > 20
    for r in got:
        text = texts[r["doc_id"]]
        if r["license"] or r["doc_id"] % 20 == 0:
            assert {x["license"]: x["similarity"] for x in r["licenses"]} == pytest.approx(expected_licenses(text))


def test_wrapped_and_missing_licences(spark):
    wrapped = licenses.LICENSE_TEMPLATES["MIT"][2].replace(", ", ",\n")
    docs = spark.createDataFrame([(1, f"intro\n\n{wrapped}\n\nmore"), (2, None), (3, ""), (4, "MIT")], "doc_id long, text string")
    assert [r["license"] for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()] == ["MIT", None, None, None]


def test_licences_inside_longer_passages():
    known = licenses.Templates(licenses.LICENSE_TEMPLATES, 0.8)
    mit, gpl = licenses.LICENSE_TEMPLATES["MIT"][2], licenses.LICENSE_TEMPLATES["GPL-3.0"][1]
    commented = lambda text: "\n".join("# " + line for line in textwrap.wrap(text, 70))
    other = "Some more words about the work stand here. " * 30
    # Made up for the test, around the real notices.
    for text, name in [("Copyright 2020 Example Ltd. Licensed under the MIT License.", "MIT"),
                       ("This project is released under the MIT License.", "MIT"),
                       (f"# tool.py\n#\n{commented(gpl)}\n#\n# See the manual.\nimport os\n", "GPL-3.0"),
                       (f"# Copyright 2020 Example Ltd.\n#\n{commented(mit)}\n", "MIT"), (other + mit + other, "MIT")]:
        assert known.scan(text.encode())[0] == (name, 1.0)
        assert dict(known.scan(text.encode())) == pytest.approx(expected_licenses(text))
    # Repeats of a notice take no longer than their length, and a changed word still counts.
    assert known.scan(b"Licensed under the MIT License. " * 20_000)[0] == ("MIT", 1.0)
    assert known.scan(mit.replace("person", "body").encode() * 500)[0][1] > 0.9


@pytest.mark.parametrize("name", licenses.LICENSE_TEMPLATES)
def test_every_licence_is_told_from_the_others(name):
    known = licenses.Templates(licenses.LICENSE_TEMPLATES, 0.8)
    assert len(licenses.LICENSE_TEMPLATES[name]) > 2
    for text in licenses.LICENSE_TEMPLATES[name]:
        found = known.scan("\n * ".join(textwrap.wrap(text, 60)).encode())
        assert found[0] == (name, 1.0) and all(alike < 1 for _, alike in found[1:])


@pytest.mark.parametrize("name, text", [
    ("LGPL-3.0", """This program is free software: you can redistribute it and/or modify
        it under the terms of the GNU Lesser General Public License as published by
        the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.

        This program is distributed in the hope that it will be useful,
        but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
        GNU General Public License for more details."""),
    *((name, f"""Creative Commons {title} 4.0 International Public License

        By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and
        conditions of this Creative Commons {title} 4.0 International Public License ("Public License"). To the
        extent this Public License may be interpreted as a contract, You are granted the Licensed Rights in
        consideration of Your acceptance of these terms and conditions, and the Licensor grants You such rights in
        consideration of benefits the Licensor receives from making the Licensed Material available under these
        terms and conditions.""") for name, title in [("CC-BY-4.0", "Attribution"),
                                                      ("CC-BY-SA-4.0", "Attribution-ShareAlike"),
                                                      ("CC-BY-NC-4.0", "Attribution-NonCommercial")])])
def test_standard_headers_and_legal_texts(name, text):
    assert licenses.Templates(licenses.LICENSE_TEMPLATES, 0.8).scan(text.encode())[0][0] == name


@pytest.mark.parametrize("file, name", [("Apache-2.0", "Apache-2.0"), ("BSD", "BSD"), ("CC0-1.0", "CC0-1.0"),
                                        ("GPL-2", "GPL-2.0"), ("GPL-3", "GPL-3.0"), ("LGPL-2.1", "LGPL-2.1"),
                                        ("LGPL-3", "LGPL-3.0"), ("MPL-2.0", "MPL-2.0")])
def test_full_licence_texts(file, name):
    path = Path("/usr/share/common-licenses") / file
    if not path.exists():
        pytest.skip("this system has no common licence texts")
    assert licenses.Templates(licenses.LICENSE_TEMPLATES, 0.8).scan(path.read_bytes())[0] == (name, 1.0)
