"""Licences that documents carry, by comparing passages with licence texts.

Texts are normalised to plain words, and a passage is any run of words of a
document, whatever lines, comment signs or sentences it lies in. Two passages are
alike by the Dice coefficient of their word pairs: twice the shared pairs over all
pairs of both. A passage that is alike enough shares most pairs of the template,
so it holds one of a few rare ones; documents without any of these are done.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pasarlens.llm.decontamination import plain_words
from pasarlens.llm.license_templates import LICENSE_TEMPLATES

FOUND = "array<struct<license: string, similarity: double>>"


class Templates:
    """Word pairs of all templates, and the rare ones of which every passage alike enough holds one."""

    def __init__(self, templates: dict[str, list[str]], least: float):
        self.least = least
        self.known: list[tuple[str, set, int]] = []
        self.holders: dict[tuple[bytes, bytes], list[int]] = defaultdict(list)
        self.rare: set[tuple[bytes, bytes]] = set()
        for name, text in ((name, text) for name, texts in templates.items() for text in texts):
            pairs = set(pairwise(plain_words(text.encode())))
            if not pairs:
                continue
            # Even a passage without any other pair has to share this many.
            fewest = next(n for n in range(1, len(pairs) + 1) if 2 * n / (n + len(pairs)) >= least)
            for pair in pairs:
                self.holders[pair].append(len(self.known))
            # Pairs of long words are rare in other texts.
            self.rare.update(sorted(pairs, key=lambda p: (-len(p[0] + p[1]), p))[:len(pairs) - fewest + 1])
            self.known.append((name, pairs, fewest))

    def closest(self, pairs: list[tuple[bytes, bytes]], starts: list[int], known: set) -> float:
        """Similarity of the passage most like the template; 0 if none is alike enough.

        The best passage starts with a pair of the template that does not come again
        in it, so each start is followed only up to that pair's next place, and only
        while the pairs foreign to the template leave room for a better value.
        """
        best = 0.0
        for start in starts:
            seen, shared, foreign = set(), 0, 0
            for i in range(start, len(pairs)):
                pair = pairs[i]
                if pair in seen:
                    if pair == pairs[start]:
                        break
                    continue
                seen.add(pair)
                if pair in known:
                    shared += 1
                    best = max(best, 2 * shared / (shared + foreign + len(known)))
                else:
                    foreign += 1
                    if 2 * len(known) / (2 * len(known) + foreign) < max(best, self.least):
                        break
            if best == 1:
                break
        return best if best >= self.least else 0.0

    def scan(self, text: bytes) -> list[tuple[str, float]]:
        """(licence, similarity) of the best passage for each licence, the most similar first."""
        words = plain_words(text)
        if self.rare.isdisjoint(pairwise(words)):
            return []
        pairs = list(pairwise(words))
        places: dict[int, list[int]] = defaultdict(list)
        for i, pair in enumerate(pairs):
            for template in self.holders.get(pair, ()):
                places[template].append(i)
        found: dict[str, float] = {}
        for template, starts in places.items():
            name, known, fewest = self.known[template]
            if len(starts) >= fewest and len({pairs[i] for i in starts}) >= fewest:
                alike = self.closest(pairs, starts, known)
                if alike > found.get(name, 0):
                    found[name] = alike
        return sorted(found.items(), key=lambda f: (-f[1], f[0]))


def licenses(text: Column, templates: dict[str, list[str]] = LICENSE_TEMPLATES, least: float = 0.8) -> Column:
    """Licences whose notice or text the document holds, the most similar first.

    Null and empty texts hold none; ties go by the licence's name.
    """
    known = Templates(templates, least)

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        rows = [[{"license": n, "similarity": s} for n, s in known.scan(t.as_py() or b"")] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("license", pa.string()), ("similarity", pa.float64())])))

    return scan(text.cast("binary"))


def scan_licenses(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with all licences found, and the most similar one as license and similarity.

    Both are null where none is found. Columns of these names are replaced.
    """
    return (docs.withColumn("licenses", licenses(F.col(text_col), **options))
            .withColumns({"license": F.get("licenses", F.lit(0))["license"],
                          "similarity": F.get("licenses", F.lit(0))["similarity"]}))
