"""Language of a text from the chance of its words under every segmentation.

Each language has its own probabilities for the pieces of one fixed public
vocabulary. A word's chance in a language is the sum over all ways to cut it into
pieces, found by a forward pass over its characters. A text's chance is the
product over its words, since no piece reaches beyond a word.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pasarlens.session import settle

_LETTERS = re.compile(r"[^\W\d_]+")
WORD_START = "▁"
# Places after which the chances of a word are scaled anew, to stay within the range of a float.
SCALED_EVERY = 32
UNKNOWN = "und"


def text_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters; none for a text without any letter."""
    words = _LETTERS.findall(text.lower()) if text else []
    return words if any(any(map(str.isalpha, w)) for w in words) else []


def read_pieces(path: str | None = None) -> dict[str, int]:
    """Pieces of a SentencePiece model by number; control, byte and unknown pieces are left out.

    ``path`` defaults to the 32k vocabulary in the folder that TOKENIZER_DIR names.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    usable = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    return {piece: i for i, piece in enumerate(usable)}


def alike_long(words: list[str], letters: int = 4096 * 32) -> Iterator[list[int]]:
    """Places of the words, in batches of similar length with at most so many letters or one word."""
    batch: list[int] = []
    for i in sorted(range(len(words)), key=lambda i: len(words[i])):
        if batch and (len(batch) + 1) * len(words[i]) > letters:
            yield batch
            batch = []
        batch.append(i)
    if batch:
        yield batch


class Segmenter:
    """Finds the pieces that fit anywhere in many runs of letters at once, by their common beginnings."""

    def __init__(self, pieces: dict[str, int]):
        nodes = {"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        edges = sorted((nodes[text[:-1]] << 21 | ord(text[-1]), node) for text, node in nodes.items() if text)
        self.keys = np.array([k for k, _ in edges] + [np.iinfo(np.int64).max])
        self.child = np.array([n for _, n in edges] + [0])
        self.piece = np.full(len(nodes), -1)
        self.piece[[nodes[p] for p in pieces]] = list(pieces.values())
        self.unknown = len(pieces)
        self.longest = max(map(len, pieces), default=1)

    def steps(self, runs: list[str]) -> Iterator[tuple[np.ndarray, int, int, np.ndarray]]:
        """(runs, start, end, pieces) by start; no run occurs twice in one step.

        Single characters outside the vocabulary count as one shared unknown piece.
        """
        letters = np.array(runs).view(np.uint32).reshape(len(runs), -1).astype(np.int64)
        for start in range(letters.shape[1]):
            run = np.flatnonzero(letters[:, start])
            node = np.zeros(len(run), np.int64)
            for end in range(start + 1, letters.shape[1] + 1):
                wanted = node << 21 | letters[run, end - 1]
                at = np.searchsorted(self.keys, wanted)
                fits = self.keys[at] == wanted
                if end == start + 1:
                    alone = ~fits | (self.piece[self.child[at]] < 0)
                    yield run[alone], start, end, np.full(alone.sum(), self.unknown)
                run, node = run[fits], self.child[at[fits]]
                if not len(run):
                    break
                whole = self.piece[node] >= 0
                yield run[whole], start, end, self.piece[node[whole]]

    def forward(self, runs: list[str], chances: np.ndarray, steps: Iterable | None = None) -> tuple:
        """Summed chance of all segmentations up to each place: place x run x language.

        Each stretch of SCALED_EVERY places has a scale of its own, whose logarithm
        comes second: stretch x run x language.
        """
        length = max(map(len, runs))
        total = np.zeros((length + 1, len(runs), chances.shape[1]))
        scale = np.zeros((length // SCALED_EVERY + 1, *total.shape[1:]))
        total[0] = 1
        stretch = 0
        for run, start, end, piece in steps or self.steps(runs):
            if start // SCALED_EVERY > stretch:
                stretch = start // SCALED_EVERY
                ahead = total[start:start + self.longest]
                most = ahead.max(axis=0)
                most[most == 0] = 1
                ahead /= most
                scale[stretch:] += np.log(most)
            total[end, run] += total[start, run] * chances[piece]
        return total, scale

    def scores(self, runs: list[str], chances: np.ndarray) -> np.ndarray:
        """Log chance of each run in each language."""
        total, scale = self.forward(runs, chances)
        last, each = np.array([len(r) for r in runs]), np.arange(len(runs))
        return np.log(np.maximum(total[last, each], 1e-300)) + scale[last // SCALED_EVERY, each]

    def expected(self, runs: list[str], chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, when run r occurs counts[r] times in each language."""
        steps = list(self.steps(runs))
        before, scale = self.forward(runs, chances, steps)
        last = np.array([len(r) for r in runs]), np.arange(len(runs))
        after = np.zeros_like(before)
        after[last] = counts / np.maximum(before[last], 1e-300)
        uses = np.zeros_like(chances)
        for run, start, end, piece in reversed(steps):
            onward = after[end, run] * chances[piece]
            here, there = start // SCALED_EVERY, end // SCALED_EVERY
            if here < there:
                onward *= np.exp(scale[here, run] - scale[there, run])
            after[start, run] += onward
            np.add.at(uses, piece, before[start, run] * onward)
        return uses


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: dict[str, int]
    chances: np.ndarray

    def __post_init__(self):
        self.segmenter = Segmenter(self.pieces)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log chance of each word in each language."""
        runs = [WORD_START + w for w in words]
        out = np.zeros((len(runs), self.chances.shape[1]))
        for batch in alike_long(runs):
            out[batch] = self.segmenter.scores([runs[i] for i in batch], self.chances)
        return out


def _word_counts(docs: DataFrame) -> DataFrame:
    """(language, word, n) over all rows of (language, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.update((language, w) for w in text_words(text.as_py()))
            yield pa.RecordBatch.from_pydict({
                "language": pa.array([k[0] for k in found], pa.string()),
                "word": pa.array([k[1] for k in found], pa.string()), "n": pa.array(found.values(), pa.int64())})

    return (docs.mapInArrow(count, "language string, word string, n long")
            .groupBy("language", "word").agg(F.sum("n").alias("n")))


def train(docs: DataFrame, pieces: dict[str, int], sample: int = 12_000, rounds: int = 2, id_col: str = "doc_id",
          text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn piece probabilities by expectation maximisation from labelled documents.

    At most ``sample`` documents are used, chosen by a hash of their ids. Null
    texts and languages teach nothing.
    """
    spark = docs.sparkSession
    usable = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    # The sample has a fixed largest size, so every executor can hold its ids.
    chosen = usable.select(F.col(id_col).alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id").limit(sample)
    rows = usable.join(F.broadcast(chosen), F.col(id_col).eqNullSafe(F.col("_id")))
    counts = settle(_word_counts(rows.select(F.col(lang_col).alias("language"), F.col(text_col).alias("text"))))
    languages = sorted(r[0] for r in counts.select("language").distinct().collect())
    place = {name: i for i, name in enumerate(languages)}
    segmenter, size = Segmenter(pieces), len(pieces) + 1
    chances = np.full((size, len(languages)), 1 / size)
    for _ in range(rounds if languages else 0):
        known = spark.sparkContext.broadcast((segmenter, chances))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder, now = known.value
            uses = np.zeros_like(now)
            for batch in batches:
                runs, weights = [], []
                for language, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                    weight = np.zeros(now.shape[1])
                    weight[place[language]] = n
                    runs.append(WORD_START + word)
                    weights.append(weight)
                for part in alike_long(runs):
                    uses += finder.expected([runs[i] for i in part], now, np.array([weights[i] for i in part]))
            piece, language = np.nonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(uses[piece, language])],
                                             ["piece", "language", "uses"])

        # At most one row for each piece and language reaches the Spark driver.
        summed = counts.mapInArrow(expect, "piece long, language long, uses double").groupBy("piece", "language").agg(
            F.sum("uses").alias("uses")).toArrow()
        uses = np.full((size, len(languages)), 0.01)
        uses[summed["piece"].to_numpy(), summed["language"].to_numpy()] += summed["uses"].to_numpy()
        chances = uses / uses.sum(axis=0)
    return LanguageModel(languages, pieces, chances)


class WordScores:
    """Scores of the words met so far, computed together for each batch of texts."""

    def __init__(self, model: LanguageModel, limit: int = 500_000):
        self.model, self.limit = model, limit
        self.place: dict[str, int] = {}
        self.table = np.empty((0, len(model.languages)))

    def add(self, words: set[str]) -> None:
        if len(self.place) > self.limit:
            self.place, self.table = {}, self.table[:0]
        new = [w for w in words if w not in self.place]
        parts = [self.model.word_scores(new[i:i + 4096]) for i in range(0, len(new), 4096)]
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        self.table = np.concatenate([self.table, *parts])

    def total(self, words: list[str]) -> np.ndarray:
        return self.table[np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))].sum(axis=0)


def language(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """struct(lang, score): the likeliest language and its probability among the learned ones.

    A text that is null or has no letter is ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = WordScores(shared.value)
        names = shared.value.languages
        for texts in batches:
            found = []
            for i in range(0, len(texts), 256):
                parts = [text_words(t.as_py()) if names else [] for t in texts[i:i + 256]]
                scores.add({w for words in parts for w in words})
                for words in parts:
                    total = scores.total(words)
                    share = np.exp(total - total.max()) if words else None
                    found.append((names[int(total.argmax())], 1 / share.sum()) if words else (UNKNOWN, 0.0))
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return predict(text)
