"""Token counts of documents that stay right under edits.

The tokenizer first cuts a text into pre-tokens and encodes each on its own. A
document keeps a segment tree: its leaves hold the characters and tokens of a few
pre-tokens each, and every other node the sums of the two below it. An edit
encodes only the leaves it touches, from one leaf start that it cannot have moved
to the next old leaf start that is a pre-token start again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from pasarlens.llm.common import Memo

# How the byte-level vocabularies cut a text into pre-tokens.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A pre-token ends where it does because of at most this many characters after it.
LOOK_AHEAD = 2
LEAF_PRE_TOKENS = 64
TREE = "struct<chars: array<int>, tokens: array<int>>"
EDITED = f"struct<text: string, tree: {TREE}, encoded: long>"


def piece_counter(path: str | None = None) -> Callable[[], Memo]:
    """A maker of memos from pre-token to its number of tokens.

    ``path`` names a file of byte pairs with ranks and defaults to the 50k
    vocabulary in the folder that TOKENIZER_DIR names.
    """
    file = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(file, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}

    def make() -> Memo:
        import tiktoken

        encoder = tiktoken.Encoding("pieces", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        return Memo(lambda piece: len(encoder.encode_ordinary(piece)), 500_000)

    return make


class TokenTree:
    """Sums of characters and tokens; node i stands over nodes 2i and 2i + 1, and node 1 over all."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.size = len(chars) // 2

    @classmethod
    def build(cls, text: str, count: Memo, leaf: int = LEAF_PRE_TOKENS) -> TokenTree:
        pieces = regex.findall(PRE_TOKEN, text)
        size = 1 << max(0, (-(-len(pieces) // leaf) - 1)).bit_length()
        sums = []
        for values in (map(len, pieces), map(count.__getitem__, pieces)):
            flat = np.zeros(size * leaf, np.int64)
            flat[:len(pieces)] = np.fromiter(values, np.int64, len(pieces))
            levels = [flat.reshape(size, leaf).sum(axis=1)]
            while len(levels[-1]) > 1:
                levels.append(levels[-1].reshape(-1, 2).sum(axis=1))
            sums.append(np.concatenate([[0], *reversed(levels)]).tolist())
        return cls(*sums)

    def leaf_at(self, place: int) -> tuple[int, int]:
        """(leaf, its first character) of the last leaf that starts at or before ``place`` and has text."""
        node, start = 1, 0
        while node < self.size:
            left = self.chars[2 * node]
            right = start + left <= place and self.chars[2 * node + 1] > 0
            node, start = 2 * node + right, start + left * right
        return node, start

    def set_leaf(self, node: int, chars: int, tokens: int) -> None:
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def edit(self, text: str, start: int, removed: int, inserted: str, count: Memo) -> tuple[str, int]:
        """Apply one edit; returns the new text and how many characters were encoded again."""
        start = min(max(start, 0), len(text))
        stop = min(start + max(removed, 0), len(text))
        new = text[:start] + inserted + text[stop:]
        moved = len(new) - len(text)
        first, begin = self.leaf_at(max(0, start - LOOK_AHEAD))
        last, end = first, begin + self.chars[first]
        tokens, at = 0, begin
        for piece in regex.finditer(PRE_TOKEN, new, pos=begin):
            tokens += count[piece[0]]
            at = piece.end()
            while (end < stop or end + moved < at) and last < 2 * self.size - 1:
                last += 1
                end += self.chars[last]
            # From an old leaf end behind the edit on, everything is cut as before.
            if end >= stop and end + moved == at:
                break
        else:
            last = 2 * self.size - 1
        for node in range(first + 1, last + 1):
            if self.chars[node]:
                self.set_leaf(node, 0, 0)
        self.set_leaf(first, at - begin, tokens)
        return new, at - begin


def apply_edits(text: str, tree: TokenTree, edits: list[dict], count: Memo) -> tuple[str, int]:
    """Apply edits given by places in the incoming text, from the last to the first."""
    encoded = 0
    for edit in sorted(edits, key=lambda e: e["start"] or 0, reverse=True):
        text, more = tree.edit(text, edit["start"] or 0, edit["removed"] or 0, edit["inserted"] or "", count)
        encoded += more
    return text, encoded


def token_tree(text: Column, make_counter: Callable[[], Memo]) -> Column:
    """The segment tree of a text column; a null text has the tree of an empty one."""
    held: list[Memo] = []

    @F.arrow_udf(TREE)
    def build(texts: pa.Array) -> pa.Array:
        count = held[0] if held else held.append(make_counter()) or held[0]
        trees = [TokenTree.build(t.as_py() or "", count) for t in texts]
        return pa.StructArray.from_arrays([pa.array([getattr(t, part) for t in trees], pa.list_(pa.int32()))
                                           for part in ("chars", "tokens")], ["chars", "tokens"])

    return build(text)


def edited(text: Column, tree: Column, edits: Column, make_counter: Callable[[], Memo]) -> Column:
    """struct(text, tree, encoded) after edits: array of (start, removed, inserted) by character.

    Edits should not overlap. Null parts of an edit count as 0 or empty text, and
    places beyond the text as its end. A null text is edited like an empty one.
    """
    held: list[Memo] = []

    @F.arrow_udf(EDITED)
    def change(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        count = held[0] if held else held.append(make_counter()) or held[0]
        out = []
        for text, tree, edits in zip(texts, trees, changes):
            now = TokenTree(*tree.as_py().values())
            new, encoded = apply_edits(text.as_py() or "", now, edits.as_py() or [], count)
            out.append({"text": new, "tree": {"chars": now.chars, "tokens": now.tokens}, "encoded": encoded})
        part = pa.list_(pa.int32())
        return pa.array(out, pa.struct([("text", pa.string()), ("tree", pa.struct([("chars", part), ("tokens", part)])),
                                        ("encoded", pa.int64())]))

    return change(text, tree, edits)


def recount_edited(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text",
                   edits_col: str = "edits") -> DataFrame:
    """``docs`` with its edits applied: new text, n_tokens_before, n_tokens and n_chars_encoded.

    The counts are the roots of the trees before and after. Columns of these names
    are replaced, and the edits are dropped.
    """
    make = piece_counter(vocabulary)
    grown = docs.withColumn("_tree", token_tree(F.col(text_col), make))
    return (grown.withColumn("_edited", edited(F.col(text_col), F.col("_tree"), F.col(edits_col), make))
            .withColumns({"n_tokens_before": F.col("_tree.tokens")[1].cast("long"),
                          "n_tokens": F.col("_edited.tree.tokens")[1].cast("long"),
                          "n_chars_encoded": F.col("_edited.encoded"), text_col: F.col("_edited.text")})
            .drop("_tree", "_edited", edits_col))
