"""Count tokens, and count again after edits without encoding whole texts anew.

A text is cut into leaves of some hundred characters, always before a single space
between two word characters.  Byte-level vocabularies never join bytes across such a
place, so the leaves' token counts add up to the text's.  Sums over the leaves are
kept as a binary tree in two arrays, characters and tokens: node i has the children
2i and 2i+1, node 1 is the whole text.

An edit encodes only the leaves that it touches, with a neighbour where it reaches a
leaf's edge, and renews the sums above them.

Odd input: null and empty texts have no token.  Edits of one text must not overlap;
those beyond its end add to the end, and their order in the list does not matter.
Null edits, or a null list, change nothing.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

LEAF_CHARS = 512
VOCABULARY = "byte_bpe_50k.tiktoken"
# How byte-level vocabularies of this family split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r"(?<=\w) (?=\w)")
TREE = "struct<chars:array<int>,tokens:array<int>>"
EDITS = "array<struct<at:int,removed:int,inserted:string>>"


@lru_cache(maxsize=2)
def encoder(vocabulary: str):
    """The encoder of a rank file; a relative path is looked up in the folder TOKENIZER_DIR names."""
    import tiktoken

    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), vocabulary)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def leaves(text: str) -> list[str]:
    """``text`` in pieces of about LEAF_CHARS that can be encoded each on its own."""
    pieces, begin = [], 0
    while begin < len(text):
        cut = _CUT.search(text, begin + LEAF_CHARS)
        end = cut.start() if cut else len(text)
        pieces.append(text[begin:end])
        begin = end
    return pieces


def _sums(values: np.ndarray) -> np.ndarray:
    """The tree over these leaves, padded with zeros to a power of two."""
    width = 1 << max(len(values) - 1, 0).bit_length()
    tree = np.zeros(2 * width, np.int32)
    tree[width : width + len(values)] = values
    while width > 1:
        width //= 2
        tree[width : 2 * width] = tree[2 * width : 4 * width].reshape(-1, 2).sum(1)
    return tree


@dataclass
class TokenTree:
    """Characters and tokens of a text, by leaf and summed up."""

    chars: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, text: str, encode) -> TokenTree:
        pieces = leaves(text)
        return cls.over([len(p) for p in pieces], [len(encode(p)) for p in pieces])

    @classmethod
    def over(cls, chars, tokens) -> TokenTree:
        return cls(_sums(np.asarray(chars, np.int32)), _sums(np.asarray(tokens, np.int32)))

    @property
    def width(self) -> int:
        return len(self.chars) // 2

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position``, or the last one, and where it begins."""
        node, begin = 1, 0
        position = min(position, int(self.chars[1]) - 1)
        while node < self.width:
            node *= 2
            if position >= begin + self.chars[node]:
                begin += int(self.chars[node])
                node += 1
        return node - self.width, begin

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Change one leaf and the sums above it."""
        for tree, value in ((self.chars, chars), (self.tokens, tokens)):
            node = leaf + self.width
            change = value - tree[node]
            while node:
                tree[node] += change
                node //= 2


def _touched(tree: TokenTree, edits: list[tuple[int, int, str]]) -> list[list]:
    """Runs of leaves that edits touch: [first leaf, last leaf, begin, end, edits]."""
    runs: list[list] = []
    for at, removed, inserted in edits:
        first, begin = tree.leaf_at(at)
        # The cut before a leaf holds only while the leaf's first two characters stay.
        if at < begin + 2 and first:
            first, begin = tree.leaf_at(begin - 1)
        last, end = tree.leaf_at(at + removed)
        end += int(tree.chars[tree.width + last])
        if runs and first <= runs[-1][1]:
            runs[-1][1], runs[-1][3] = last, end
            runs[-1][4].append((at, removed, inserted))
        else:
            runs.append([first, last, begin, end, [(at, removed, inserted)]])
    return runs


def after_edits(text: str, tree: TokenTree, edits: list[tuple[int, int, str]], encode) -> tuple[TokenTree, int]:
    """The tree of the edited text, and how many characters were encoded for it."""
    edits = [(min(at, len(text)), min(removed, max(len(text) - at, 0)), inserted) for at, removed, inserted in sorted(edits)]
    if not edits:
        return tree, 0
    if not text:
        new = "".join(inserted for _, _, inserted in edits)
        return TokenTree.of(new, encode), len(new)
    changed, encoded = [], 0
    for first, last, begin, end, own in _touched(tree, edits):
        parts, at = [], begin
        for start, removed, inserted in own:
            parts += [text[at:start], inserted]
            at = start + removed
        pieces = leaves("".join(parts) + text[at:end])
        encoded += sum(map(len, pieces))
        changed.append((first, last, [(len(p), len(encode(p))) for p in pieces]))
    if all(len(new) == last - first + 1 for first, last, new in changed):
        result = TokenTree(tree.chars.copy(), tree.tokens.copy())
        for first, _, new in changed:
            for i, (chars, tokens) in enumerate(new):
                result.put(first + i, chars, tokens)
        return result, encoded
    old = np.stack([tree.chars[tree.width :], tree.tokens[tree.width :]], 1)
    parts, at = [], 0
    for first, last, new in changed:
        parts += [old[at:first], np.array(new, np.int32).reshape(-1, 2)]
        at = last + 1
    kept = np.concatenate([*parts, old[at:]])
    kept = kept[kept[:, 0] > 0]
    return TokenTree.over(kept[:, 0], kept[:, 1]), encoded


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    starts = np.append(0, np.cumsum([len(a) for a in arrays])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(arrays) if arrays else [], pa.int32()))


def _with(batch: pa.RecordBatch, trees: list[TokenTree], **more: list) -> pa.RecordBatch:
    """The batch with its trees and other columns put in place or added."""
    columns = dict(zip(batch.schema.names, batch.columns))
    columns["tree"] = pa.StructArray.from_arrays(
        [_lists([t.chars for t in trees]), _lists([t.tokens for t in trees])], ["chars", "tokens"])
    columns |= {"n_tokens": pa.array([int(t.tokens[1]) for t in trees], pa.int64())}
    columns |= {name: pa.array(values, pa.int64()) for name, values in more.items()}
    return pa.RecordBatch.from_pydict(columns)


def _columns(docs: DataFrame, *added: tuple[str, str]) -> str:
    kept = [(f.name, f.dataType.simpleString()) for f in docs.schema if f.name not in dict(added)]
    return ", ".join(f"`{name}` {kind}" for name, kind in [*kept, *added])


def counted(docs: DataFrame, vocabulary: str = VOCABULARY) -> DataFrame:
    """(doc_id, text and other columns, tree, n_tokens): every document with its token tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode_ordinary
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield _with(part, [TokenTree.of(t or "", encode) for t in part.column("text").to_pylist()]).select(names)

    schema = _columns(docs, ("tree", TREE), ("n_tokens", "long"))
    names = [c for c in docs.columns if c not in ("tree", "n_tokens")] + ["tree", "n_tokens"]
    return docs.mapInArrow(run, schema)


def recounted(docs: DataFrame, vocabulary: str = VOCABULARY) -> DataFrame:
    """The counts after edits, of documents with ``text``, ``tree`` and ``edits``.

    ``edits`` lists (at, removed, inserted): where in the text, how many characters
    go and what comes.  ``tree`` and ``n_tokens`` become those of the edited text;
    ``n_encoded`` tells how many characters had to be encoded.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode_ordinary
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                trees, sizes = [], []
                chars, tokens = part.column("tree").flatten()
                for i, (text, edits) in enumerate(zip(part.column("text").to_pylist(), part.column("edits").to_pylist())):
                    known = TokenTree(chars[i].values.to_numpy(), tokens[i].values.to_numpy())
                    listed = [(e["at"] or 0, e["removed"] or 0, e["inserted"] or "") for e in edits or [] if e]
                    tree, encoded = after_edits(text or "", known, listed, encode)
                    trees.append(tree)
                    sizes.append(encoded)
                yield _with(part, trees, n_encoded=sizes).select(names)

    added = (("tree", TREE), ("n_tokens", "long"), ("n_encoded", "long"))
    names = [c for c in docs.columns if c not in dict(added)] + list(dict(added))
    return docs.mapInArrow(run, _columns(docs, *added))
