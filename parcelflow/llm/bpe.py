"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into pieces by the vocabulary's split pattern. For each new
piece a segment tree holds the merge ranks of all adjacent pairs: its root is
the leftmost pair of the lowest rank, and a merge changes three leaves and
their ancestors only. New pieces of a text are merged side by side, one step of
every tree at a time, so that the arithmetic runs in NumPy. Frequent pieces are
remembered by each Python worker.

Token ids are kept as little-endian unsigned 32-bit integers in one binary
value, the layout that training jobs read.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.session import table_path

# The split pattern of byte-level vocabularies.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space beside a space, which can be one piece with it.
WIDE_SPACE = regex.compile(r" \s|\s ")
ENCODED_TYPE = "struct<n_tokens:long,ids:binary>"
NO_PAIR, NO_MERGE = 1 << 40, 1 << 62
# Pieces that a Python worker remembers (about 200 bytes each) before it starts afresh.
REMEMBERED_PIECES = 400_000


@cache
def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files:
    itself if it is printable Latin-1, else the next free one from U+0100 on."""
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(rest)}


@dataclass(frozen=True)
class Vocabulary:
    """``tokens[id]`` is the bytes of a token; ``merges`` are pairs of token
    ids by falling priority and what each gives; ``special`` maps whole strings
    that are never split to their ids."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary in the JSON format of the tokenizers
    library."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    ids = data["model"]["vocab"]
    special = {x["content"]: x["id"] for x in data["added_tokens"]}
    byte_of = {c: b for b, c in byte_characters().items()}
    tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, i in ids.items():
        tokens[i] = bytes(byte_of[c] for c in token)
    for text, i in special.items():
        tokens[i] = text.encode()
    pairs = (m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"])
    return Vocabulary(tokens, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], special)


class Encoder(dict):
    """Maps pieces of text to their packed token ids, remembering them.

    ``words`` remembers the ids of what stands between single spaces, with the
    space before it.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.words: dict[str, bytes] = {}
        self.tokens = vocabulary.tokens
        self.special = {k: np.array([v], "<u4").tobytes() for k, v in vocabulary.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        one = {t: i for i, t in reversed(list(enumerate(self.tokens))) if len(t) == 1}
        self.of_byte = np.array([one[bytes([b])] for b in range(256)], np.int64)
        left, right, made = np.array(vocabulary.merges, np.int64).reshape(-1, 3).T
        self.width = len(self.tokens)
        order = np.argsort(left * self.width + right, kind="stable")
        self.pairs = np.append((left * self.width + right)[order], NO_PAIR)
        self.ranks, self.made = np.append(order, 0), made
        self.byte_ranks = self.rank(*np.broadcast_arrays(self.of_byte[:, None], self.of_byte))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids; ``NO_PAIR`` if it can't merge."""
        pair = np.where((left < 0) | (right < 0), -1, left * self.width + right)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_PAIR)

    def merge(self, pieces: list[bytes], leaves: int) -> list[bytes]:
        """Encode pieces of at most ``leaves`` bytes (a power of two).

        Every array is flat: a piece has ``leaves + 1`` places, the last of
        which stays empty, and a tree of ``2 * leaves`` nodes. A node holds
        rank * leaves + place, so the least is the leftmost of the lowest rank.
        """
        count, width = len(pieces), leaves + 1
        sizes = np.fromiter(map(len, pieces), np.int64, count)
        symbol = np.full((count, width), -1, np.int64)
        raw = np.zeros((count, width), np.uint8)
        filled = np.arange(width) < sizes[:, None]
        raw[filled] = np.frombuffer(b"".join(pieces), np.uint8)
        symbol[filled] = self.of_byte[raw[filled]]
        place = np.arange(leaves)
        tree = np.full((count, 2 * leaves), NO_MERGE, np.int64)
        first = np.where(filled[:, 1:], self.byte_ranks[raw[:, :-1], raw[:, 1:]], NO_PAIR)
        tree[:, leaves:] = np.where(first < NO_PAIR, first * leaves + place, NO_MERGE)
        level = leaves
        while level > 1:
            np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2], out=tree[:, level // 2:level])
            level //= 2
        following = np.tile(np.arange(1, width + 1), count)
        preceding = np.tile(np.arange(-1, leaves), count)
        symbol, tree = symbol.ravel(), tree.ravel()
        row = np.arange(count)
        while len(row := row[(root := tree[row * 2 * leaves + 1]) < NO_MERGE]):
            rank, at = np.divmod(root[root < NO_MERGE], leaves)
            base = row * width
            gone = following[base + at]
            after = following[base + gone]
            before = preceding[base + at]
            made = self.made[rank]
            symbol[base + at], symbol[base + gone] = made, -1
            after = np.minimum(after, leaves)
            following[base + at], preceding[base + after] = after, at
            has = before >= 0
            right = self.rank(made, symbol[base + after])
            left = self.rank(symbol[(base + before)[has]], made[has])
            # The three leaves that a merge changes, then their ancestors level by level.
            leaf = np.concatenate([at, before[has], gone])
            new = np.concatenate([right, left, np.full(len(row), NO_PAIR)])
            trees = 2 * leaves * np.concatenate([row, row[has], row])
            node = leaf + leaves
            tree[trees + node] = np.where(new < NO_PAIR, new * leaves + leaf, NO_MERGE)
            for _ in range(leaves.bit_length() - 1):
                node >>= 1
                child = trees + 2 * node
                tree[trees + node] = np.minimum(tree[child], tree[child + 1])
        kept = symbol >= 0
        packed = symbol[kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(kept.reshape(count, width).sum(1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces, those of similar length together."""
        by_size: dict[int, list[str]] = {}
        for piece in pieces:
            size = max(2, len(piece.encode()))
            by_size.setdefault(1 << (size - 1).bit_length(), []).append(piece)
        for leaves, group in by_size.items():
            step = max(1, (1 << 15) // leaves)  # bounds the trees held at once
            for k in range(0, len(group), step):
                part = group[k:k + step]
                self.update(zip(part, self.merge([p.encode() for p in part], leaves), strict=True))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text; new pieces of all texts are merged together."""
        if len(self) + len(self.words) > REMEMBERED_PIECES:
            self.clear()
            self.words.clear()
        cut: list[list[tuple[dict, list[str]]]] = []
        for text in texts:
            parts = self.split_special.split(text) if self.split_special else [text]
            cut.append(runs := [])
            for k, part in enumerate(parts):
                if k % 2:
                    runs.append((self.special, [part]))
                elif WIDE_SPACE.search(part):
                    runs.append((self, PIECE.findall(part)))
                else:  # no piece reaches across a space, which goes with what follows
                    first, *words = part.split(" ")
                    runs += [(self, PIECE.findall(first)), (self.words, words)]
        new = {w for runs in cut for known, words in runs if known is self.words for w in words if w not in known}
        pieces = {w: PIECE.findall(f" {w}") for w in new}
        self.learn({p for runs in cut for known, own in runs if known is self for p in own if p not in self}
                   | {p for own in pieces.values() for p in own if p not in self})
        self.words.update((w, b"".join(map(self.__getitem__, own))) for w, own in pieces.items())
        return [b"".join(b"".join(map(known.__getitem__, own)) for known, own in runs) for runs in cut]


# One encoder per vocabulary and Python worker.
_encoders: dict[str, Encoder] = {}
CHARACTERS_AT_ONCE = 1 << 20


def encode(text: Column, vocabulary_path: str) -> Column:
    """Struct of the number of tokens and the packed token ids of each text.
    Null texts count as empty and give no tokens."""
    shared = SparkSession.active().sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf(ENCODED_TYPE)
    def encoded(texts: pa.Array) -> pa.Array:
        if vocabulary_path not in _encoders:
            _encoders[vocabulary_path] = Encoder(shared.value)
        encoder, ids, waiting, size = _encoders[vocabulary_path], [], [], 0
        for item in texts:
            waiting.append(item.as_py() or "")
            size += len(waiting[-1])
            if size > CHARACTERS_AT_ONCE:
                ids += encoder.encode_all(waiting)
                waiting, size = [], 0
        ids += encoder.encode_all(waiting)
        return pa.StructArray.from_arrays([pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["n_tokens", "ids"])

    return encoded(text)


def decode(ids: Column, vocabulary_path: str) -> Column:
    """Text of packed token ids, special tokens included. Bytes that aren't
    UTF-8 become replacement characters; null stays null."""
    shared = SparkSession.active().sparkContext.broadcast(read_vocabulary(vocabulary_path).tokens)

    @F.arrow_udf("string")
    def decoded(packed: pa.Array) -> pa.Array:
        of = shared.value.__getitem__
        return pa.array([None if x is None else b"".join(map(of, np.frombuffer(x, "<u4").tolist())).decode("utf-8", "replace")
                         for x in (item.as_py() for item in packed)], pa.string())

    return decoded(ids)


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenised(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``docs`` with columns ``n_tokens`` and ``ids`` for its ``text``; columns
    that have these names already are replaced."""
    kept = [F.col(c) for c in docs.columns if c not in ("n_tokens", "ids")]
    return docs.select(*kept, F.inline(F.array(encode(F.col("text"), vocabulary_path))))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    that they decode to."""
    path = default_vocabulary()
    docs = tokenised(spark.read.parquet(table_path(data_dir, "documents")), path)
    return docs.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.encode(decode(F.col("ids"), path), "UTF-8"), 256).alias("decoded_sha256"))


def tokenise_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids, ready for training."""
    return tokenised(docs, default_vocabulary())
