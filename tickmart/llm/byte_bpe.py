"""Byte-level BPE encoding and decoding by prefix dynamic programming.

A byte-pair encoding is fixed by its neighbours: a run of tokens is the
encoding of its bytes exactly when every adjacent pair of tokens encodes to
itself.  So each prefix of a byte string has one valid last token, and a table
of those last tokens is the whole encoding: walking back from the end spells
the ids, appending bytes only adds entries, and an edit only recomputes entries
until they agree with the old ones again.  The work is linear in the text
however long a run without spaces is.

``encode`` and ``decode`` are column operators.  Ids travel as binary values of
little-endian unsigned 32-bit integers, the compact form in which token files
are stored.  A NULL or empty text has no ids; decoding NULL gives no bytes.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.words import StretchHashes, mix
from tickmart.llm.worker_memory import collector_paused, keep

# Splits a text into the pieces that are encoded on their own.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The same with the white-space class spelled out, which engines define differently.
_PATTERN = regex.compile(
    SPLIT_PATTERN.replace(r"[^\s", r"[^\p{White_Space}")
    .replace(r"\S", r"\P{White_Space}")
    .replace(r"\s", r"\p{White_Space}")
)
# A space inside or at the end of a run of white space, where a piece may span it.
_INNER_SPACE = regex.compile(r"\p{White_Space} (?:\p{White_Space}|\Z)")

_START = -1
_NEVER = 1 << 32


def read_ranks(path: str) -> bytes:
    """The content of a ``.tiktoken`` rank file, to hand to :func:`encode`."""
    with open(path, "rb") as file:
        return file.read()


def default_ranks_path(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """Token bytes and ranks, with the test whether two tokens may be neighbours."""

    def __init__(self, rank_file: bytes):
        entries = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        # Every beginning of a token, with the tokens that it ends in, longest first.
        self.beginnings: dict[bytes, list[tuple[int, int]] | None] = {
            token[:i]: None for token in self.ranks for i in range(1, len(token) + 1)
        }
        self._edges: dict[int, tuple[list, list] | None] = {}
        self.neighbours: dict[int, bool] = {}

    def ends_of(self, beginning: bytes) -> list[tuple[int, int]]:
        found = [
            (len(beginning) - i, self.ranks[beginning[i:]])
            for i in range(len(beginning))
            if beginning[i:] in self.ranks
        ]
        self.beginnings[beginning] = found
        return found

    def _grow(self, token: int) -> tuple[list, list] | None:
        """How merging builds a token, seen from its left and from its right edge.

        Each edge is a list of (part at that edge, rank that formed it, rank that
        merged it into the next one).  None if merging never yields the token.
        """
        data = self.tokens[token]
        parts = [data[i : i + 1] for i in range(len(data))]
        left, right = [(parts[0], -1)], [(parts[-1], -1)]
        while len(parts) > 1:
            rank, at = min(
                (self.ranks.get(parts[i] + parts[i + 1], _NEVER), i) for i in range(len(parts) - 1)
            )
            if rank == _NEVER:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if at == 0:
                left.append((parts[0], rank))
            if at == len(parts) - 1:
                right.append((parts[-1], rank))
        return tuple(
            [(part, formed, after[1]) for (part, formed), after in zip(edge, edge[1:] + [(b"", _NEVER)])]
            for edge in (left, right)
        )

    def _edges_of(self, token: int) -> tuple[list, list] | None:
        if token not in self._edges:
            self._edges[token] = self._grow(token)
        return self._edges[token]

    def may_follow(self, before: int, token: int) -> bool:
        """Whether the bytes of ``before`` and ``token`` together encode to these two tokens.

        They don't if two parts that touch at the border exist at the same time
        and have a merge that comes before those that use them up.  Of equal
        merges, the one further left comes first.
        """
        key = before << 32 | token
        known = self.neighbours.get(key)
        if known is None:
            if len(self.neighbours) > 1_000_000:
                self.neighbours.clear()
            if before == _START:
                self.neighbours[key] = self._edges_of(token) is not None
                return self.neighbours[key]
            ahead, after = self._edges_of(before), self._edges_of(token)
            known = bool(ahead and after) and not any(
                (rank := self.ranks.get(x + y, _NEVER)) < x_used
                and y_formed < x_used
                and rank <= y_used
                and x_formed <= y_used
                for x, x_formed, x_used in ahead[1]
                for y, y_formed, y_used in after[0]
            )
            self.neighbours[key] = known
        return known


class PrefixTable:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self._vocabulary = vocabulary
        self.data = b""
        self._last = [_START]
        self._from = [0]  # where the longest beginning of a token starts that ends here
        self.append(data)

    def _extend_to(self, end: int) -> None:
        data, last, starts = self.data, self._last, self._from
        beginnings, may_follow = self._vocabulary.beginnings, self._vocabulary.may_follow
        ends_of, neighbours = self._vocabulary.ends_of, self._vocabulary.neighbours
        start = starts[-1]
        for stop in range(len(last), end + 1):
            while (part := data[start:stop]) not in beginnings:
                start += 1
                if start == stop:
                    raise ValueError("the vocabulary lacks a token for a single byte")
            for length, token in beginnings[part] or ends_of(part):
                before = last[stop - length]
                valid = neighbours.get(before << 32 | token)
                if valid or valid is None and may_follow(before, token):
                    last.append(token)
                    starts.append(start)
                    break

    def append(self, data: bytes) -> None:
        """Add bytes at the end; the entries so far stay as they are."""
        self.data += data
        self._extend_to(len(self.data))

    def become(self, data: bytes) -> None:
        """Turn into the table of ``data``, keeping the entries of the shared prefix."""
        same = 0
        for x, y in zip(self.data, data):
            if x != y:
                break
            same += 1
        del self._last[same + 1 :], self._from[same + 1 :]
        self.data = data
        self._extend_to(len(data))

    def replace(self, start: int, stop: int, data: bytes) -> None:
        """Put ``data`` in the place of bytes ``start`` to ``stop``.

        Entries before the edit stay.  Behind it, an entry depends on as many
        entries before it as the longest token has bytes; once so many agree
        with the old table, the rest of the old table holds.
        """
        old_last, old_from, shift = self._last, self._from, len(data) - (stop - start)
        self.data = self.data[:start] + data + self.data[stop:]
        self._last, self._from = old_last[: start + 1], old_from[: start + 1]
        self._extend_to(start + len(data))
        agreed = 0
        while len(self._last) <= len(self.data):
            at = len(self._last)
            self._extend_to(at)
            agreed = agreed + 1 if self._last[at] == old_last[at - shift] else 0
            if agreed >= self._vocabulary.longest:
                self._last += old_last[at - shift + 1 :]
                self._from += [i + shift for i in old_from[at - shift + 1 :]]

    def ids(self) -> list[int]:
        found, at = [], len(self.data)
        while at:
            found.append(self._last[at])
            at -= len(self._vocabulary.tokens[found[-1]])
        return found[::-1]


class _HashTable:
    """A fixed mapping of 64-bit hashes to numbers from 0 on, looked up for many hashes at once."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        self._shift = np.uint64(62 - len(hashes).bit_length())
        self._keys = np.zeros((1 << 64 - int(self._shift)) + len(hashes), np.uint64)
        self._values = np.full(len(self._keys), -1, np.int32)
        slots = (hashes >> self._shift).astype(np.int64)
        while len(slots):
            free = np.flatnonzero(self._keys[slots] == 0)
            placed = free[np.unique(slots[free], return_index=True)[1]]
            self._keys[slots[placed]], self._values[slots[placed]] = hashes[placed], values[placed]
            slots, hashes, values = (np.delete(a, placed) for a in (slots + 1, hashes, values))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 for those that aren't there."""
        slots = (hashes >> self._shift).astype(np.int64)
        found = np.full(len(hashes), -1, np.int32)
        looking = np.arange(len(hashes))
        while len(looking):
            keys = self._keys[slots[looking]]
            hit = keys == hashes[looking]
            found[looking[hit]] = self._values[slots[looking[hit]]]
            looking = looking[~hit & (keys != 0)]
            slots[looking] += 1
        return found


class PrefixTables:
    """The tables of many short byte strings, filled side by side: one prefix length after the other."""

    longest = 32

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        beginnings = list(vocabulary.beginnings)
        lengths = np.fromiter(map(len, beginnings), np.int64, len(beginnings))
        ends = np.cumsum(lengths)
        hashes = StretchHashes(np.frombuffer(b"".join(beginnings), np.uint8)).of(ends - lengths, ends)
        # Tokens by their rank; other beginnings of tokens come after all ranks.
        self._no_token = max(vocabulary.tokens) + 1
        tokens = np.fromiter((vocabulary.ranks.get(b, self._no_token) for b in beginnings), np.int32, len(beginnings))
        self._table = _HashTable(hashes, tokens)
        self._lengths = np.zeros(self._no_token, np.int64)
        self._lengths[list(vocabulary.tokens)] = list(map(len, vocabulary.tokens.values()))
        self._pairs, self._valid = np.full(1 << 20, -1 << 62), np.zeros(1 << 20, bool)

    def _tokens_within(self, data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, token) of every token that lies within one of the strings."""
        hashes, at, starts, tokens = StretchHashes(data), np.arange(len(data)), [], []
        for length in range(1, int(left.max()) + 1):
            at = at[left[at] >= length]
            found = self._table.get(hashes.of(at, at + length))
            at, found = at[found >= 0], found[found >= 0]
            is_token = found < self._no_token
            starts.append(at[is_token])
            tokens.append(found[is_token])
        return np.concatenate(starts), np.concatenate(tokens)

    def _may_follow(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Whether each pair may be neighbours; frequent pairs are remembered, each in a slot of its own."""
        pairs = before << 32 | tokens
        slots = (mix(pairs.view(np.uint64)) >> np.uint64(64 - 20)).astype(np.int64)
        valid, unknown = self._valid[slots], self._pairs[slots] != pairs
        if unknown.any():
            new, at, which = np.unique(pairs[unknown], return_index=True, return_inverse=True)
            found = np.array([self._vocabulary.may_follow(p >> 32, p & 0xFFFFFFFF) for p in new.tolist()])
            valid[unknown] = found[which]
            self._pairs[slots[unknown][at]], self._valid[slots[unknown][at]] = new, found
        return valid

    def encode(self, strings: list[bytes]) -> list[bytes]:
        """The packed ids of each string, which has ``longest`` bytes at most and one at least."""
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        own = np.repeat(np.arange(len(strings)), sizes)
        data = np.frombuffer(b"".join(strings), np.uint8)
        firsts = np.cumsum(sizes) - sizes
        place = np.arange(len(data)) - firsts[own]
        starts, tokens = self._tokens_within(data, sizes[own] - place)
        ends = place[starts] + self._lengths[tokens]
        in_order = np.argsort(ends.astype(np.uint8), kind="stable")
        groups = np.split(in_order, np.cumsum(np.bincount(ends, minlength=self.longest + 1))[:-1])
        last = np.full((len(strings), self.longest + 1), _START, np.int64)
        for end, group in enumerate(groups):
            start, token = starts[group], tokens[group].astype(np.int64)
            valid = self._may_follow(last[own[start], place[start]], token)
            last[own[start[valid]], end] = token[valid]
        # Back from the ends, the last tokens spell the ids.
        ids, at, going = np.zeros((len(strings), self.longest), "<u4"), sizes.copy(), np.arange(len(strings))
        for column in range(self.longest - 1, -1, -1):
            ids[going, column] = token = last[going, at[going]]
            at[going] -= self._lengths[token]
            sizes[going] = self.longest - column
            going = going[at[going] > 0]
            if not len(going):
                break
        packed = ids.tobytes()
        row = 4 * self.longest
        return [packed[end - 4 * n : end] for end, n in zip(range(row, row * len(strings) + 1, row), sizes.tolist())]


class TextEncoder:
    """Encodes and decodes whole texts, keeping the ids of the words seen before."""

    most_words = 800_000

    def __init__(self, rank_file: bytes):
        self.vocabulary = Vocabulary(rank_file)
        self._table = PrefixTable(self.vocabulary)
        self._tables = PrefixTables(self.vocabulary)
        self._words: dict[str, bytes] = {}
        size = max(self.vocabulary.tokens) + 1
        self._tokens = [self.vocabulary.tokens.get(i, b"") for i in range(size)]

    def _encode_pieces(self, pieces: set[bytes]) -> dict[bytes, bytes]:
        short, ids = [], {}
        for piece in pieces:
            whole = self.vocabulary.ranks.get(piece)
            if whole is not None:
                ids[piece] = whole.to_bytes(4, "little")
            elif len(piece) <= PrefixTables.longest:
                short.append(piece)
            else:
                self._table.become(piece)
                ids[piece] = np.array(self._table.ids(), "<u4").tobytes()
        for at in range(0, len(short), 20_000):
            part = short[at : at + 20_000]
            ids.update(zip(part, self._tables.encode(part)))
        return ids

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """The ids of texts that are encoded on their own."""
        split = [[p.encode("utf-8", "replace") for p in _PATTERN.findall(part)] for part in parts]
        ids = self._encode_pieces({p for pieces in split for p in pieces})
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in split]

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The ids of each word with the space before it."""
        # Letters alone are one piece with their space; other words may be several.
        pieces = {word: (" " + word).encode("utf-8", "replace") for word in words if word.isalpha()}
        ids = self._encode_pieces(set(pieces.values()))
        others = list(words.difference(pieces))
        encoded = dict(zip(pieces, map(ids.__getitem__, pieces.values())))
        encoded.update(zip(others, self._encode_parts([" " + word for word in others])))
        return encoded

    @collector_paused()
    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text."""
        # A space starts a piece unless more white space follows, so most texts
        # fall apart into a start and words that are encoded once for all of them.
        starts, followed_by = [], []
        for text in texts:
            text = text or ""
            start, *words = [text] if _INNER_SPACE.search(text) else text.split(" ")
            starts.append(start)
            followed_by.append(words)
        new = self._encode_words(set().union(*followed_by).difference(self._words))
        self._words |= new
        ids_of = self._words.__getitem__
        encoded = [ids + b"".join(map(ids_of, words)) for ids, words in zip(self._encode_parts(starts), followed_by)]
        # Once the frequent words have been seen, later ones aren't kept; very long ones never are.
        full = len(self._words) > self.most_words
        for word in new:
            if full or len(word) > 100:
                del self._words[word]
        return encoded

    def decode(self, ids: bytes | None) -> bytes:
        numbers = np.frombuffer(ids or b"", "<u4").tolist()
        return b"".join(map(self._tokens.__getitem__, numbers))


def _encoder(rank_file: bytes) -> TextEncoder:
    return keep(("byte-bpe", hash(rank_file)), lambda: TextEncoder(rank_file))


def encode(spark: SparkSession, text: Column, rank_file: bytes) -> Column:
    """The token ids of ``text`` as packed little-endian unsigned 32-bit integers."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        blocks = (texts[i : i + 1000].to_pylist() for i in range(0, len(texts), 1000))
        return pa.array((ids for block in blocks for ids in encoder.encode(block)), pa.binary())

    return encoded(text)


def decode(spark: SparkSession, ids: Column, rank_file: bytes) -> Column:
    """The bytes that packed ``ids`` stand for."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def decoded(packed: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        return pa.array((encoder.decode(p.as_py()) for p in packed), pa.binary())

    return decoded(ids)
