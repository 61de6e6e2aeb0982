"""Byte-level BPE encoding and decoding, driven by a tokenizer's JSON file.

A sequence of vocabulary tokens is the BPE encoding of a word exactly when each
neighbouring pair would also stay apart if encoded by itself. The encoder therefore
takes the longest tokens that an Aho-Corasick automaton finds, checks neighbours
against a table of compatible pairs, and steps back to a shorter token where a pair
does not fit. Each position is given up at most once, so the work is linear in the
length of a word. The decoder copies bytes from one block that holds all tokens, by a
table of offsets.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: How byte-level BPE cuts a text before encoding: runs of letters, numbers or other signs
#: with the space before them, contractions, white space. {0}: letters, {1}: numbers.
WORDS = r" ?[{0}]+|'(?:[stmd]|re|ve|ll)| ?[{1}]+| ?[^{2}{0}{1}]+|[{2}]+(?![^{2}])|[{2}]+"
#: Up to this code point a text is cut by the faster of two equal patterns.
LATIN_END = 0x24F
#: Encoded words and compared pairs that a worker keeps before it starts anew, some 50 MB.
MAX_WORDS, MAX_PAIRS = 150_000, 100_000
#: Texts that are unpacked at once, so that a batch of long texts is held only once.
SLICE = 256


def _cutters() -> tuple[Callable, Callable, Callable]:
    """Cut any text; cut a text of Latin letters; find a sign that is beyond those."""
    latin = [chr(c) for c in range(LATIN_END + 1)]
    kinds = ["".join(c for c in latin if regex.match(kind, c)) for kind in (r"\p{L}", r"\p{N}", r"\s")]
    return (
        regex.compile(WORDS.format(r"\p{L}", r"\p{N}", r"\s")).findall,
        re.compile(WORDS.format(*kinds)).findall,
        re.compile(f"[^\0-{latin[-1]}]").search,
    )


def _byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in a vocabulary file.

    Bytes that print in Latin-1 stand for themselves; the others, in order, take the
    code points from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Words(dict):
    """Encoded words; a missing one is encoded when it is first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = ids = self._encode(word)
        return ids


class BytePairs:
    """One vocabulary. Tokens are held as Latin-1 strings, one sign for each byte."""

    def __init__(self, spec: str):
        tokenizer = json.loads(spec)
        model, pre = tokenizer["model"], tokenizer["pre_tokenizer"] or {}
        if model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or tokenizer["normalizer"]:
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        added = tokenizer["added_tokens"]
        if any(a["lstrip"] or a["rstrip"] or a["single_word"] for a in added):
            raise ValueError("added tokens that take in their surroundings are not supported")
        signs = _byte_signs()

        def plain(token: str) -> str:
            return "".join(chr(signs[c]) for c in token)

        self.ids = {plain(t): i for t, i in model["vocab"].items()}
        self.rank: dict[str, int] = {}
        self.halves: dict[str, tuple[str, str]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = map(plain, merge.split(" ") if isinstance(merge, str) else merge)
            if self.rank.setdefault(left + right, rank) == rank:
                self.halves[left + right] = (left, right)
        self.longest = ahocorasick.Automaton()
        for token in self.ids:
            self.longest.add_word(token, token)
        self.longest.make_automaton()
        #: The longest token that a token starts with, other than itself.
        self.shorter = {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), None) for t in self.ids}
        self.compatible: dict[tuple[str, str], bool] = {}
        self.edges: tuple[dict, dict] = ({}, {})
        self.words = _Words(self._encode_word)
        self.added = {a["content"]: np.uint32(a["id"]).tobytes() for a in added}
        self.cut, self.cut_latin, self.beyond_latin = _cutters()
        self.cut_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        pieces = {i: t.encode("latin-1") for t, i in self.ids.items()} | {a["id"]: a["content"].encode() for a in added}
        table = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in table])]).astype(np.int64)
        self.block = np.frombuffer(b"".join(table), dtype=np.uint8)

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The pieces that touch the token's left (0) or right (1) end while it is merged,
        smallest first, each with the rank of the merge that takes it in."""
        edge = self.edges[side].get(token)
        if edge is None:
            piece, taken_in, edge = token, len(self.rank), []
            while piece in self.halves:
                edge.append((piece, taken_in))
                piece, taken_in = self.halves[piece][side], self.rank[piece]
            edge = self.edges[side][token] = [*reversed([*edge, (piece, taken_in)])]
        return edge

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the bytes of both tokens together would give these two tokens."""
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= MAX_PAIRS:
                self.compatible.clear()
            known = self.compatible[left, right] = self._fits(left, right)
        return known

    def _fits(self, left: str, right: str) -> bool:
        ends, starts = self._edge(left, 1), self._edge(right, 0)
        never = len(self.rank)
        i = j = 0
        while True:
            # Of equal merges the leftmost comes first: within left, across, within right.
            (end, grow_left), (start, grow_right) = ends[i], starts[j]
            across = self.rank.get(end + start, never)
            if across < grow_left and across <= grow_right and self.halves[end + start] == (end, start):
                return False
            if grow_left == grow_right == never:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def _step_back(self, word: str, path: list[str]) -> list[str]:
        """The encoding of a word, from the leading tokens that are known to fit."""
        shorter, fits, longest, size = self.shorter, self.fits, self.longest.iter_long, len(word)
        given_up: set[int] = set()
        at = sum(map(len, path))
        token = next(longest(word, at))[1]
        while True:
            last = path[-1] if path else None
            while token and (at + len(token) in given_up or last and not fits(last, token)):
                token = shorter[token]
            if token:
                path.append(token)
                at += len(token)
                if at == size:
                    return path
                token = next(longest(word, at))[1]
            else:
                given_up.add(at)
                at -= len(path.pop())
                token = shorter[last]

    def _encode_word(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode("utf-8").decode("latin-1")
        tokens = [t for _, t in self.longest.iter_long(word)]
        for i in range(1, len(tokens)):
            if not self.fits(tokens[i - 1], tokens[i]):
                tokens = self._step_back(word, tokens[:i])
                break
        return pack(f"<{len(tokens)}I", *map(self.ids.__getitem__, tokens))

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        cut = self.cut if self.beyond_latin(text) else self.cut_latin
        parts = self.cut_added.split(text) if self.added else [text]
        return b"".join(
            self.added[p] if i % 2 else b"".join(map(self.words.__getitem__, cut(p)))
            for i, p in enumerate(parts)
        )

    def decode(self, ids: bytes | None) -> str:
        """The text of packed ids; bytes that form no character become U+FFFD."""
        tokens = np.frombuffer(ids or b"", dtype="<u4")
        starts = self.offsets[tokens]
        sizes = self.offsets[tokens + 1] - starts
        ends = np.cumsum(sizes)
        at = np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self.block[at].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _load(spec: str) -> BytePairs:
    return BytePairs(spec)


def _of_each(values: pa.Array, change: Callable, kind: pa.DataType) -> pa.Array:
    """``change`` applied to every value, null included."""
    parts = [
        pa.array([change(v.as_py()) for v in values.slice(at, SLICE)], kind) for at in range(0, len(values), SLICE)
    ]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


class Tokenizer:
    """Column functions for one vocabulary file, read by the driver and sent to the tasks."""

    def __init__(self, spark: SparkSession, path: str):
        self._spec = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))

    def encode(self, text: Column) -> Column:
        """Packed little-endian unsigned 32-bit ids (binary); null and empty texts give no ids.

        An added token written out in a text is encoded as that token.
        """
        spec = self._spec

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            return _of_each(texts, _load(spec.value).encode, pa.binary())

        return encode(text)

    def decode(self, ids: Column) -> Column:
        spec = self._spec

        @F.arrow_udf("string")
        def decode(packed: pa.Array) -> pa.Array:
            return _of_each(packed, _load(spec.value).decode, pa.string())

        return decode(ids)

    def encode_rows(self, docs: DataFrame, keep: Sequence[str], decode: bool = False) -> DataFrame:
        """``[<keep>, ids]`` of every row's ``text``, and with ``decode`` the text that its ids ``decoded`` to.

        Like :meth:`encode`, but rows leave a worker a few at a time, so that neither it nor
        the executor holds the ids of a whole batch of texts.
        """
        spec = self._spec
        new = [("ids", "binary"), ("decoded", "string")][: 1 + decode]

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs = _load(spec.value)
            names = [*keep, *(name for name, _ in new)]
            for batch in batches:
                for at in range(0, len(batch), SLICE):
                    *kept, texts = batch.slice(at, SLICE).columns
                    ids = [pairs.encode(t) for t in texts.to_pylist()]
                    found = [pa.array(ids, pa.binary())]
                    if decode:
                        found.append(pa.array(map(pairs.decode, ids), pa.string()))
                    yield pa.RecordBatch.from_arrays([*kept, *found], names)

        schema = StructType([docs.schema[c] for c in keep])
        for name, kind in new:
            schema = schema.add(name, kind)
        return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(encode, schema)

    def count(self, text: Column) -> Column:
        """Number of tokens of a text, without handing the ids back."""
        spec = self._spec

        @F.arrow_udf("long")
        def count(texts: pa.Array) -> pa.Array:
            encode = _load(spec.value).encode
            return _of_each(texts, lambda t: len(encode(t)) // 4, pa.int64())

        return count(text)


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
