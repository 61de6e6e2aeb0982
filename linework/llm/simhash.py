"""Near copies by SimHash, linked through a pigeonring filter.

A fingerprint has 64 bits; bit ``b`` is set if it is set in over half of the hashes
of the text's word shingles. To find fingerprints within ``d`` bits, the 64 bits
are cut into ``d + 1`` segments laid in a ring. If two fingerprints differ in at
most ``d`` bits, some segment starts a chain whose first 1, 2, 3, ... segments
differ in at most 0, 1, 2, ... bits together. The first two links of the chain make
an equality join on about two thirds of the bits, which keeps candidates few at any
corpus size; the remaining links, the last being the full distance, are checked on
the pairs that join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.drop_rows import without
from linework.operators.graph import components
from linework.session import materialize

BITS = 64
HASH_SEED = 42
#: Shingles hashed at once, which bounds the memory of a very long text.
CHUNK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint as an unsigned integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, total, CHUNK):
        part = words[at : at + CHUNK + size - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(size)), strict=False))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``[doc_id, text_hash, fingerprint]`` (the 64 bits as a signed long), one row per document."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            columns = [batch["doc_id"], batch["text_hash"], pa.array(marks.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return hashed.mapInArrow(of_batches, f"doc_id {kind}, text_hash long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _ring_masks(segments: int) -> list[list[int]]:
    """``masks[start][n - 1]``: the bits of the ``n`` consecutive segments from ``start`` on."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    own = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(segments)]
    return [[sum(own[(i + k) % segments] for k in range(n)) for n in range(1, segments + 1)] for i in range(segments)]


def links(marks: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``[a, b]`` of different fingerprints, ``a < b``, within ``max_distance`` bits.

    ``marks`` holds distinct values in ``fingerprint``.
    """
    masks = _ring_masks(max_distance + 1)
    keys, near_keys = [], []
    for start, chain in enumerate(masks):
        pair = chain[min(1, max_distance)]
        flips = [0] + [1 << b for b in range(BITS) if (pair ^ chain[0]) >> b & 1]
        key = F.col("fingerprint").bitwiseAND(F.lit(_signed(pair)))
        keys.append(F.struct(F.lit(start).alias("start"), key.alias("key")))
        near_keys += [
            F.struct(F.lit(start).alias("start"), key.bitwiseXOR(F.lit(_signed(f))).alias("key")) for f in flips
        ]
    left = marks.select(F.col("fingerprint").alias("a"), F.inline(F.array(*keys)))
    right = marks.select(F.col("fingerprint").alias("b"), F.inline(F.array(*near_keys)))
    # Each fingerprint gives dozens of keys, of which its table's size tells nothing: they are never broadcast.
    found = left.join(right.hint("merge"), ["start", "key"]).filter("a < b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    for n in range(2, max_distance + 1):
        chain = F.element_at(F.array(*[F.lit(_signed(m[n])) for m in masks]), F.col("start") + 1)
        found = found.filter(F.bit_count(differing.bitwiseAND(chain)) <= n)
    return found.filter(F.bit_count(differing) <= max_distance).select("a", "b").distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """``[doc_id, text_hash, fingerprint, first]``; ``first`` is the group's smallest ``doc_id`` with its text's hash.

    Fingerprints are linked, not ids, so an id that comes with two texts does not join their groups.
    """
    rows = materialize(fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))).alias("first")
    marks = materialize(rows.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    pairs = links(marks.filter("first is not null"), max_distance)
    edges = materialize(pairs.select(F.col("a").alias("child"), F.col("b").alias("parent")), "near-copy-links")
    linked = components(edges).select(F.col("person").alias("fingerprint"), "family")
    # These tables grow with the documents, so none of them is sent through the driver.
    heads = linked.join(marks.hint("merge"), "fingerprint").groupBy("family").agg(F.min("first").alias("head"))
    of_linked = linked.join(heads.hint("merge"), "family")
    of_mark = marks.join(of_linked.hint("merge"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("head", "first").alias("first")
    )
    return rows.join(of_mark.hint("merge"), "fingerprint")


def near_copies(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``[doc_id, fingerprint, component_id]``, one row per document.

    Documents are linked if their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links. Texts
    are compared in lower case (A-Z only) by words between ASCII white space; one of
    fewer words than a shingle is hashed whole, and texts without words, null
    included, all have fingerprint 0. A row without ``doc_id`` takes the component of
    its fingerprint but links nothing itself. Copies share a fingerprint and are
    compared once. An empty table gives an empty result.
    """
    found = _grouped(docs, shingle_words, max_distance)
    return found.select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near copies: the smallest ``doc_id``.

    Rows without ``doc_id`` stay. Where a ``doc_id`` comes with several texts, each is judged by itself.
    """
    found = _grouped(docs, shingle_words, max_distance)
    gone = found.filter("doc_id is not null and (doc_id != first.doc_id or text_hash != first.text_hash)")
    gone = materialize(gone.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct(), "near-copies")
    return without(docs, gone, (docs["doc_id"] == gone["_id"]) & (F.xxhash64(docs["text"]) == gone["_hash"]))
