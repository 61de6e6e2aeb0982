"""Order MinHash fingerprints of texts, built from Spark's own functions.

A text is the sequence of its k-mers, here runs of three words. Each k-mer is numbered by
its occurrence, so a repeated passage is not the same as a single one. The hashes of these
numbered k-mers fall into a fixed number of bins; the smallest two of each bin are put
back in text order and hashed as a pair. A bin with a single k-mer takes the next one from
the bins after it, in a ring, so short texts keep their order too. Two texts agree in a bin if they share those k-mers
in the same order, so likeness falls with edit distance, also for moved passages.

A numbered k-mer is one long: 40 bits of hash above 24 bits of position. Sorting them groups
bins, orders each bin by hash and brings repeated k-mers together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KMER_WORDS = 3
BIN_BITS = 5
_POSITION_BITS = 24
_POSITION = (1 << _POSITION_BITS) - 1
#: Words end at ASCII white space, and after each letter of scripts that write without it.
_PARTING = r"[\x20\x09-\x0D]+|(?<=[฀-໿぀-ヿ㐀-鿿])"


def _hash(x: Column) -> Column:
    return F.shiftright(x, _POSITION_BITS)


def _packed(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_POSITION)).bitwiseOR(position.cast("long").bitwiseAND(F.lit(_POSITION)))


def _bin(x: Column) -> Column:
    return F.shiftright(x, 64 - BIN_BITS)


def _numbered_repeats(kmers: Column) -> Column:
    """From sorted k-mers, those after the first of each kind, hashed with their occurrence number."""
    n = F.size(kmers)
    starts = F.filter(
        F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | (_hash(F.get(kmers, i)) != _hash(F.get(kmers, i - 1)))
    )
    # A run reaches up to the next start; the starts are bound once by the outer lambda.
    runs = F.flatten(
        F.transform(
            F.array(starts),
            lambda s: F.transform(s, lambda at, i: F.struct(at.alias("at"), F.coalesce(F.get(s, i + 1), n).alias("end"))),
        )
    )
    repeated = F.filter(runs, lambda r: r["end"] - r["at"] > 1)
    return F.flatten(
        F.transform(
            repeated,
            lambda r: F.transform(
                F.sequence(r["at"] + 1, r["end"] - 1),
                lambda i: _packed(F.xxhash64(_hash(F.get(kmers, i)), i - r["at"]), F.get(kmers, i)),
            ),
        )
    )


def with_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the order-sensitive fingerprint of column ``text``, an array of integers.

    Each integer holds a bin's number and the hash of its pair; bins that no k-mer falls
    into are left out. A text shorter than a k-mer is one k-mer, null counts as empty, and
    equal texts have equal fingerprints. Columns that start with ``_omh_`` are replaced.
    """
    w, k, first, all_, few = (f"_omh_{c}" for c in ("words", "kmers", "first", "all", "few"))

    def word(i):
        return F.get(F.col(w), i)

    def next_in_ring(i):
        return F.when(F.size(few) > 1, F.coalesce(F.get(F.col(few), i + 1), F.get(F.col(few), F.lit(0))))

    def pair(x, i):
        y = next_in_ring(i)
        later = y.bitwiseAND(F.lit(_POSITION)) >= x.bitwiseAND(F.lit(_POSITION))
        tuple_hash = F.when(y.isNull() | later, F.xxhash64(_hash(x), _hash(y))).otherwise(F.xxhash64(_hash(y), _hash(x)))
        mark = F.shiftleft(_bin(x), 32 - BIN_BITS).bitwiseOR(F.shiftrightunsigned(tuple_hash, 32 + BIN_BITS))
        is_first = (i == 0) | (_bin(F.get(F.col(few), i - 1)) != _bin(x))
        return F.when(is_first, mark.cast("int"))

    last = F.greatest(F.size(w) - KMER_WORDS, F.lit(0))
    steps = {
        w: F.transform(F.split(F.coalesce(F.col(text), F.lit("")), _PARTING), lambda x: F.xxhash64(x)),
        k: F.sort_array(
            F.transform(
                F.sequence(F.lit(0), last), lambda i: _packed(F.xxhash64(*[word(i + j) for j in range(KMER_WORDS)]), i)
            )
        ),
        first: F.filter(F.col(k), lambda x, i: (i == 0) | (_hash(F.get(F.col(k), i - 1)) != _hash(x))),
        all_: F.when(F.size(first) == F.size(k), F.col(k)).otherwise(
            F.sort_array(F.concat(F.col(first), _numbered_repeats(F.col(k))))
        ),
        few: F.filter(F.col(all_), lambda x, i: (i < 2) | (_bin(F.get(F.col(all_), i - 2)) != _bin(x))),
        out: F.filter(F.transform(F.col(few), pair), lambda x: x.isNotNull()),
    }
    for name, step in steps.items():
        df = df.withColumn(name, step)
    return df.drop(w, k, first, all_, few)


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins used by either fingerprint in which both agree, from 0 to 1."""

    def bins(fingerprint: Column) -> Column:
        return F.transform(fingerprint, lambda x: F.shiftright(x, 32 - BIN_BITS))

    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b)))


def as_text(fingerprint: Column) -> Column:
    """Eight hexadecimal digits for each bin in use."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), ""))
