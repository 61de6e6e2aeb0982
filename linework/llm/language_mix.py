"""Which languages a document mixes, and in what proportions.

Each language is a distribution over hashed letter trigrams. A word's likelihood in a
language is that of its trigrams, and a document is a mixture: every word is drawn from
one of its languages. Expectation-maximisation estimates the proportions, first over all
languages, then over the leading one, two, three, ... of them; the set with the best
likelihood after a penalty for each further language is chosen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 16
ROUNDS = 15
#: Documents are estimated together until they hold so many different words.
SLICE_WORDS = 200_000
_WORD = regex.compile(r"\p{L}+")


def _trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words' letter trigrams, a space on either side, and where each word's begin."""
    signs = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 2)
    mixed = (signs[:-2] * np.uint64(0x9E3779B97F4A7C15)) ^ (signs[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (
        signs[2:] * np.uint64(0x165667B19E3779F9)
    )
    buckets = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)
    inside = np.ones(len(signs), dtype=bool)
    inside[ends - 1] = inside[ends - 2] = False
    return buckets[inside[:-2]], np.cumsum(sizes) - sizes


def _letters(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


class LanguageModel:
    """Log-likelihoods ``[bucket, language]`` of fixed size for each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        self.logs = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * BUCKETS)).astype(np.float32)


def fit_languages(docs: DataFrame, training: Column, docs_per_language: int = 2000) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of the rows where ``training`` holds.

    About ``docs_per_language`` documents of each language are used, chosen by a hash of
    their id; a language with fewer gives all of its documents.
    """
    known = docs.filter(training & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    steps = 1 << 30
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, int(steps * min(1, docs_per_language / n)))])
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < F.element_at(shares, F.col("lang")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {k: np.zeros(BUCKETS, np.int64) for k in languages}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                if words := _letters(text):
                    seen[lang] += np.bincount(_trigrams(words)[0], minlength=BUCKETS)
        for lang, counts in seen.items():
            used = counts.nonzero()[0]
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})

    counted = sample.select("lang", "text").mapInPandas(count, "lang string, bucket long, n long")
    table = np.zeros((BUCKETS, len(languages)))
    learned = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()  # of fixed size
    table[learned["bucket"], learned["lang"].map(languages.index)] = learned["n"]
    return LanguageModel(languages, table)


def _proportions(start: np.ndarray, doc: np.ndarray, first: np.ndarray, n: np.ndarray, odds: np.ndarray) -> tuple:
    """EM from ``start`` (documents x languages; 0 keeps a language out): proportions and log-likelihoods."""
    share, total = start, np.add.reduceat(n, first)[:, None]
    for _ in range(ROUNDS):
        parts = share[doc] * odds
        parts *= (n / parts.sum(axis=1))[:, None]
        share = np.add.reduceat(parts, first, axis=0) / total
    return share, np.add.reduceat(n * np.log((share[doc] * odds).sum(axis=1)), first)


def _mixtures(texts: list[Counter], model: LanguageModel, penalty: float) -> np.ndarray:
    """Language proportions of documents that each hold a word; languages not chosen have 0."""
    index = {w: i for i, w in enumerate(dict.fromkeys(w for t in texts for w in t))}
    buckets, starts = _trigrams([*index])
    logs = np.add.reduceat(model.logs[buckets], starts, axis=0).astype(np.float64)
    # A floor keeps a word that fits one language only from ruling out the others' words.
    likely = np.maximum(np.exp(logs - logs.max(axis=1, keepdims=True)), 1e-9)
    odds = likely[np.fromiter((index[w] for t in texts for w in t), np.int64)]
    n = np.fromiter((c for t in texts for c in t.values()), np.float64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first, doc = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(texts)), sizes)
    languages = len(model.languages)
    share, _ = _proportions(np.full((len(texts), languages), 1 / languages), doc, first, n, odds)
    rank = (-share).argsort(axis=1, kind="stable").argsort(axis=1)
    cost = penalty * np.log(np.add.reduceat(n, first) + 1)
    chosen = (rank == 0).astype(float)
    best = np.add.reduceat(n * np.log((chosen[doc] * odds).sum(axis=1)), first)
    unsure = np.ones(len(texts), dtype=bool)
    for k in range(2, languages + 1):
        # A further language is tried only where the last one was worth its penalty.
        unsure &= np.take_along_axis(share, (rank == k - 1).argmax(axis=1)[:, None], 1)[:, 0] > 1e-3
        if not unsure.any():
            break
        some, rows = unsure[doc], np.flatnonzero(unsure)
        begin = np.cumsum(sizes[rows]) - sizes[rows]
        inside = (rank[rows] < k) / k
        tried, value = _proportions(inside, np.repeat(np.arange(len(rows)), sizes[rows]), begin, n[some], odds[some])
        value -= (k - 1) * cost[rows]
        better = value > best[rows]
        chosen[rows[better]], best[rows[better]] = tried[better], value[better]
        unsure[rows[~better]] = False
    return chosen


def language_mixtures(docs: DataFrame, model: LanguageModel, penalty: float = 3.0) -> DataFrame:
    """``[doc_id, lang_pred, score, mixture]``, one row per document.

    ``mixture`` maps the chosen languages to their proportions; ``lang_pred`` is the
    leading one and ``score`` its proportion. A text without letters, or any text if the
    model knows no language, is ``und`` with score 0. Only ``text`` is looked at. Each
    further language must raise the log-likelihood by ``penalty`` times the logarithm of
    the number of words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def guess(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            mixtures: list[dict] = [{} for _ in range(len(batch))]
            rows, texts, held = [], [], 0
            for at, text in enumerate(batch["text"]):
                if model.languages and (words := Counter(_letters(text))):
                    rows.append(at)
                    texts.append(words)
                    held += len(words)
                if rows and (held >= SLICE_WORDS or at == len(batch) - 1):
                    for row, shares in zip(rows, _mixtures(texts, model, penalty), strict=True):
                        mixtures[row] = {model.languages[i]: float(shares[i]) for i in (-shares).argsort(kind="stable") if shares[i] > 0}
                    rows, texts, held = [], [], 0
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "lang_pred": [next(iter(m), UNKNOWN) for m in mixtures],
                "score": [min(1.0, next(iter(m.values()), 0.0)) for m in mixtures],
                "mixture": mixtures,
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang_pred string, score double, mixture map<string,double>"
    return docs.select("doc_id", "text").mapInPandas(guess, schema)
