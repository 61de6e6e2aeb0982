"""Document quality by co-training two classifiers.

One classifier sees only a text's content (hashed letter trigrams and how often words
return), the other only the page's own data (source, language, length) and layout (line
lengths and the shares of capitals, digits, signs and spaces). Both start from a bounded
sample of labelled documents. Every other document is a candidate in one of the rounds: each
classifier scores the round's documents where they are stored, labels those of which it is
most certain, and hands a bounded number of them to the other one. Labelled documents kept
aside then calibrate the two views together, and all documents are scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.session import materialize

CONTENT, SOURCES, LANGUAGES = 256, 32, 16
#: Documents whose texts and features are held at once while they are scored.
SLICE = 256
_KINDS = np.zeros((256, 6))
for _byte in range(256):
    _sign = chr(_byte)
    _KINDS[_byte] = (
        _sign == "\n", _sign == " ", _byte < 128 and _sign.isupper(), _byte < 128 and _sign.isdigit(),
        _byte >= 128, _byte < 128 and not _sign.isalnum() and not _sign.isspace(),
    )


def _content(data: bytes) -> np.ndarray:
    """The text view: trigram frequencies at unit length, and the share of different words."""
    out = np.zeros(CONTENT + 2)
    out[-1] = 1
    if len(data) > 2:
        signs = np.frombuffer(data, np.uint8).astype(np.uint32)
        grams = (signs[:-2] * 0x9E3779B1 + signs[1:-1] * 0x85EBCA77 + signs[2:] * 0xC2B2AE3D).astype(np.uint32) >> 24
        counts = np.sqrt(np.bincount(grams, minlength=CONTENT))
        out[:CONTENT] = counts / np.linalg.norm(counts)
    words = data.split()
    out[CONTENT] = len(set(words)) / max(1, len(words)) ** 0.9
    return out


def _page(data: bytes, source: str | None, lang: str | None) -> np.ndarray:
    """The page view: length, layout, and hashed source and language."""
    size = max(1, len(data))
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KINDS / size
    out = np.zeros(9 + SOURCES + LANGUAGES)
    out[:9] = *np.sqrt(shares), np.log(size) / 10, np.log(size * shares[0] + 1) / 5, 1
    out[9 + zlib.crc32((source or "").encode()) % SOURCES] = 0.3
    out[9 + SOURCES + zlib.crc32((lang or "").encode()) % LANGUAGES] = 0.3
    return out


def _views(batch: pd.DataFrame) -> list[np.ndarray]:
    texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch["text"]]
    page = [_page(t, s, k) for t, s, k in zip(texts, batch["source"], batch["lang"], strict=True)]
    return [np.array([_content(t) for t in texts]), np.array(page)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, balanced: bool = True, ridge: float = 0.1, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; balanced: both classes weigh the same."""
    w = np.zeros(x.shape[1])
    weigh = np.ones(len(y))
    if balanced:
        weigh = np.where(y > 0, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    for _ in range(steps):
        p = _sigmoid(x @ w)
        slope = x.T @ (weigh * (p - y)) + ridge * w
        curve = (x * (weigh * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w = w - step
        if np.abs(step).max() < 1e-4:
            break
    return w


@dataclass
class QualityModel:
    """Weights of both views, and of their log-odds in the common score. Without weights all documents pass."""

    views: list[np.ndarray] | None = None
    combined: np.ndarray | None = None

    def scores(self, x: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if self.views is None:
            return (np.ones(len(x[0])),) * 3
        odds = [v @ w for v, w in zip(x, self.views, strict=True)]
        return _sigmoid(_stacked(odds) @ self.combined), _sigmoid(odds[0]), _sigmoid(odds[1])

    def rate(self, docs: pa.RecordBatch) -> np.ndarray:
        """Common, text and page score, a row each, of documents with ``text``, ``source`` and ``lang``."""
        parts = [self.scores(_views(docs.slice(at, SLICE).to_pandas())) for at in range(0, len(docs), SLICE)]
        return np.concatenate([np.zeros((3, 0)), *parts], axis=1)


def _stacked(odds: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([*(np.clip(o, -15, 15) for o in odds), np.ones(len(odds[0]))])


def _features(rows: DataFrame) -> pd.DataFrame:
    """Both views of a bounded number of documents, with their ``quality``."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            content, page = _views(batch)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "content": [*content], "page": [*page]})

    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInPandas(of_batches, f"doc_id {kind}, quality double, content array<double>, page array<double>")
    return found.toArrow().to_pandas().sort_values(["doc_id", "quality"], kind="stable")


def _certain(docs: DataFrame, weights: list[np.ndarray], good: float, share: float, most: int) -> DataFrame:
    """``[_id, quality]``: documents that either view is most certain of; 2 is added to the page view's labels.

    Each view gives at most ``most`` different texts, drawn evenly from the ``share`` of
    documents at both ends of its scores, good and poor ones in their usual proportion.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                odds = [pa.array(v @ w) for v, w in zip(_views(part.to_pandas()), weights, strict=True)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["draw"], *odds], ["doc_id", "draw", "view0", "view1"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", "source", "lang", F.xxhash64(F.lit("taught"), "text").alias("draw"))
    odds = materialize(rows.mapInArrow(of_batches, f"doc_id {kind}, draw long, view0 double, view1 double"), "view-odds")
    ends = [share * (1 - good), 1 - share * good]
    limits = odds.agg(*[F.percentile_approx(f"view{i}", ends, 10_000) for i in (0, 1)]).first()
    chosen = []
    for i, (low, high) in enumerate(x or (0.0, 0.0) for x in limits):
        view = F.col(f"view{i}")
        for label, sure, part in ((0, (view <= low) & (view < 0), 1 - good), (1, (view >= high) & (view > 0), good)):
            texts = odds.filter(sure).groupBy("draw").agg(F.min("doc_id").alias("_id"))
            chosen.append(texts.orderBy("draw").limit(round(most * part)).select("_id", F.lit(2.0 * i + label).alias("quality")))
    return reduce(DataFrame.unionByName, chosen)


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 4000, rounds: int = 4, share: float = 0.05, max_taught: int = 200
) -> QualityModel:
    """Co-train on about ``max_labelled`` labelled documents, chosen by a hash of their id, and on all others.

    Each of the others is a candidate in one of the ``rounds``; a view hands on at most
    ``max_taught`` of them a round, out of the ``share`` that it is most certain of.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 poor). Rows with a null in
    either are left out; of several labels of a document the highest counts. With too few
    documents of either class nothing can be learned and all documents pass.
    """
    labels = labels.filter("doc_id is not null and quality is not null").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max("quality").cast("double").alias("quality")
    )
    steps = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col("_id")), F.lit(steps))
    known = materialize(labels.filter(draw < int(steps * min(1, max_labelled / max(1, labels.count())))), "known-labels")
    columns = docs.select("doc_id", "text", "source", "lang")

    def views(listed: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
        found = _features(columns.join(F.broadcast(listed), F.col("doc_id") == F.col("_id")).drop("_id"))
        return [np.array([*found[k]]) for k in ("content", "page")], found["quality"].to_numpy()

    x, y = views(known)
    if len(y) < 10 or min(y.sum(), len(y) - y.sum()) < 3:
        return QualityModel()
    aside, good = np.arange(len(y)) % 4 == 0, float(y.mean())
    taught = [([v[~aside]], [y[~aside]]) for v in x]
    weights = [_logistic(v[~aside], y[~aside]) for v in x]
    others = columns.join(F.broadcast(known.select("_id")), F.col("doc_id") == F.col("_id"), "left_anti")
    for i in range(rounds):
        candidates = others.filter(F.pmod(F.xxhash64(F.lit("round"), F.col("doc_id")), F.lit(rounds)) == i)
        found, labelled = views(materialize(_certain(candidates, weights, good, share, max_taught), "taught"))
        for me, other in ((0, 1), (1, 0)):
            mine = labelled // 2 == me
            if mine.any():
                taught[other][0].append(found[other][mine])
                taught[other][1].append(labelled[mine] % 2)
        weights = [_logistic(np.concatenate(a), np.concatenate(b)) for a, b in taught]
    odds = [v[aside] @ w for v, w in zip(x, weights, strict=True)]
    return QualityModel(weights, _logistic(_stacked(odds), y[aside], balanced=False))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``[doc_id, score, text_score, page_score]``, one row per document, each from 0 (poor) to 1 (good).

    Nulls count as empty; other columns are ignored.
    """

    names = ["doc_id", "score", "text_score", "page_score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, model.rate(batch))], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = docs.select("doc_id", "text", "source", "lang")
    return columns.mapInArrow(score, f"doc_id {kind}, score double, text_score double, page_score double")


def keep_good(docs: DataFrame, model: QualityModel, min_score: float = 0.2) -> DataFrame:
    """Rows of ``docs`` that score at least ``min_score``, all columns as they were."""

    @F.arrow_udf("double")
    def score(text: pa.Array, source: pa.Array, lang: pa.Array) -> pa.Array:
        return pa.array(model.rate(pa.RecordBatch.from_arrays([text, source, lang], ["text", "source", "lang"]))[0])

    return docs.filter(score(docs["text"], docs["source"], docs["lang"]) >= min_score)
