"""The most similar documents of every document, by cosine of their word counts.

The answer is exact: every two documents are compared, as blocks of documents meet block by
block. Words that many documents of both blocks hold are multiplied as matrices, the others
match by match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.operators.blocks import Block, blocks_for, common_features, matches, meetings, met, stored_blocks
from linework.session import materialize

#: Most documents of a block on average; two blocks need a number for each pair.
BLOCK_DOCS = 2000
#: Numbers of a matrix of frequent words.
MATRIX_CELLS = 4_000_000
#: Products of two matrices that take as long as one match.
PRODUCTS_PER_MATCH = 200


def _counts(block: Block, features: np.ndarray) -> np.ndarray:
    """A matrix of the documents of ``block`` by ``features``."""
    sizes = block.starts[features + 1] - block.starts[features]
    entries = np.repeat(block.starts[features] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    counts = np.zeros((len(block.names), len(features)))
    counts[block.items[entries], np.repeat(np.arange(len(features)), sizes)] = block.amounts[entries]
    return counts


def _dots(a: Block, b: Block) -> np.ndarray:
    """The sum of products of word counts for each document of ``a`` and of ``b``."""
    in_a, in_b = common_features(a, b)
    shape = len(a.names), len(b.names)
    met_by = (a.starts[in_a + 1] - a.starts[in_a]) * (b.starts[in_b + 1] - b.starts[in_b])
    frequent = met_by * PRODUCTS_PER_MATCH > shape[0] * shape[1]
    dots = np.zeros(shape)
    for left, right in matches(a, b, in_a[~frequent], in_b[~frequent]):
        pair = a.items[left].astype(np.int64) * shape[1] + b.items[right]
        dots += np.bincount(pair, a.amounts[left] * b.amounts[right], dots.size).reshape(shape)
    in_a, in_b = in_a[frequent], in_b[frequent]
    step = max(1, MATRIX_CELLS // max(shape))
    for at in range(0, len(in_a), step):
        dots += _counts(a, in_a[at : at + step]) @ _counts(b, in_b[at : at + step]).T
    return dots


def _best_of(cosines: np.ndarray, docs: pa.Array, others: pa.Array, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best columns of each row; of equal ones the first, as names are in order."""
    left, rows = cosines.copy(), np.arange(len(docs))
    for _ in range(min(k, len(others))):
        best = left.argmax(axis=1)
        cosine = left[rows, best]
        left[rows, best] = 0
        found = np.flatnonzero(cosine > 0)
        columns = [docs.take(pa.array(found)), others.take(pa.array(best[found])), pa.array(cosine[found])]
        yield pa.RecordBatch.from_arrays(columns, ["doc", "other_doc", "cosine"])


def most_similar(tf: DataFrame, k: int = 3, blocks: int | None = None) -> DataFrame:
    """``[doc, rank, other_doc, cosine]``: up to ``k`` others for each document of ``tf`` (``[doc, word, tf]``).

    Documents without a common word are no match; equally similar ones rank by name. The
    work grows with the square of the documents, what is stored and shuffled hardly does.
    """
    tf = materialize(tf, "word-counts")
    numbers = materialize(tf.select("word").distinct().withColumn("feature", F.monotonically_increasing_id()), "numbered-words")
    entries = tf.join(numbers, "word").select(F.col("doc").alias("item"), "feature", F.col("tf").cast("double").alias("amount"))
    blocks = blocks or max(blocks_for(tf.count()), -(-tf.select("doc").distinct().count() // BLOCK_DOCS))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b, same in met(batches):
            norms = [np.sqrt(np.bincount(x.items, x.amounts**2, len(x.names))) for x in (a, b)]
            cosines = _dots(a, b) / np.outer(*norms)
            if same:
                np.fill_diagonal(cosines, 0)
            else:
                yield from _best_of(cosines.T, b.names, a.names, k)
            yield from _best_of(cosines, a.names, b.names, k)

    found = meetings(stored_blocks(entries, blocks)).mapInArrow(compare, "doc string, other_doc string, cosine double")
    order = Window.partitionBy("doc").orderBy(F.desc("cosine"), "other_doc")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("doc", "rank", "other_doc", "cosine")
