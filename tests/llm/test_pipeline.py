"""The corpus pipeline on odd and empty tables."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

from .conftest import ODD

LABELS = "doc_id long, quality int, toxic int"


def _run(spark, folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_odd_rows_are_encoded_whole(spark, odd, tmp_path):
    found = _run(spark, tmp_path, odd, spark.createDataFrame([(1, None, None), (None, 1, 1)], LABELS)).collect()
    decode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).decode
    texts = {decode(np.frombuffer(r.ids, "<u4").tolist(), skip_special_tokens=False) for r in found}
    # One source holds nearly all words, so the mix leaves out some of its documents.
    assert {t for _, t, s, _ in ODD if s in ("a", "c")} <= texts <= {t for _, t, *_ in ODD if t and t.split()}
    assert all(r.n_tokens == len(r.ids) // 4 for r in found)


def test_no_documents(spark, no_docs, tmp_path):
    assert _run(spark, tmp_path, no_docs, spark.createDataFrame([], LABELS)).count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_every_stage_keeps_what_the_last_one_left(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, root).cache()
        assert kept.columns == docs.columns, name
        rows = [Counter(tuple(r) for r in d.collect()) for d in (kept, docs)]
        assert rows[0] and not rows[0] - rows[1], name
        docs = kept
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    assert texts.count() == texts.distinct().count()
