"""BPE against the tokenizers library, and token totals against plain sums."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Reference

from linework.llm import bpe, queries, token_histogram

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def pair():
    with open(PATH, encoding="utf-8") as f:
        return bpe.BytePairs(f.read()), Reference.from_file(PATH)


def _same(pair, text):
    mine, reference = pair
    packed = mine.encode(text)
    ids = reference.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packed, "<u4").tolist() == ids
    assert mine.decode(packed) == reference.decode(ids, skip_special_tokens=False) == text


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text(), st.text(alphabet="aethinors \n'.1é")))
def test_any_text_encodes_like_the_library(pair, text):
    _same(pair, text)


def test_runs_added_tokens_and_long_words(pair):
    rnd = random.Random(2)
    for text in ["a" * 3000, " " * 999, "\n \n", "x<|endoftext|><|endoftext|> y", "日本語" * 200, "\x1c\x85  a"]:
        _same(pair, text)
    _same(pair, "".join(rnd.choice("abcdefgh") for _ in range(5000)))


def test_broken_bytes_decode_to_replacement_signs(pair):
    mine, reference = pair
    ids = reference.encode("日", add_special_tokens=False).ids[:1]
    assert mine.decode(np.array(ids, "<u4").tobytes()) == reference.decode(ids)


def test_columns_on_odd_rows(spark, odd, no_docs, pair):
    tokenizer = bpe.Tokenizer(spark, PATH)
    ids = tokenizer.encode(F.col("text"))
    rows = odd.select("text", ids.alias("ids"), tokenizer.count(F.col("text")).alias("n"))
    for r in rows.withColumn("back", tokenizer.decode(F.col("ids"))).collect():
        assert r.back == (r.text or "") and r.n == len(r.ids) // 4
    assert no_docs.select(ids).count() == 0
    kept = tokenizer.encode_rows(odd, keep=["doc_id", "size"], decode=True)
    assert kept.columns == ["doc_id", "size", "ids", "decoded"]
    want = [(r.doc_id, 1, bytes(pair[0].encode(r.text)), r.text or "") for r in odd.select("doc_id", "text").collect()]
    assert Counter((r.doc_id, r["size"], bytes(r.ids), r.decoded) for r in kept.collect()) == Counter(want)
    assert tokenizer.encode_rows(no_docs, keep=["doc_id"]).count() == 0


def test_stored_documents_encode_and_decode(spark, data_dir, pair):
    root = os.path.join(data_dir, "sf0.001")
    found = {r.doc_id: tuple(r)[1:] for r in queries.encoded_digests(spark, root).collect()}
    docs = queries.documents(spark, root).select("doc_id", "text").collect()
    assert len(docs) == len(found)
    for r in docs:
        ids = pair[1].encode(r.text or "", add_special_tokens=False).ids
        text = pair[1].decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(b).hexdigest() for b in (np.array(ids, "<u4").tobytes(), text.encode())]
        assert found[r.doc_id] == (len(ids), *digests)


def test_totals_for_every_limit(spark, monkeypatch):
    monkeypatch.setattr(token_histogram, "BLOCK", 8)
    rnd = random.Random(4)
    lengths = [0, 0] + [rnd.choice([3, 8, 9, 17, 40, rnd.randint(1, 60)]) for _ in range(300)]
    df = spark.createDataFrame([(n,) for n in lengths], "n long")
    found = token_histogram.context_totals(token_histogram.length_histogram(df, F.col("n"))).collect()
    assert {r.context_limit for r in found} == set(lengths)
    for r in found:
        limit = r.context_limit
        within = [n for n in lengths if n <= limit]
        kept = sum(min(n, limit) for n in lengths)
        assert (r.n_docs, r.docs_within, r.docs_over) == (lengths.count(limit), len(within), len(lengths) - len(within))
        assert (r.tokens_within, r.tokens_kept, r.tokens_cut) == (sum(within), kept, sum(lengths) - kept)
        assert r.share_within == pytest.approx(len(within) / len(lengths))
    assert token_histogram.context_totals(token_histogram.length_histogram(df.limit(0), F.col("n"))).count() == 0
