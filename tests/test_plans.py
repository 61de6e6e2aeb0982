"""Physical plans: no Python evaluation, no cartesian products, pruned scans,
and no one-partition exchange of the numbered rows."""

import os

import pytest

from linework.plans import corpus, kin, numbers, scores, sites

LAZY = {
    "word_count": corpus.word_count,
    "term_frequency": corpus.term_frequency,
    "inverted_index": corpus.inverted_index,
    "bigram_count": corpus.bigram_count,
    "top_words_per_file": corpus.top_words_per_file,
    "line_occurrences": corpus.line_occurrences,
    "file_summary": corpus.file_summary,
    "words_per_lang": corpus.words_per_lang,
    "integer_line_rejects": numbers.integer_line_rejects,
    "integer_stats": numbers.integer_stats,
    "score_summary": scores.score_summary,
    "median_score": scores.median_score,
    "grandparents": kin.grandparents,
    "grandchild_counts": kin.grandchild_counts,
    "kin_degrees": kin.kin_degrees,
    "factory_addresses": sites.factory_addresses,
    "site_key_summary": sites.site_key_summary,
}

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(LAZY))
def test_no_python_and_no_cartesian(spark, data_dir, name):
    plan = _plan(LAZY[name](spark, os.path.join(data_dir, "sf0.01")))
    for node in BANNED:
        assert node not in plan, node


def test_word_count_reads_two_columns_and_pushes_the_null_filter(spark, data_dir):
    plan = _plan(corpus.word_count(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan
    assert "PushedFilters: [IsNotNull(line)]" in plan


def test_numbering_moves_no_rows_into_one_partition(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    # The step that places the values has one one-partition exchange, of the per-bucket totals.
    placed = _plan(numbers.value_positions(spark, root))
    assert placed.count("Exchange SinglePartition") == 1
    single = placed[placed.index("Exchange SinglePartition"):]
    assert "HashAggregate(keys=[_bucket" in single.splitlines()[1]
    # The step that writes the numbers sends each piece to the partition of its numbers.
    written = _plan(numbers.sorted_numbers(spark, root))
    assert "SinglePartition" not in written and "Sort [_start" in written
    assert written.count("Exchange") == 1
