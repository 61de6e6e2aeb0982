"""Streams over folders of arriving files built here: final results, copies
across batches, and stop-and-restart on the same checkpoint."""

import datetime as dt
import os
import tempfile


from linework.streaming import first_seen, running

SCHEMA = ("line_id bigint, path string, byte_offset bigint, line string, "
          "written_at timestamp, arrived_at timestamp")
T0 = dt.datetime(2026, 1, 5, 0, 0, 0)


def _row(i, line, written_min, delay_min, path="/c/a.txt"):
    w = None if written_min is None else T0 + dt.timedelta(minutes=written_min)
    a = T0 + dt.timedelta(minutes=(written_min or 0) + delay_min)
    return (i, path, i * 10, line, w, a)


# Files arrive in arrival order; line 2 is re-delivered in the second file.
BATCHES = [
    [_row(1, "red fox", 0, 1), _row(2, "fox den", 5, 2), _row(3, None, 6, 1)],
    [_row(2, "fox den", 5, 2), _row(4, "red", 30, 1)],
    [_row(6, "red fox", 70, 1), _row(5, "late line", 0, 180), _row(7, "den", 200, 0), _row(8, "", 201, 0)],
]


def _write(spark, folder, batch):
    spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(query):
    query.awaitTermination()


def test_running_word_count_survives_restart_and_copies(spark):
    base = tempfile.mkdtemp()
    src, out, ck = (os.path.join(base, x) for x in ("src", "out", "ck"))
    _write(spark, src, BATCHES[0])
    _write(spark, src, BATCHES[1])
    _run(running.start_word_count(running.read_line_stream(spark, src, SCHEMA), out, ck))
    # Stop here, then more files arrive and the query restarts on its checkpoint.
    _write(spark, src, BATCHES[2])
    _run(running.start_word_count(running.read_line_stream(spark, src, SCHEMA), out, ck))
    got = dict(tuple(r) for r in running.current_word_count(spark, out).collect())
    assert got == {"red": 3, "fox": 3, "den": 2, "late": 1, "line": 1}


def test_first_seen_emits_each_line_once(spark):
    base = tempfile.mkdtemp()
    src, out, ck = (os.path.join(base, x) for x in ("src", "out", "ck"))
    _write(spark, src, BATCHES[0])
    _run(first_seen.start_first_seen(running.read_line_stream(spark, src, SCHEMA), out, ck))
    _write(spark, src, BATCHES[1])
    _write(spark, src, BATCHES[2])
    _run(first_seen.start_first_seen(running.read_line_stream(spark, src, SCHEMA), out, ck))
    rows = first_seen.first_seen(spark, out).collect()
    got = {r["line"]: r["first_line_id"] for r in rows}
    assert len(rows) == len(got)
    assert got == {"red fox": 1, "fox den": 2, "red": 4, "late line": 5, "den": 7, "": 8}


def test_hourly_counts_set_late_lines_aside(spark):
    base = tempfile.mkdtemp()
    src, out, late, ck = (os.path.join(base, x) for x in ("src", "out", "late", "ck"))
    for b in BATCHES:
        _write(spark, src, b)
    _run_all = running.start_hourly(running.read_line_stream(spark, src, SCHEMA), out, late, ck)
    for q in _run_all:
        _run(q)
    got = {(r["window_start"], r["word"]): r["n"] for r in running.current_hourly(spark, out).collect()}
    h0, h1, h3 = T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=3)
    assert got == {(h0, "red"): 2, (h0, "fox"): 2, (h0, "den"): 1, (h1, "red"): 1, (h1, "fox"): 1, (h3, "den"): 1}
    assert sorted(r["line_id"] for r in spark.read.parquet(late).collect()) == [5]


def test_running_score_average(spark):
    base = tempfile.mkdtemp()
    src, out, rej, ck = (os.path.join(base, x) for x in ("src", "out", "rej", "ck"))
    schema = "line_id bigint, path string, byte_offset bigint, line string"
    batches = [[(1, "/s", 0, "ana 90"), (2, "/s", 7, "bo -3"), (3, "/s", 13, "ana")],
               [(4, "/s", 17, "ana\t85 retake"), (5, "/s", 30, "bo -4"), (6, "/s", 36, "")]]
    spark.createDataFrame(batches[0], schema).coalesce(1).write.parquet(src)
    for q in running.start_score_average(running.read_line_stream(spark, src, schema), out, rej, ck):
        _run(q)
    spark.createDataFrame(batches[1], schema).coalesce(1).write.mode("append").parquet(src)
    for q in running.start_score_average(running.read_line_stream(spark, src, schema), out, rej, ck):
        _run(q)
    got = sorted(tuple(r) for r in running.current_score_average(spark, out).collect())
    assert got == [("ana", 2, 87), ("bo", 2, -3)]
    assert [r["line_id"] for r in spark.read.parquet(rej).collect()] == [3]


def test_lines_out_of_arrival_order_are_counted_and_seen(spark):
    base = tempfile.mkdtemp()
    src = os.path.join(base, "src")
    _write(spark, src, [_row(1, "new year", 600, 0)])
    start = {
        "wc": lambda s, b: running.start_word_count(s, f"{b}/out", f"{b}/ck"),
        "fs": lambda s, b: first_seen.start_first_seen(s, f"{b}/out", f"{b}/ck"),
    }
    for batch in ([], [_row(2, "old news", 5, 1), _row(3, "new year", 6, 1)]):
        if batch:
            _write(spark, src, batch)
        for name, run in start.items():
            _run(run(running.read_line_stream(spark, src, SCHEMA), os.path.join(base, name)))
    assert dict(tuple(r) for r in running.current_word_count(spark, f"{base}/wc/out").collect()) == {
        "new": 2, "year": 2, "old": 1, "news": 1}
    assert sorted((r["line"], r["first_line_id"]) for r in first_seen.first_seen(spark, f"{base}/fs/out").collect()) == [
        ("new year", 1), ("old news", 2)]


def test_line_exactly_one_hour_late_counts_and_closed_hours_leave_the_state(spark):
    base = tempfile.mkdtemp()
    src, out, late, ck = (os.path.join(base, x) for x in ("src", "out", "late", "ck"))
    batches = [[_row(10 * h, f"hour{h}", 60 * h, 0)] for h in range(8)] + [[_row(99, "boundary", 60 * 7 - 60, 60)]]
    state = []
    for batch in batches:
        _write(spark, src, batch)
        counts, side = running.start_hourly(running.read_line_stream(spark, src, SCHEMA), out, late, ck)
        _run(counts)
        _run(side)
        state.append(sum(o["numRowsTotal"] for o in counts.lastProgress["stateOperators"]))
    got = {r["word"]: r["n"] for r in running.current_hourly(spark, out).collect()}
    assert got == {f"hour{h}": 1 for h in range(8)} | {"boundary": 1}
    assert max(state) < 2 * len(batches) - 4
    assert spark.read.parquet(late).isEmpty()
