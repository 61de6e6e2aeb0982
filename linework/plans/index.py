"""Incremental upkeep of the per-file term-frequency table.

The target table ``[word, doc, tf]`` is kept together with a ledger of the
``line_id`` values it already counts. A merge counts only the new lines
whose id is not in the ledger, adds their counts to the target as an
upsert by ``(word, doc)`` (a full outer join on the key, so existing rows
grow and new pairs are inserted). A repeated merge of the same lines finds
every id in the ledger and changes nothing.

The target is cut into buckets by a hash of the file name, because new lines
touch few files but most words. A merge writes only the touched buckets and
appends to the ledger, then writes the list of folders that make up the new
version. That list comes last, so a merge that breaks off changes nothing, and
any process that opens the folder goes on from the newest complete version.
Files that left the corpus are taken out the same way. One process may write at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.text import doc_name
from linework.operators import text
from linework.plans.corpus import UNIQUE_LINES_SQL, WORD_SQL, corpus_lines, lines_to_index
from linework.session import materialize, scratch_path
from linework.sources.fs import names_in, path_exists

DEFAULT_CUTOFF = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
TERMS, IDS = "word string, doc string, tf bigint", "line_id bigint"
#: The bucket under which a version lists the folders of its ledger.
LEDGER = -1


class TermIndex:
    """A versioned term-frequency table and its ledger of counted line ids.

    Files go by the last part of their path, or by the whole path if ``by_path``. This
    and ``buckets`` must stay the same for an existing index.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 32, by_path: bool = False):
        self.spark = spark
        self.doc = F.col("path") if by_path else doc_name("path")
        self.folder = folder.rstrip("/")
        self.buckets = buckets
        self.version = self._newest()
        #: ``(bucket, path)`` of every folder that belongs to the version.
        self.parts: list[tuple[int, str]] = []
        if self.version:
            listed = spark.read.schema("bucket int, part string").json(self._list_path(self.version))
            self.parts = [(r["bucket"], r["part"]) for r in listed.collect()]

    def _list_path(self, version: int) -> str:
        return f"{self.folder}/versions/{version:06d}"

    def _newest(self) -> int:
        found = sorted(map(int, names_in(self.spark, f"{self.folder}/versions")), reverse=True)
        return next((v for v in found if path_exists(self.spark, f"{self._list_path(v)}/_SUCCESS")), 0)

    def _read(self, parts: list[str], schema: str) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.folder}/{p}" for p in parts))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("doc"), F.lit(self.buckets)).cast("int")

    def table(self) -> DataFrame:
        return self._read([p for b, p in self.parts if b != LEDGER], TERMS)

    def ledger(self) -> DataFrame:
        return self._read([p for b, p in self.parts if b == LEDGER], IDS)

    def build(self, lines: DataFrame) -> None:
        """The first version, from ``lines`` (``[line_id, path, line]``)."""
        if self.version:
            raise FileExistsError(f"there is an index already: {self.folder}")
        unique = lines.filter(F.col("line").isNotNull()).distinct()
        self._write(self._count(unique), unique, [])

    def merge(self, lines: DataFrame) -> None:
        """Add the lines not yet counted; existing (word, doc) rows grow, new ones appear."""
        fresh = (
            lines.filter(F.col("line").isNotNull())
            .distinct()
            .join(self.ledger(), "line_id", "left_anti")
        )
        fresh = materialize(fresh, "term-index-batch")
        if fresh.isEmpty():
            return
        touched = {r[0] for r in fresh.select(self.doc.alias("doc")).select(self._bucket()).distinct().collect()}
        old = self._read([p for b, p in self.parts if b in touched], TERMS)
        delta = self._count(fresh).withColumnRenamed("tf", "dtf")
        merged = old.join(delta, ["word", "doc"], "full").select(
            "word", "doc", (F.coalesce("tf", F.lit(0)) + F.coalesce("dtf", F.lit(0))).cast("bigint").alias("tf")
        )
        self._write(merged, fresh, [(b, p) for b, p in self.parts if b not in touched])

    def remove(self, docs: DataFrame) -> None:
        """Take out all rows of the files in ``docs`` (``[doc]``); a repeated call changes nothing.

        The ledger keeps their lines, so a late copy does not bring a file back.
        """
        gone = materialize(docs.select("doc").distinct(), "removed-files")
        held = self.table().join(gone, "doc", "left_semi")
        touched = {r[0] for r in held.select(self._bucket()).distinct().collect()}
        if touched:
            old = self._read([p for b, p in self.parts if b in touched], TERMS)
            self._write(old.join(gone, "doc", "left_anti"), None, [(b, p) for b, p in self.parts if b not in touched])

    def _count(self, lines: DataFrame) -> DataFrame:
        return text.term_frequency(lines.select(self.doc.alias("doc"), "line"), "doc", "line")

    def _write(self, tf: DataFrame, counted: DataFrame | None, kept: list[tuple[int, str]]) -> None:
        terms, ids = f"terms-{uuid.uuid4().hex}", f"ids-{uuid.uuid4().hex}"
        # Rebalancing gives a bucket one file, or several if it is large. Sorted words let
        # a lookup skip most of a file.
        bucketed = tf.withColumn("bucket", self._bucket()).hint("rebalance", F.col("bucket"))
        bucketed = bucketed.sortWithinPartitions("bucket", "word")
        bucketed.write.partitionBy("bucket").parquet(f"{self.folder}/{terms}")
        written = [n for n in names_in(self.spark, f"{self.folder}/{terms}") if n.startswith("bucket=")]
        parts = [*kept, *((int(n.split("=")[1]), f"{terms}/{n}") for n in written)]
        if counted is not None:
            counted.select("line_id").write.parquet(f"{self.folder}/{ids}")
            parts.append((LEDGER, ids))
        # A broken list may hold the next number already.
        version = max([0, *map(int, names_in(self.spark, f"{self.folder}/versions"))]) + 1
        self.spark.createDataFrame(parts, "bucket int, part string").coalesce(1).write.json(self._list_path(version))
        self.version, self.parts = version, parts


def index_upsert(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                 folder: str | None = None) -> DataFrame:
    """Build the index from lines arrived before ``cutoff``, merge the rest: ``[word, doc, tf]``."""
    idx = TermIndex(spark, folder or scratch_path(spark, "term-index"))
    lines = lines_to_index(spark, root, ("arrived_at",))
    c = F.lit(cutoff).cast("timestamp")
    idx.build(lines.filter(F.col("arrived_at") < c).drop("arrived_at"))
    idx.merge(lines.filter(F.col("arrived_at") >= c).drop("arrived_at"))
    return idx.table()


def index_expiry_job(spark: SparkSession, root: str, before: dt.datetime = DEFAULT_CUTOFF,
                     folder: str | None = None) -> DataFrame:
    """Take files whose last line arrived before ``before`` out of the stored index: ``[word, path, tf]``."""
    lines = corpus_lines(spark, root)
    idx = TermIndex(spark, folder or scratch_path(spark, "path-index"), by_path=True)
    if not idx.version:
        idx.build(lines_to_index(spark, root))
    last = lines.groupBy(F.col("path").alias("doc")).agg(F.max("arrived_at").alias("last"))
    idx.remove(last.filter(F.col("last") < F.lit(before).cast("timestamp")))
    return idx.table().select("word", F.col("doc").alias("path"), "tf")


INDEX_EXPIRY_SQL = f"""
SELECT word, path, count(*) AS tf
FROM (SELECT path, unnest(regexp_extract_all(line, {WORD_SQL})) AS word FROM {UNIQUE_LINES_SQL})
WHERE path IN (SELECT path FROM corpus_lines GROUP BY path HAVING max(arrived_at) >= TIMESTAMPTZ '2026-02-01 00:00:00+00')
GROUP BY word, path
"""
