"""Queries over ``kin_lines``: ``child parent`` lines of family files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import graph, ingest
from linework.operators.relational import two_hop_join
from linework.session import materialize
from linework.sources.tables import read_table


def kin_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kin_lines")


def classified(spark: SparkSession, root: str) -> DataFrame:
    return ingest.classify_edge_lines(kin_lines(spark, root))


def edges(spark: SparkSession, root: str) -> DataFrame:
    """Every edge line, repeats kept: ``[child, parent]``."""
    return ingest.edges_of(kin_lines(spark, root))


def parsed_edges(spark: SparkSession, root: str) -> DataFrame:
    """``[line_id, child, parent]`` for every edge line."""
    return classified(spark, root).filter(F.col("kind") == "edge").select("line_id", "child", "parent")


def edge_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines that are neither headers nor two-word edges, with the reason."""
    return classified(spark, root).filter(F.col("kind") == "reject").select(
        "line_id", "path", "byte_offset", "line", "reason"
    )


def grandparents(spark: SparkSession, root: str) -> DataFrame:
    """One row per two-step path: ``[grandchild, grandparent]``."""
    return two_hop_join(edges(spark, root))


def great_grandparents(spark: SparkSession, root: str) -> DataFrame:
    """One row per three-step path: ``[great_grandchild, great_grandparent]``."""
    return graph.three_hop_join(edges(spark, root))


def kin_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Per person, edge lines naming them as child and as parent."""
    e = edges(spark, root)
    sides = e.select(F.col("child").alias("person"), F.lit(1).alias("c"), F.lit(0).alias("p")).union(
        e.select(F.col("parent").alias("person"), F.lit(0).alias("c"), F.lit(1).alias("p"))
    )
    return sides.groupBy("person").agg(
        F.sum("c").cast("bigint").alias("as_child"), F.sum("p").cast("bigint").alias("as_parent")
    )


def grandchild_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per grandparent: two-step paths reaching them and distinct grandchildren.

    Paths are counted without listing them: the paths through an edge
    ``m -> g`` number the edge lines with ``m`` as parent. Distinct
    grandchildren come from the distinct edges, where each pair appears once
    per middle person.
    """
    e = edges(spark, root)
    below = e.groupBy(F.col("parent").alias("m")).agg(F.count(F.lit(1)).alias("k"))
    paths = (
        e.select(F.col("child").alias("m"), F.col("parent").alias("grandparent"))
        .join(below, "m")
        .groupBy("grandparent")
        .agg(F.sum("k").cast("bigint").alias("paths"))
    )
    d = e.distinct()
    pairs = (
        d.select(F.col("child").alias("grandchild"), F.col("parent").alias("m"))
        .join(d.select(F.col("child").alias("m"), F.col("parent").alias("grandparent")), "m")
        .select("grandchild", "grandparent")
        .distinct()
    )
    kids = pairs.groupBy("grandparent").agg(F.count(F.lit(1)).alias("grandchildren"))
    return paths.join(kids, "grandparent").select("grandparent", "paths", "grandchildren")


def ancestor_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every (person, ancestor) pair with the fewest steps: ``[person, ancestor, depth]``."""
    return graph.ancestor_closure(edges(spark, root))


def _pairs_per_person(spark: SparkSession, root: str, side: str, count: str) -> DataFrame:
    """Per person, the ancestor pairs that have them on ``side``: ``[person, <count>]``."""
    pairs, names = graph.numbered_closure(edges(spark, root))
    counts = pairs.groupBy(F.col(side).alias("id")).agg(F.count(F.lit(1)).alias(count))
    return names.join(counts, "id", "left").select(F.col("name").alias("person"), F.coalesce(count, F.lit(0)).cast("bigint").alias(count))


def ancestor_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per person, the number of distinct ancestors: ``[person, ancestors]``."""
    return _pairs_per_person(spark, root, "person", "ancestors")


def descendant_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per person, the number of distinct descendants: ``[person, descendants]``."""
    return _pairs_per_person(spark, root, "ancestor", "descendants")


def cycle_members(spark: SparkSession, root: str) -> DataFrame:
    """People who are their own ancestors, with the shortest cycle: ``[person, cycle_length]``.

    Every cycle lies inside the cyclic core, so the closure runs on the core
    only, not on the whole family graph.
    """
    closure = graph.ancestor_closure(graph.cyclic_core(edges(spark, root)))
    return closure.filter(F.col("person") == F.col("ancestor")).select(
        "person", F.col("depth").alias("cycle_length")
    )


def generation_depth(spark: SparkSession, root: str) -> DataFrame:
    """Per person, the fewest steps up to someone without a parent: ``[person, depth]``."""
    return graph.generation_depth(edges(spark, root))


def family_components(spark: SparkSession, root: str) -> DataFrame:
    """Families (linked in either direction), labelled by the smallest name."""
    return graph.components(edges(spark, root))


def related_parents(spark: SparkSession, root: str) -> DataFrame:
    """Children whose parents have an ancestor in common: ``[child, parent_a, parent_b, ancestor, steps]``.

    The ancestor is the one nearest to both parents together, who may be one of them.
    """
    e = materialize(graph.distinct_edges(edges(spark, root)), "edges")
    a, b = (e.select("child", F.col("parent").alias(x)) for x in "ab")
    couples = materialize(a.join(b, "child").filter("a < b"), "couples")
    related = graph.nearest_common_ancestors(e, couples.select("a", "b").distinct())
    return couples.join(related, ["a", "b"]).select("child", F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), "ancestor", "steps")


# ------------------------------------------------------------------ DuckDB statements of the results

_EDGES = r"""(SELECT line_id, w[1] AS child, w[2] AS parent
  FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM kin_lines)
  WHERE len(w) = 2 AND w[1] <> 'child')"""

PARSED_EDGES_SQL = f"SELECT line_id, child, parent FROM {_EDGES}"

EDGE_LINE_REJECTS_SQL = r"""
SELECT line_id, path, byte_offset, line,
  CASE WHEN len(w) = 0 THEN 'blank' WHEN len(w) = 1 THEN 'one_word' ELSE 'many_words' END AS reason
FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM kin_lines)
WHERE len(w) <> 2 AND NOT (len(w) >= 1 AND w[1] = 'child' AND len(w) <= 2)
"""

GRANDPARENTS_SQL = f"""
SELECT a.child AS grandchild, b.parent AS grandparent FROM {_EDGES} a JOIN {_EDGES} b ON a.parent = b.child
"""

GREAT_GRANDPARENTS_SQL = f"""
SELECT a.child AS great_grandchild, c.parent AS great_grandparent
FROM {_EDGES} a JOIN {_EDGES} b ON a.parent = b.child JOIN {_EDGES} c ON b.parent = c.child
"""

KIN_DEGREES_SQL = f"""
SELECT person, CAST(sum(c) AS BIGINT) AS as_child, CAST(sum(p) AS BIGINT) AS as_parent FROM (
  SELECT child AS person, 1 AS c, 0 AS p FROM {_EDGES} UNION ALL SELECT parent, 0, 1 FROM {_EDGES})
GROUP BY person
"""

GRANDCHILD_COUNTS_SQL = f"""
SELECT grandparent, count(*) AS paths, count(DISTINCT grandchild) AS grandchildren
FROM ({GRANDPARENTS_SQL}) GROUP BY grandparent
"""

ANCESTOR_CLOSURE_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT child, parent FROM {_EDGES}),
r(person, ancestor, depth) USING KEY (person, ancestor) AS (
  SELECT child, parent, 1 FROM e
  UNION
  SELECT r.person, e.parent, r.depth + 1 FROM r JOIN e ON r.ancestor = e.child
  LEFT JOIN recurring.r AS seen ON seen.person = r.person AND seen.ancestor = e.parent
  WHERE seen.person IS NULL)
SELECT person, ancestor, CAST(min(depth) AS INTEGER) AS depth FROM r GROUP BY person, ancestor
"""


def loaded_edges(spark: SparkSession, root: str) -> DataFrame:
    """``[line_id, child, parent]`` through the loader, leaving malformed lines out."""
    return ingest.load_edges(kin_lines(spark, root), keep=("line_id",), on_error="drop")

_PEOPLE = f"(SELECT child AS person FROM {_EDGES} UNION SELECT parent FROM {_EDGES})"

ANCESTOR_COUNTS_SQL = f"""
SELECT p.person, CAST(count(c.ancestor) AS BIGINT) AS ancestors
FROM {_PEOPLE} p LEFT JOIN ({ANCESTOR_CLOSURE_SQL}) c ON c.person = p.person GROUP BY p.person
"""

DESCENDANT_COUNTS_SQL = f"""
SELECT p.person, CAST(count(c.person) AS BIGINT) AS descendants
FROM {_PEOPLE} p LEFT JOIN ({ANCESTOR_CLOSURE_SQL}) c ON c.ancestor = p.person GROUP BY p.person
"""

CYCLE_MEMBERS_SQL = f"""
SELECT person, depth AS cycle_length FROM ({ANCESTOR_CLOSURE_SQL}) WHERE person = ancestor
"""

GENERATION_DEPTH_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT child, parent FROM {_EDGES}),
p AS (SELECT child AS person FROM e UNION SELECT parent FROM e),
r(person, depth) USING KEY (person) AS (
  SELECT person, 0 FROM p WHERE person NOT IN (SELECT child FROM e)
  UNION
  SELECT e.child, r.depth + 1 FROM r JOIN e ON e.parent = r.person
  LEFT JOIN recurring.r AS seen ON seen.person = e.child
  WHERE seen.person IS NULL)
SELECT p.person, CAST(min(r.depth) AS INTEGER) AS depth FROM p LEFT JOIN r USING (person) GROUP BY p.person
"""

FAMILY_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT child, parent FROM {_EDGES}),
u AS (SELECT child AS a, parent AS b FROM e UNION SELECT parent, child FROM e),
p AS (SELECT a AS person FROM u),
reach(a, b) AS (SELECT person, person FROM p UNION SELECT reach.a, u.b FROM reach JOIN u ON u.a = reach.b)
SELECT a AS person, min(b) AS family, count(*) AS size FROM reach GROUP BY a
"""

RELATED_PARENTS_SQL = f"""
WITH e AS (SELECT DISTINCT child, parent FROM {_EDGES}),
     above AS (SELECT person, ancestor, depth FROM ({ANCESTOR_CLOSURE_SQL}) WHERE person <> ancestor
               UNION ALL SELECT person, person, 0 FROM {_PEOPLE})
SELECT a.child, a.parent AS parent_a, b.parent AS parent_b,
       first(x.ancestor ORDER BY x.depth + y.depth, x.ancestor) AS ancestor, min(x.depth + y.depth) AS steps
FROM e a JOIN e b ON a.child = b.child AND a.parent < b.parent
JOIN above x ON x.person = a.parent JOIN above y ON y.person = b.parent AND y.ancestor = x.ancestor
GROUP BY ALL
"""
