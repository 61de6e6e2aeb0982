"""Iterative graph operators over a child -> parent edge table.

Each runs rounds of joins until nothing changes. Every round's result is
written as a Parquet table under the shared checkpoint folder and read back:
that cuts the lineage (a lost executor recomputes one round, not all of
them), computes each round once, and gives Catalyst real sizes to choose
join strategies from. No round count is capped, so results are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.session import scratch_path
from linework.sources.fs import path_exists


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    # The schema is given, so an empty result reads back as an empty table.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def distinct_edges(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    return edges.select(F.col(child).alias("child"), F.col(parent).alias("parent")).distinct()


def people(edges: DataFrame) -> DataFrame:
    """Every name that appears in an edge: ``[person]``."""
    return (
        edges.select(F.col("child").alias("person"))
        .union(edges.select(F.col("parent").alias("person")))
        .distinct()
    )


def _levels(spark: SparkSession, base: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("basePath", base).parquet(base)


_PAIRS = "person bigint, ancestor bigint, depth int"
_REACHED = "person string, depth int"
#: Steps after which pairs met before are first left out; this is done again whenever the steps have doubled.
FIRST_CHECK = 8


def numbered_closure(edges: DataFrame, of: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Every (person, ancestor) pair joined by a path, with the fewest steps, by numbers.

    Returns ``[person, ancestor, depth]`` and the names of the numbers, ``[id, name]``. With
    ``of`` (``[person]``, names), only the ancestors of these people are looked for.

    The walk goes up by one edge at a time, and each level of pairs is stored. A pair
    may be met again later over a longer path, without end if the path is a cycle, so
    after 8, 16, 32, ... levels only pairs that are new go on. All pairs found so far are
    therefore shuffled a few times, not once a level. A person on a cycle is their
    own ancestor at the length of the shortest cycle through them.
    """
    spark = edges.sparkSession
    base = scratch_path(spark, "closure")
    e = _save(distinct_edges(edges), f"{base}/edges")
    names = people(e).filter("person is not null")
    names = _save(names.select(F.monotonically_increasing_id().alias("id"), F.col("person").alias("name")), f"{base}/people")
    child, parent = (names.select(F.col("name").alias(x), F.col("id").alias(f"{x}_id")) for x in ("child", "parent"))
    numbered = e.join(child, "child", "left").join(parent, "parent", "left")
    numbered = _save(numbered.select(F.col("child_id").alias("child"), F.col("parent_id").alias("parent")), f"{base}/numbered")
    step = numbered.select(F.col("child").alias("ancestor"), F.col("parent").alias("next"))
    first = numbered.select(F.col("child").alias("person"), F.col("parent").alias("ancestor"), F.lit(1).alias("depth"))
    if of is not None:
        wanted = names.join(of.select(F.col("person").alias("name")), "name", "left_semi")
        first = first.join(wanted.select(F.col("id").alias("person")), "person", "left_semi")
    walked = f"{base}/walked"
    first.write.partitionBy("depth").parquet(walked)

    def fewest_steps() -> DataFrame:
        return _levels(spark, walked, _PAIRS).groupBy("person", "ancestor").agg(F.min("depth").alias("depth"))

    depth, check = 1, FIRST_CHECK
    # Only non-empty depths get a folder, so a missing one ends the walk.
    while path_exists(spark, f"{walked}/depth={depth}"):
        frontier = spark.read.parquet(f"{walked}/depth={depth}")
        if depth == check:
            frontier = _save(fewest_steps().filter(F.col("depth") == depth).drop("depth"), f"{base}/new-at-{depth}")
            check *= 2
        depth += 1
        above = frontier.join(step, "ancestor").select("person", F.col("next").alias("ancestor")).distinct()
        above.withColumn("depth", F.lit(depth)).write.mode("append").partitionBy("depth").parquet(walked)
    return fewest_steps(), names


def ancestor_closure(edges: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """The pairs of :func:`numbered_closure` by name: ``[person, ancestor, depth]``."""
    pairs, names = numbered_closure(edges, of)
    person, ancestor = (names.select(F.col("id").alias(x), F.col("name").alias(f"{x}_name")) for x in ("person", "ancestor"))
    return pairs.join(person, "person", "left").join(ancestor, "ancestor", "left").select(
        F.col("person_name").alias("person"), F.col("ancestor_name").alias("ancestor"), "depth"
    )


def cyclic_core(edges: DataFrame) -> DataFrame:
    """The distinct edges that can lie on a cycle: ``[child, parent]``.

    A name with no remaining incoming or no remaining outgoing edge is on no
    cycle, so its edges are dropped, round after round, until every
    remaining name has both. Every cycle survives whole; in family records,
    where cycles are errors, almost nothing else does.
    """
    spark = edges.sparkSession
    base = scratch_path(spark, "core")
    core = _save(distinct_edges(edges), f"{base}/round=0")
    size = core.count()
    rnd = 0
    while size:
        rnd += 1
        ends = core.select(F.col("child").alias("name"), F.lit(1).alias("o"), F.lit(0).alias("i")).union(
            core.select(F.col("parent").alias("name"), F.lit(0).alias("o"), F.lit(1).alias("i"))
        )
        both = ends.groupBy("name").agg(F.max("o").alias("o"), F.max("i").alias("i")).filter(
            (F.col("o") == 1) & (F.col("i") == 1)
        ).select("name")
        kept = core.join(both.withColumnRenamed("name", "child"), "child", "left_semi").join(
            both.withColumnRenamed("name", "parent"), "parent", "left_semi"
        ).select("child", "parent")
        kept = _save(kept, f"{base}/round={rnd}")
        kept_size = kept.count()
        if kept_size == size:
            break
        core, size = kept, kept_size
    return core


def generation_depth(edges: DataFrame) -> DataFrame:
    """Fewest child -> parent steps from each person to a root: ``[person, depth]``.

    Roots are names never seen as a child (depth 0). A breadth-first search
    walks from all roots down the edges at once, two levels per round; people
    who reach no root get null.
    """
    spark = edges.sparkSession
    base = scratch_path(spark, "generations")
    e = _save(distinct_edges(edges), f"{base}/edges")
    everyone = _save(people(e), f"{base}/people")
    known = f"{base}/known"
    roots = everyone.join(e.select(F.col("child").alias("person")).distinct(), "person", "left_anti")
    roots.withColumn("depth", F.lit(0)).write.partitionBy("depth").parquet(known)
    down = e.select(F.col("parent").alias("person"), F.col("child").alias("next"))
    depth = 0
    level = f"{known}/depth=0"
    frontier = spark.read.parquet(level) if path_exists(spark, level) else None
    while frontier is not None:
        seen = _levels(spark, known, _REACHED).select("person", F.lit(-1).alias("depth"))
        one = frontier.join(down, "person").select(F.col("next").alias("person"))
        two = one.join(down, "person").select(F.col("next").alias("person"))
        candidates = one.withColumn("depth", F.lit(depth + 1)).unionByName(two.withColumn("depth", F.lit(depth + 2)))
        grown = (
            candidates.unionByName(seen)
            .groupBy("person")
            .agg(F.min("depth").alias("depth"))
            .filter(F.col("depth") > 0)
        )
        grown.write.mode("append").partitionBy("depth").parquet(known)
        depth += 2
        level = f"{known}/depth={depth}"
        frontier = spark.read.parquet(level) if path_exists(spark, level) else None
    reached = _levels(spark, known, _REACHED).select("person", F.col("depth").cast("int").alias("depth"))
    return everyone.join(reached, "person", "left").select("person", "depth")


def components(edges: DataFrame) -> DataFrame:
    """Label each person with the smallest name linked to them in either direction.

    Min-label propagation with pointer jumping: each round a person takes the
    smallest label among itself and its neighbours, then the label of that
    label. Rounds stop when no label changes. Returns ``[person, family, size]``.
    """
    spark = edges.sparkSession
    base = scratch_path(spark, "components")
    e = distinct_edges(edges)
    # Until the end, numbers in the order of the names stand for them.
    names = people(e).filter("person is not null").orderBy("person")
    names = _save(names.select(F.monotonically_increasing_id().alias("id"), F.col("person").alias("name")), f"{base}/people")
    child, parent = (names.select(F.col("name").alias(x), F.col("id").alias(y)) for x, y in (("child", "a"), ("parent", "b")))
    numbered = _save(e.filter("child != parent").join(child, "child").join(parent, "parent").select("a", "b"), f"{base}/numbered")
    links = _save(numbered.union(numbered.select("b", "a")).distinct(), f"{base}/links")
    labels = _save(names.select(F.col("id").alias("person"), F.col("id").alias("label")), f"{base}/round=0")
    rnd = 0
    while True:
        rnd += 1
        offered = links.join(labels.withColumnRenamed("person", "a"), "a").select(F.col("b").alias("person"), "label")
        best = offered.unionByName(labels).groupBy("person").agg(F.min("label").alias("label"))
        hop = labels.select(F.col("person").alias("label"), F.col("label").alias("hop"))
        jumped = best.join(hop, "label", "left").select(
            "person", F.least(F.col("label"), F.coalesce(F.col("hop"), F.col("label"))).alias("label"),
            F.col("label").alias("_before_jump"),
        )
        old = labels.withColumnRenamed("label", "_old")
        marked = jumped.join(old, "person").select(
            "person", "label", (F.col("label") != F.col("_old")).alias("_changed")
        )
        saved = _save(marked, f"{base}/round={rnd}")
        labels = saved.select("person", "label")
        if saved.filter(F.col("_changed")).isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    families = sizes.join(names, F.col("label") == F.col("id")).select("label", F.col("name").alias("family"), "size")
    members = labels.join(families, "label").join(names, F.col("person") == F.col("id"))
    return members.select(F.col("name").alias("person"), "family", "size")


def nearest_common_ancestors(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """The common ancestor that two people reach in the fewest steps together: ``[a, b, ancestor, steps]``.

    ``pairs`` holds ``[a, b]``, each pair once; those without a common ancestor give no row.
    Everyone is their own ancestor in no steps. Ties go to the smallest name.
    """
    of = pairs.select(F.explode(F.array("a", "b")).alias("person")).distinct()
    above = ancestor_closure(edges, of).filter("person != ancestor")
    above = above.unionByName(of.select("person", F.col("person").alias("ancestor"), F.lit(0).alias("depth")))
    of_a, of_b = (above.select(F.col("person").alias(x), "ancestor", F.col("depth").alias(f"steps_{x}")) for x in "ab")
    common = pairs.join(of_a, "a").join(of_b, ["b", "ancestor"])
    nearest = F.min(F.struct((F.col("steps_a") + F.col("steps_b")).alias("steps"), "ancestor"))
    return common.groupBy("a", "b").agg(nearest.alias("nearest")).select("a", "b", "nearest.ancestor", "nearest.steps")


def three_hop_join(edges: DataFrame) -> DataFrame:
    """One row per three-step path: ``[great_grandchild, great_grandparent]``."""
    a = edges.select(F.col("child").alias("great_grandchild"), F.col("parent").alias("m1"))
    b = edges.select(F.col("child").alias("m1"), F.col("parent").alias("m2"))
    c = edges.select(F.col("child").alias("m2"), F.col("parent").alias("great_grandparent"))
    return a.join(b, "m1").join(c, "m2").select("great_grandchild", "great_grandparent")
