"""Reschedule graphs: connected components and logical visits.

Both algorithms iterate joins over an edge table, never a per-node loop on
the Spark driver:

* ``connected_components`` contracts components to stars around their
  smallest node, in a number of rounds that grows with the logarithm of the
  longest chain; it stops once every component is a star;
* ``walk_paths`` follows the out-edge of a functional graph from many start
  nodes at once by repeated doubling: level k holds, for every node, where
  2^k hops lead, so a walk of up to ``max_hops`` edges needs log2(max_hops)
  joins.

Every round's table is checkpointed into the cluster's checkpoint folder,
which cuts lineage (a lost executor does not replay earlier rounds) and
keeps plans small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attendlens.functions.expressions import count_where, percent

DEFAULT_MAX_HOPS = 20
#: Narrow rows that one task sorts or groups, about 100 MB in memory.
ROWS_PER_TASK = 1_000_000


def _persist(df: DataFrame) -> DataFrame:
    """Materialise a round's table in the checkpoint folder and cut its lineage."""
    from attendlens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _spread(df: DataFrame, rows: int, key: str) -> DataFrame:
    """``df`` dealt out by ``key`` in as many parts as ``rows`` rows need.

    A few bytes a row are little to send but take many times that in memory,
    so parts of the usual size in bytes would hold too many rows for a task.
    """
    return df if rows <= ROWS_PER_TASK else df.repartition(-(-rows // ROWS_PER_TASK), key)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected edge list with the smallest id in its component.

    ``edges`` has columns ``src`` and ``dst``; self-loops are allowed. Returns
    ``node`` and ``component_id`` for every node that appears in an edge.

    Alternates two star contractions: first every node's larger neighbours move
    to its smallest neighbour, then its smaller ones do. Components end as
    stars around their smallest node. The rounds needed
    grow with the logarithm of the longest path, in whatever order ids lie on
    it, and the number of edges never grows.
    """
    known = _persist(edges.filter("src IS NOT NULL AND dst IS NOT NULL").select("src", "dst"))
    ends = known.select(F.col("src").alias("node")).unionByName(known.select(F.col("dst").alias("node")))
    links = known.count()
    nodes = _spread(ends, 2 * links, "node").distinct()
    stars = known.filter("src <> dst").select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
    stars = _persist(_spread(stars, links, "a").distinct())
    while not _are_stars(stars):
        # No round has more edges than there were links.
        stars = _persist(_small_star(_spread(_large_star(stars), links, "a")))
    return nodes.join(stars.select(F.col("a").alias("node"), "b"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component_id")
    )


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has edges to larger nodes alone, or a single one to a smaller node."""
    ends = edges.select(F.inline(F.expr("array(struct(a AS node, 1 AS up, 0 AS down), struct(b AS node, 0 AS up, 1 AS down))")))
    ups = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ups.filter("up > 1 OR (up = 1 AND down = 1)").isEmpty()


def _large_star(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and all its neighbours."""
    both = _spread(stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b"))), 2 * stars.count(), "a")
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    larger = stars.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    smallest = stars.groupBy("a").agg(F.min("b").alias("m"))
    moved = stars.join(smallest, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.withColumnRenamed("m", "b")).distinct()


def chain_components(appts: DataFrame) -> DataFrame:
    """Slots connected by any reschedule link (either direction, valid or not).

    One row per slot in a component of two or more slots, with the smallest
    id of the component and its size. Links to ids that do not exist are
    ignored.
    """
    slots = appts.count()
    ids = _spread(appts.select(F.col("appointment_id").alias("id")), slots, "id")
    links = appts.select(F.col("appointment_id").alias("src"), F.col("rescheduled_to_id").alias("dst")).unionByName(
        appts.select(F.col("appointment_id").alias("src"), F.col("rescheduled_from_id").alias("dst"))
    ).filter(F.col("dst").isNotNull())
    edges = _spread(links, slots, "dst").join(ids, F.expr("dst = id"), "left_semi").distinct()
    labels = connected_components(edges)
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return (
        labels.join(sizes, "component_id")
        .filter(F.col("component_size") >= 2)
        .select(F.col("node").alias("appointment_id"), "component_id", F.col("component_size").cast(T.LongType()))
    )


def jump_levels(out_edges: DataFrame, max_levels: int) -> tuple[list[DataFrame], bool]:
    """Doubling tables for a functional graph ``(src, dst)``.

    Level k has, per node with an out-edge, ``ptr`` (the node reached after
    2^k hops, or the end of the path if it ends sooner), ``d`` (hops taken)
    and ``cont`` (``ptr`` still has an out-edge). Building stops early once no
    path continues, so short chains need only a few levels. Also returns
    whether some path continues past the top level.
    """
    sources = out_edges.select(F.col("src").alias("ptr"), F.lit(True).alias("_has_out"))
    level = _persist(
        out_edges.select(F.col("src").alias("v"), F.col("dst").alias("ptr"))
        .join(sources, "ptr", "left")
        .select("v", "ptr", F.lit(1).cast(T.IntegerType()).alias("d"), F.col("_has_out").isNotNull().alias("cont"))
    )
    tables = [level]
    continuing = level.filter("cont").limit(1).count() > 0
    while len(tables) < max_levels and continuing:
        nxt = level.select(
            F.col("v").alias("ptr"), F.col("ptr").alias("p2"), F.col("d").alias("d2"), F.col("cont").alias("c2")
        )
        level = _persist(
            level.join(nxt, "ptr", "left").select(
                "v",
                F.when(F.col("cont"), F.col("p2")).otherwise(F.col("ptr")).alias("ptr"),
                (F.col("d") + F.when(F.col("cont"), F.col("d2")).otherwise(F.lit(0))).cast(T.IntegerType()).alias("d"),
                F.when(F.col("cont"), F.col("c2")).otherwise(F.lit(False)).alias("cont"),
            )
        )
        tables.append(level)
        continuing = level.filter("cont").limit(1).count() > 0
    return tables, continuing


def walk_paths(
    starts: DataFrame,
    out_edges: DataFrame,
    max_hops: int,
    levels: tuple[list[DataFrame], bool] | None = None,
) -> DataFrame:
    """Follow out-edges from each ``start`` for at most ``max_hops`` edges.

    Returns ``start``, ``pos`` (where the walk stopped), ``hops`` and
    ``ended`` (the walk reached a node without an out-edge). When every path
    ends within the levels built, one join with the top level finishes every
    walk; otherwise the walk takes the binary decomposition of ``max_hops``
    (e.g. 20 = 16 + 4). ``levels`` reuses doubling tables already built.
    """
    tables, continuing = levels or jump_levels(out_edges, max(1, max_hops.bit_length()))
    walk = starts.select(F.col("start"), F.col("start").alias("pos"), F.lit(0).cast(T.IntegerType()).alias("hops"))
    if not continuing:
        # Every path ends within 2^top <= max_hops hops: one jump finishes it.
        steps = [len(tables) - 1]
    else:
        # All levels were built: take the binary decomposition of max_hops.
        steps = [k for k in reversed(range(len(tables))) if max_hops & (1 << k)]
    for k in steps:
        t = tables[k].select(F.col("v").alias("pos"), F.col("ptr").alias("_ptr"), F.col("d").alias("_d"))
        walk = _persist(
            walk.join(t, "pos", "left").select(
                "start",
                F.coalesce("_ptr", "pos").alias("pos"),
                (F.col("hops") + F.coalesce("_d", F.lit(0))).cast(T.IntegerType()).alias("hops"),
            )
        )
    has_out = out_edges.select(F.col("src").alias("pos"), F.lit(True).alias("_has_out"))
    return walk.join(has_out, "pos", "left").select(
        "start", "pos", "hops", F.col("_has_out").isNull().alias("ended")
    )


def logical_visits(chains: DataFrame, fact: DataFrame, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """Collapse validated reschedule chains into one row per logical visit.

    Edges run from a validated origin to its target (the smallest target when
    repeated rows give several). A root is a slot no validated edge enters;
    each root's walk ends at the slot without an out-edge, whose final status
    is the visit's outcome. Walks still going after ``max_hops`` edges are
    truncated there. Rootless cycles get one row each, keyed by their
    smallest id.
    """
    validated = chains.filter(F.col("is_chain_validated"))
    out_edges = _persist(
        validated.groupBy(F.col("appointment_id").alias("src")).agg(F.min("target_appointment_id").alias("dst"))
    )
    entered = validated.select(F.col("target_appointment_id").alias("id")).distinct()
    status = fact.groupBy(F.col("appointment_id").alias("id")).agg(F.min("final_status").alias("final_status"))
    nodes = fact.select(F.col("appointment_id").alias("id")).distinct()
    roots = nodes.join(entered, "id", "left_anti")

    walking = roots.join(out_edges.select(F.col("src").alias("id")), "id", "left_semi").select(
        F.col("id").alias("start")
    )
    levels = jump_levels(out_edges, max(1, max_hops.bit_length()))
    walked = walk_paths(walking, out_edges, max_hops, levels)
    walked_rows = walked.join(status.withColumnRenamed("id", "pos"), "pos", "left").select(
        F.col("start").alias("root_id"),
        F.col("pos").alias("last_id"),
        "hops",
        "final_status",
        F.lit(False).alias("is_cycle"),
        (~F.col("ended")).alias("is_truncated"),
    )
    single_rows = roots.join(out_edges.select(F.col("src").alias("id")), "id", "left_anti").join(
        status, "id", "left"
    ).select(
        F.col("id").alias("root_id"),
        F.col("id").alias("last_id"),
        F.lit(0).cast(T.IntegerType()).alias("hops"),
        "final_status",
        F.lit(False).alias("is_cycle"),
        F.lit(False).alias("is_truncated"),
    )
    return walked_rows.unionByName(single_rows).unionByName(_cycle_rows(out_edges, walking, max_hops, levels))


def _cycle_rows(
    out_edges: DataFrame, walking: DataFrame, max_hops: int, levels: tuple[list[DataFrame], bool]
) -> DataFrame:
    """One row per rootless cycle, keyed by its smallest slot id.

    Only nodes whose own walk does not end within ``max_hops`` edges can lie
    on a cycle; components are searched among those suspects alone, which
    on real feeds is a handful of slots. When every path ends, there are none.
    """
    empty = out_edges.sparkSession.createDataFrame(
        [],
        "root_id BIGINT, last_id BIGINT, hops INT, final_status STRING, is_cycle BOOLEAN, is_truncated BOOLEAN",
    )
    if not levels[1]:
        return empty
    suspects = walk_paths(out_edges.select(F.col("src").alias("start")), out_edges, max_hops, levels).filter(
        ~F.col("ended")
    ).select(F.col("start").alias("node"))
    suspects = _persist(suspects)
    edges = out_edges.join(suspects.withColumnRenamed("node", "src"), "src", "left_semi").join(
        suspects.withColumnRenamed("node", "dst"), "dst", "left_semi"
    )
    if suspects.limit(1).count() == 0:
        return empty
    components = connected_components(edges)
    rooted = components.join(walking.select(F.col("start").alias("node")), "node", "left_semi").select(
        "component_id"
    ).distinct()
    # A suspect component reached from a root through a tail is not rootless:
    # its nodes are entered from outside the suspects.
    fed = out_edges.join(suspects.withColumnRenamed("node", "src"), "src", "left_anti").join(
        components.withColumnRenamed("node", "dst"), "dst", "inner"
    ).select("component_id").distinct()
    return (
        components.join(rooted, "component_id", "left_anti")
        .join(fed, "component_id", "left_anti")
        .select("component_id")
        .distinct()
        .select(
            F.col("component_id").alias("root_id"),
            F.lit(None).cast(T.LongType()).alias("last_id"),
            F.lit(None).cast(T.IntegerType()).alias("hops"),
            F.lit(None).cast(T.StringType()).alias("final_status"),
            F.lit(True).alias("is_cycle"),
            F.lit(False).alias("is_truncated"),
        )
    )


def chain_length_profile(visits: DataFrame) -> DataFrame:
    """Logical visits (cycles excluded) per hop count and outcome."""
    return (
        visits.filter(~F.col("is_cycle"))
        .groupBy("hops", "final_status")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def logical_visit_rates(visits: DataFrame) -> DataFrame:
    """No-show rate where a moved visit counts once, with its last slot's outcome."""
    status = F.col("final_status")
    return (
        visits.filter(~F.col("is_cycle"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            count_where(status.startswith("cancelled")).alias("cancelled_visits"),
            count_where(status == "attended").alias("attended_visits"),
            count_where(status == "no_show").alias("no_show_visits"),
            count_where(status == "flagged_dq").alias("flagged_visits"),
        )
        .withColumn(
            "visit_no_show_rate_pct",
            percent(
                "no_show_visits",
                F.col("visits") - F.col("cancelled_visits") - F.col("flagged_visits"),
            ),
        )
    )
