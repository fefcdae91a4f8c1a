"""Combinations of attributes whose visits are missed more often than the average."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.functions.sql import clean_lower
from attendlens.session import ensure_checkpoint_dir

#: Attributes of a visit by which groups are formed, with the type of their values.
ATTRIBUTES = {
    "clinic": "string", "specialty": "string", "appointment_type": "string", "age_band": "string", "sex": "string",
    "insurance_plan": "string", "day_of_week": "int", "hour_of_day": "int",
}
_CONDITIONS = f"size(array_compact(array({', '.join(ATTRIBUTES)})))"


def _small_groups(profiles: DataFrame) -> DataFrame:
    """Visits and no-shows per group of one or two conditions."""
    names = list(ATTRIBUTES)
    sets = [list(given) for size in (1, 2) for given in combinations(names, size)]
    return (
        profiles.groupingSets(sets, *names)
        .agg(F.grouping_id().alias("free"), F.sum("visits").alias("visits"), F.sum("missed").alias("missed"))
        # An attribute that is given as NULL leaves fewer conditions than are given.
        .filter(f"{_CONDITIONS} = {len(names)} - bit_count(free)")
        .drop("free")
    )


def _all_groups(profiles: DataFrame) -> DataFrame:
    """Visits and no-shows per group of any number of conditions.

    Attributes are set free a few at a time and equal groups are added up in between,
    so that later steps work on what is left of the profiles.
    """
    names = list(reversed(ATTRIBUTES))
    for step in (names[:3], names[3:6], names[6:]):
        for name in step:
            profiles = profiles.withColumn(name, F.explode(F.array_distinct(F.array(name, F.lit(None)))))
        profiles = profiles.groupBy(*ATTRIBUTES).agg(F.sum("visits").alias("visits"), F.sum("missed").alias("missed"))
    return profiles.filter(f"{_CONDITIONS} > 0")


def _not_outdone(groups: DataFrame) -> DataFrame:
    """Groups that are further beyond the average than every group with some of their conditions."""
    parts = groups.filter("size(items) > 1").select(
        F.col("items").alias("whole"), F.col("beyond").alias("whole_beyond"),
        F.explode(F.expr(
            "transform(sequence(1, shiftleft(1, size(items)) - 2), s -> filter(items, (c, i) -> shiftright(s, i) & 1 = 1))"
        )).alias("items"),
    )
    outdone = parts.join(groups, "items").filter("beyond >= whole_beyond").select(F.col("whole").alias("items")).distinct()
    return groups.join(outdone, "items", "left_anti")


def no_show_subgroups(fact: DataFrame, top_k: int = 20) -> DataFrame:
    """The ``top_k`` groups of visits with the most no-shows beyond the overall share.

    A group is all intended visits that have given values in some attributes.
    It counts only if it holds more no-shows beyond the average than every
    group with some of its conditions, so a condition that adds nothing isn't listed.

    Visits that are alike in all attributes are counted first, so the work on groups grows with
    the combinations that occur, not with the visits. A group can't exceed the average by more than
    its no-shows allow: the last place among groups of one or two conditions sets how many
    it needs, and values with fewer are left out of the larger groups. Whatever
    could outdo a group in that list is in the list too.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    conditions = [
        F.expr(f"'{i}=' || {clean_lower('location') if name == 'clinic' else f'CAST({name} AS STRING)'}").alias(name)
        for i, name in enumerate(ATTRIBUTES)
    ]
    profiles = (
        fact.filter("is_intended_visit").select(*conditions, "is_true_no_show").groupBy(*ATTRIBUTES)
        .agg(F.count(F.lit(1)).alias("visits"), F.count_if("is_true_no_show").alias("missed")).checkpoint()
    )
    n, m = profiles.agg(F.coalesce(F.sum("visits"), F.lit(0)), F.coalesce(F.sum("missed"), F.lit(0))).first()

    def with_excess(groups: DataFrame) -> DataFrame:
        # In whole numbers, n times the excess, so that equal groups compare as equal.
        return groups.select(
            F.expr(f"array_compact(array({', '.join(ATTRIBUTES)}))").alias("items"), "visits", "missed",
            F.expr(f"CAST(missed AS DECIMAL(19,0)) * {n}BD - CAST(visits AS DECIMAL(19,0)) * {m}BD").alias("beyond"),
        )

    small = with_excess(_small_groups(profiles)).checkpoint()
    first = _not_outdone(small.filter("beyond > 0")).select("beyond").orderBy(F.desc("beyond")).limit(top_k)
    best = [int(r.beyond) for r in first.collect()]
    least = best[-1] if len(best) == top_k else 1
    needed = max(1, -(-least // max(n - m, 1)))

    common = small.filter(f"size(items) = 1 AND missed >= {needed}").select(F.col("items")[0].alias("item"))
    for name in ATTRIBUTES:
        kept = common.select(F.col("item").alias(name), F.lit(True).alias("is_common"))
        profiles = profiles.join(F.broadcast(kept), name, "left").withColumn(name, F.when(F.col("is_common"), F.col(name)))
        profiles = profiles.drop("is_common")
    groups = with_excess(_all_groups(profiles).filter(f"missed >= {needed}")).filter(
        F.col("beyond") >= least
    ).checkpoint()
    values = [
        F.expr(f"CAST(substr(get(filter(items, c -> startswith(c, '{i}=')), 0), 3) AS {kind}) AS {name}")
        for i, (name, kind) in enumerate(ATTRIBUTES.items())
    ]
    return (
        _not_outdone(groups)
        .select(
            *values, F.col("visits").alias("intended_visits"), F.col("missed").alias("true_no_shows"),
            F.expr(f"missed - visits * {m}D / {max(n, 1)}D AS excess"), "beyond", F.size("items").alias("conditions"),
        )
        .orderBy(F.desc("beyond"), "conditions", *[F.asc_nulls_last(name) for name in ATTRIBUTES])
        .limit(top_k)
        .drop("beyond", "conditions")
    )
