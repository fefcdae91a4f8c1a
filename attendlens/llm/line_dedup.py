"""Site boilerplate removal: lines that too large a share of a site's pages carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.llm.columns import fresh_name

DEFAULT_MAX_SHARE = 0.05
#: Two pages with a common line may be copies of each other, which would both lose their text.
DEFAULT_MIN_PAGES = 3
#: Parts that each site's pages are dealt to when they meet the site's list.
SITE_PARTS = 64


def boilerplate_lines(
    docs: DataFrame, site_col: str, text_col: str, max_share: float, min_pages: int
) -> DataFrame:
    """``site``, ``line`` (a hash of the trimmed line), ``pages`` and ``share`` of the lines to drop.

    A page counts once for a line however often it repeats it. Only hashes are
    shuffled, counted first where they are read.
    """
    pages = docs.filter(F.col(site_col).isNotNull() & F.col(text_col).isNotNull())
    lines = pages.select(
        F.col(site_col).alias("site"),
        F.explode(F.expr(f"""array_distinct(transform(
            filter(split(`{text_col}`, '\\n'), x -> trim(x) <> ''), x -> xxhash64(trim(x))))""")).alias("line"),
    )
    totals = pages.groupBy(F.col(site_col).alias("site")).agg(F.count(F.lit(1)).alias("site_pages"))
    return (
        lines.groupBy("site", "line")
        .agg(F.count(F.lit(1)).alias("pages"))
        .filter(F.col("pages") >= min_pages)
        .join(totals, "site")
        .withColumn("share", F.col("pages") / F.col("site_pages"))
        .filter(F.col("share") > max_share)
        .drop("site_pages")
    )


def drop_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    text_col: str = "text",
    max_share: float = DEFAULT_MAX_SHARE,
    min_pages: int = DEFAULT_MIN_PAGES,
    dropped_col: str = "lines_dropped",
) -> DataFrame:
    """Every page with its site's boilerplate lines taken out of the text.

    A line goes if more than ``max_share`` of its site's pages, and at least
    ``min_pages`` of them, carry it; case counts, outer spaces don't. All
    columns and rows stay, repeated ones too; ``dropped_col`` (replaced if
    there is one) counts the lines taken out. Blank lines stay. Pages without
    a site or a text are returned unchanged.

    A site's list holds at most its mean number of lines a page divided by
    ``max_share``, so it fits in a row. Each site's pages are dealt to
    ``SITE_PARTS`` parts, each with its copy of the list, so that a site with
    much of the corpus doesn't fill a task.
    """
    found = boilerplate_lines(docs, site_col, text_col, max_share, min_pages)
    site, listed = fresh_name("site_key", docs), fresh_name("site_lines", docs)
    part, site_part = fresh_name("part", docs), fresh_name("site_part", docs)
    lists = (
        found.groupBy(F.col("site").alias(site))
        .agg(F.collect_list("line").alias(listed))
        .withColumn(site_part, F.explode(F.expr(f"sequence(0L, {SITE_PARTS - 1}L)")))
    )
    columns = [c for c in docs.columns if c.lower() != dropped_col.lower()]
    kept = f"filter(split(`{text_col}`, '\\n'), x -> not array_contains(`{listed}`, xxhash64(trim(x))))"
    dealt = docs.withColumn(part, F.expr(f"pmod(xxhash64(`{text_col}`), {SITE_PARTS}L)"))
    joined = dealt.join(lists, (dealt[site_col] == lists[site]) & (dealt[part] == lists[site_part]), "left")
    return joined.select(
        *[
            F.expr(f"if(`{listed}` is null, `{c}`, array_join({kept}, '\\n'))").alias(c) if c == text_col else F.col(f"`{c}`")
            for c in columns
        ],
        F.expr(f"""if(`{listed}` is null or `{text_col}` is null, 0,
            size(split(`{text_col}`, '\\n')) - size({kept}))""").cast("long").alias(dropped_col),
    )
