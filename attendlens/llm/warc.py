"""Web archives (WARC): writing pages without repeated payloads, and reading archives in parallel.

A record says how long it is, so an archive must be followed from its start:
the mark that begins a record may as well stand inside a payload. To read it in
parts all the same, every part lists the marks it sees and where the record
that each would begin ends, which is where the next must begin. Following
these links by pointer jumping, within parts and then between them, leaves
the marks that the file's start leads to: the true records.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attendlens.session import workspace

#: Begins every record but a file's first. Header lines can't hold it, as no field name has a slash.
MARK = "\nWARC/1."
BLANK_LINE = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a binary or string column in upper-case base 32, as archives write it."""
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    sha = F.sha1(payload)
    # Five digits of base 16 are four of base 32.
    parts = [F.lpad(F.conv(F.substring(sha, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), digits, letters)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = 0,
    compression: str = "none",
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Write one record per page to archive files in ``folder``, which must not exist.

    Of pages with one payload of at least ``min_revisit_bytes``, the one with
    the smallest id is kept as a response; the others are revisits that name it
    and hold no payload. Rows that repeat the smallest id are responses too, and so are
    all where none has an id. Null payloads are empty. ``captured_at`` (UTC) is now by
    default. ``compression`` "gzip" makes each file one gzip stream.
    """
    spark = pages.sparkSession
    when = (captured_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"),
    ).withColumn("digest", sha1_base32("payload"))
    repeated = (
        rows.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    )
    # Written, so that Spark knows its size: small, it is broadcast; large, a frequent payload's rows are split up.
    path = workspace(spark, "repeated_payloads")
    repeated.select("digest", "first_id").write.parquet(path)
    known = rows.join(spark.read.parquet(path), "digest", "left")

    def urn(column: str) -> str:
        return f"'<urn:id:', coalesce(url_encode(cast({column} AS string)), ''), '>\r\n'"

    http = F.expr(
        "concat('HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ', octet_length(payload),"
        f" '{BLANK_LINE}', if(is_revisit, '', payload))"
    )
    record = f"""concat('WARC/1.0\r\nWARC-Type: ', if(is_revisit, 'revisit', 'response'), '\r\nWARC-Record-ID: ', {urn('id')},
        'WARC-Date: {when}\r\n',
        if(url IS NULL, '', concat('WARC-Target-URI: ', replace(replace(url, '\r', '%0D'), '\n', '%0A'), '\r\n')),
        if(is_revisit, concat('WARC-Profile: {_REVISIT_PROFILE}\r\nWARC-Refers-To: ', {urn('first_id')}), ''),
        'WARC-Payload-Digest: sha1:', digest, '\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: ',
        octet_length(http), '{BLANK_LINE}', http)"""
    known.withColumn("is_revisit", F.expr("first_id IS NOT NULL AND NOT id <=> first_id")).withColumn(
        "http", http
    ).select(F.expr(record).alias("value")).write.option("lineSep", BLANK_LINE).option(
        "compression", compression
    ).text(folder)


def _successors(at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """For each place, the number of the place it links to; its own number if that isn't among them."""
    found = np.minimum(np.searchsorted(at, following), len(at) - 1)
    return np.where(at[found] == following, found, np.arange(len(at)))


def _exits(part: pd.DataFrame) -> pd.DataFrame:
    """Where the links from each mark of a part lead out of it."""
    part = part[part["following"] >= 0].sort_values("at")
    if len(part):
        hop = _successors(part["at"].to_numpy(), part["following"].to_numpy())
        while (hop[hop] != hop).any():
            hop = hop[hop]
        part["following"] = part["following"].to_numpy()[hop]
    return part[["file", "at", "following"]]


def _pieces_of_records(part: pd.DataFrame) -> pd.DataFrame:
    """The ``record`` that each piece of a part belongs to, and its end; -1 before the part's first."""
    part = part.sort_values("at", ignore_index=True)
    at, following = part["at"].to_numpy(), part["following"].to_numpy()
    true, hop = part["is_entry"].to_numpy(copy=True), _successors(at, following)
    while True:
        true[hop[true]] = True
        if (hop[hop] == hop).all():
            break
        hop = hop[hop]
    last = np.maximum.accumulate(np.where(true, np.arange(len(part)), -1))
    part["record"] = np.where(last >= 0, at[last], -1)
    part["record_end"] = np.where(last >= 0, following[last], -1)
    return part[["file", "part", "row", "at", "is_whole", "record", "record_end"]]


def _reached(links: DataFrame) -> DataFrame:
    """The places (``file``, ``at``) of ``links`` that each file's start leads to, by pointer jumping."""
    reached = links.filter("at = 0").select("file", "at")
    known = reached.count()
    while True:
        ahead = links.join(reached, ["file", "at"]).select("file", F.col("following").alias("at"))
        reached = reached.union(ahead.join(links, ["file", "at"], "left_semi")).distinct().checkpoint()
        if (count := reached.count()) == known:
            return reached
        known = count
        further = links.select("file", F.col("at").alias("following"), F.col("following").alias("end"))
        links = links.join(further, ["file", "following"], "left").select(
            "file", "at", F.coalesce("end", "following").alias("following")
        ).checkpoint()


def _true_records(pieces: DataFrame) -> DataFrame:
    """Every piece of the files with the record it belongs to, from the sizes that the pieces state."""
    spark = pieces.sparkSession
    folder = workspace(spark, "archive_links")
    size = F.col("size") + len(MARK)
    before = Window.partitionBy("file", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = pieces.groupBy("file", "part").agg(F.sum(size).alias("part_size")).select(
        "file", "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("part_at")
    )
    # A record's content ends with a blank line; the next mark's last seven bytes aren't part of its piece.
    follows = F.col("at") + F.col("head_size") + F.col("content_size") + 2 * len(BLANK_LINE) + len(MARK) - 1
    pieces.withColumn("at", F.coalesce(F.sum(size).over(before), F.lit(0))).join(parts, ["file", "part"]).withColumn(
        "at", F.col("at") + F.col("part_at")
    ).select(
        "file", "part", "row", "at", F.coalesce(follows, F.lit(-1)).alias("following"),
        F.expr(f"coalesce(size >= head_size + {len(BLANK_LINE)} + content_size, false)").alias("is_whole"),
    ).write.parquet(f"{folder}/marks")
    marks = spark.read.parquet(f"{folder}/marks")
    marks.groupBy("file", "part").applyInPandas(_exits, "file string, at long, following long").write.parquet(
        f"{folder}/exits"
    )
    exits = spark.read.parquet(f"{folder}/exits")
    entries = exits.select("file", F.col("following").alias("at")).distinct()
    links = exits.join(entries, ["file", "at"], "left_semi").union(exits.filter("at = 0")).distinct()
    reached = _reached(links).withColumn("is_entry", F.lit(True))
    owned = marks.join(reached, ["file", "at"], "left").fillna(False, ["is_entry"]).groupBy("file", "part").applyInPandas(
        _pieces_of_records,
        "file string, part long, row long, at long, is_whole boolean, record long, record_end long",
    )
    owned.write.parquet(f"{folder}/owned")
    owned = spark.read.parquet(f"{folder}/owned")
    # Pieces before a part's first record continue one of an earlier part.
    last = owned.groupBy("file", "part").agg(F.max(F.struct("record", "record_end")).alias("last")).select(
        "file", "part", F.max("last").over(earlier).alias("open")
    )
    return owned.join(last, ["file", "part"]).select(
        "file", "part", "row", "at", "is_whole",
        F.expr("if(record >= 0, record, open.record)").alias("record"),
        F.expr("if(record >= 0, record_end, open.record_end)").alias("record_end"),
    )


def read_archive(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """All records of the archive files under ``paths``, plain or gzip.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``refers_to``,
    ``payload_digest`` (in base 32, as stated), ``payload_bytes`` and
    ``payload`` (binary): what follows the HTTP header, if the record has one.
    ``payload_bytes`` is the length that the HTTP header states, also for
    revisits, which hold no payload. Ids written by ``write_archive`` come back
    as they were, as strings; fields that a record lacks are null.

    Large plain files are read in parts. Behind a damaged record, whose stated
    length leads nowhere, the rest of its file is passed over. The files' pieces
    are written to the shared working folder once, compressed.
    """
    head = f"substring_index(value, '{BLANK_LINE}', 1)"
    has_head = f"value rlike '^(WARC/1[.])?[0-9]\r\n' AND octet_length({head}) < octet_length(value)"
    length = f"cast(nullif(regexp_extract({head}, '(?i)\r\ncontent-length:[ \t]*([0-9]+)', 1), '') AS long)"
    folder = workspace(spark, "archive_pieces")
    spark.read.option("lineSep", MARK).text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"), F.octet_length("value").alias("size"),
        F.expr(f"if({has_head}, octet_length({head}), null)").alias("head_size"),
        F.expr(f"if({has_head}, {length}, null)").alias("content_size"), "value",
    ).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)
    owned_folder = workspace(spark, "archive_records")
    # Nearly every piece is a whole record: only the others are listed.
    _true_records(pieces.drop("value")).filter("NOT (is_whole AND record = at)").write.parquet(owned_folder)
    others = spark.read.parquet(owned_folder)
    key = ["file", "part", "row"]
    parts = others.filter("record >= 0 AND at < record_end").select(*key, "record", "at")
    joined = (
        pieces.select(*key, "value").join(parts, key).groupBy("file", "record")
        .agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
        .select(F.expr(f"array_join(transform(parts, p -> p.value), '{MARK}')").alias("value"))
    )
    whole = pieces.select(*key, "value").join(others.select(*key), key, "left_anti").select("value")
    return _parsed(whole.union(joined))


def _parsed(records: DataFrame) -> DataFrame:
    def field(name: str, text: str = "head") -> Column:
        return F.expr(f"nullif(regexp_extract({text}, '(?i)\r\n{name}:[ \t]*([^\r\n]*)', 1), '')")

    def record_id(name: str) -> Column:
        bare = F.regexp_replace(field(name), "^<(urn:id:)?|>$", "")
        return F.when(field(name).startswith("<urn:id:"), F.url_decode(F.nullif(bare, F.lit("")))).otherwise(bare)

    is_http = "lower(coalesce(content_type, '')) LIKE 'application/http%'"
    after_head = "substring(cast({0} AS binary), octet_length({1}) + 5, {2})"
    return (
        records.withColumn("head", F.expr(f"substring_index(value, '{BLANK_LINE}', 1)"))
        .withColumn("size", field("content-length").cast("int"))
        .withColumn("content_type", field("content-type"))
        .withColumn("content", F.expr(f"cast({after_head.format('value', 'head', 'size')} AS string)"))
        .withColumn("http", F.expr(f"if({is_http}, substring_index(content, '{BLANK_LINE}', 1), null)"))
        .select(
            record_id("warc-record-id").alias("record_id"),
            field("warc-type").alias("record_type"),
            field("warc-target-uri").alias("target_uri"),
            record_id("warc-refers-to").alias("refers_to"),
            F.regexp_replace(field("warc-payload-digest"), "^sha1:", "").alias("payload_digest"),
            F.coalesce(field("content-length", "http").cast("long"), F.col("size").cast("long")).alias("payload_bytes"),
            F.expr(
                f"if(http IS NULL, cast(content AS binary), {after_head.format('content', 'http', 'size')})"
            ).alias("payload"),
        )
    )
