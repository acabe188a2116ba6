"""WARC archives of web pages, and audits of their replicas.

An audit hashes each record, then ranges of offsets: 64 KiB of a file, sixteen
of those, and so on up to the whole file. Two replicas whose file hashes agree
are equal. Where they differ, only the branches that differ are followed down,
level by level, to the records that are damaged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.llm.tables import saved

VERSION = "WARC/1.1\r\n"
# What records of any version 1 begin with, such as the 1.0 of public crawls.
RECORD_START = "WARC/1."
RECORD_END = "\r\n\r\n"
RANGE_BITS, FAN_BITS = 16, 4


def warc_record(url: Column, body: Column, identity: Column, date: str) -> Column:
    """A resource record. Null urls and bodies count as empty."""
    key = F.md5(F.coalesce(identity.cast("string"), F.lit("")).cast("binary"))
    uuid = F.regexp_replace(key, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    body = F.coalesce(body, F.lit(""))
    return F.concat(
        F.lit(f"{VERSION}WARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), uuid,
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce(url, F.lit("")), "[\r\n]", ""),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
        F.lit(RECORD_END), body,
    )


def write_warc(pages: DataFrame, path: str, files: int, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` as ``files`` gzipped WARC files, in folders ``file=N``.

    A page's file follows from its id and url, and pages lie in order of these
    and their text, so equal tables give equal files. Other columns are left out.
    """
    order = ("page_id", "url", "html")
    record = warc_record(F.col("url"), F.col("html"), F.col("page_id"), date)
    file = F.pmod(F.xxhash64("page_id", "url"), F.lit(files)).cast("int").alias("file")
    rows = pages.select(file, *order).repartition(files, "file").sortWithinPartitions("file", *order)
    rows.select("file", record.alias("value")).write.partitionBy("file").option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def read_pieces(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """``value, file``: the content of a folder of WARC files, cut at a separator. An
    archive of no pages has no files, so no rows."""
    pieces = spark.read.option("lineSep", separator).text(path)
    return pieces if "file" in pieces.columns else pieces.withColumn("file", F.lit(None).cast("int"))


def record_hashes(spark: SparkSession, path: str) -> DataFrame:
    """``file, begin, digest``: the hash of each record of a folder of WARC files, by its offset.

    Offsets are those of the uncompressed content. A gzipped file is read by
    one task, a plain one in splits. Records of WARC 1.0 and 1.1 are told apart. A body
    that names such a version is hashed in two pieces, which changes nothing for a comparison.
    """
    lines = read_pieces(spark, path, RECORD_START)
    hashed = lines.select(
        "file",
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        (F.octet_length("value") + len(RECORD_START)).cast("long").alias("size"),
        F.sha2(F.col("value").cast("binary"), 256).alias("digest"),
    )
    before = Window.partitionBy("file").orderBy("split", "place").rowsBetween(Window.unboundedPreceding, -1)
    # A piece lacks the start that it was cut at, and nothing stands before a file's first record.
    placed = hashed.select("file", "size", F.sum("size").over(before).alias("before"), "digest")
    pieces = placed.where((F.col("size") > len(RECORD_START)) | F.col("before").isNotNull())
    return pieces.select("file", F.coalesce(F.col("before") - len(RECORD_START), F.lit(0)).alias("begin"), "digest")


def grown(tree: list[DataFrame], height: int) -> list[DataFrame]:
    """The same tree with levels of wider ranges on top, until it has ``height`` levels."""
    levels = [*tree]
    while len(levels) < height:
        bits = RANGE_BITS + FAN_BITS * (len(levels) - 1)
        begin = F.shiftleft(F.shiftright("begin", bits), bits).alias("begin")
        children = F.array_sort(F.collect_list(F.concat_ws(":", F.lpad("begin", 20, "0"), "digest")))
        level = levels[-1].withColumn("range", begin).groupBy("file", "range").agg(F.sha2(F.array_join(children, ","), 256).alias("digest"))
        levels.append(saved(level.withColumnRenamed("range", "begin"), "range-hashes"))
    return levels


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """The levels of a tree over ``file, begin, digest``, records first.

    A node above the records has the offset its range begins at, and the hash
    of its children's offsets and hashes in order. The last level has one node per file.
    """
    records = saved(records, "record-hashes")
    longest = records.agg(F.max("begin")).first()[0] or 0
    height = 2
    while longest >> (RANGE_BITS + FAN_BITS * (height - 2)):
        height += 1
    return grown([records], height)


def damaged_records(original: list[DataFrame], replica: list[DataFrame]) -> DataFrame:
    """``file, begin, expected, found``: the records in which two trees differ.

    ``expected`` is null for a record that only the replica has at that offset,
    and ``found`` for one that it lacks. Equal trees, and two empty ones, give no rows.
    The lower tree is grown to the height of the other, so that both tops have all files.
    """
    top = max(len(original), len(replica))
    original, replica = grown(original, top), grown(replica, top)
    suspects = None
    for depth in range(top - 1, -1, -1):
        a, b = original[depth], replica[depth]
        if suspects is not None:
            bits = RANGE_BITS + FAN_BITS * depth
            parent = F.shiftleft(F.shiftright("begin", bits), bits)
            a, b = (side.withColumn("parent", parent).join(suspects, ["file", "parent"], "left_semi") for side in (a, b))
        both = a.select("file", "begin", F.col("digest").alias("expected")).join(
            b.select("file", "begin", F.col("digest").alias("found")), ["file", "begin"], "full"
        )
        differing = both.where(~F.col("expected").eqNullSafe(F.col("found")))
        suspects = differing.select("file", F.col("begin").alias("parent"))
    return differing


def audit(spark: SparkSession, original: str, replica: str) -> DataFrame:
    """Damaged records of a replica, from the WARC folders of both."""
    return damaged_records(*(hash_tree(record_hashes(spark, path)) for path in (original, replica)))
