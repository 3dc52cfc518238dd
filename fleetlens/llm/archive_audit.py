"""Fixity audit of web archives: find damaged records by comparing hash trees of two replicas.

An archive file's records are hashed with SHA-256. A tree stands over the file's offsets: a leaf
covers `LEAF_BYTES` bytes and hashes the records that start there, in order; each node above
covers `FAN_OUT` neighbours. Because nodes cover fixed offset ranges, a damaged, lost or added
record changes only the nodes above it. The audit compares the roots and goes down only where two
nodes differ. A lost record may also shift all that follow it in its file, so the records under
differing leaves are matched by their ids and hashes, not by their places.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlens.plans.storage import run_dir

LEAF_BYTES, FAN_OUT, LEVELS = 1 << 16, 16, 5


def warc_records(pages: DataFrame, pages_per_file: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Lay out `pages` (page_id, url, html) as WARC resource records in files of bounded length.

    Returns file (long), offset (long), record_id (long) and record (binary: header, body and
    the two closing line breaks). NULL urls and bodies are empty; rows without page_id are left
    out, as a record needs an identifier. `date` is when the pages were captured.
    """
    body = F.coalesce("html", F.lit(""))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return place_records(
        pages.where("page_id is not null").select(
            F.floor(F.col("page_id") / pages_per_file).alias("file"), F.col("page_id").cast("long").alias("record_id"),
            F.concat(header, body, F.lit("\r\n\r\n")).cast("binary").alias("record"))
    )


def place_records(records: DataFrame) -> DataFrame:
    """Give the records (file, record_id, record) of each file their offsets, one after the other."""
    order = Window.partitionBy("file").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("digest", F.sha2("record", 256)).withColumn(
        "offset", F.coalesce(F.sum(F.octet_length("record")).over(order), F.lit(0))).select("file", "offset", "record_id", "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """file, offset, record_id and SHA-256 of each record; a NULL record hashes as empty."""
    content = F.coalesce("record", F.lit(b""))
    return records.select("file", F.col("offset").cast("long"), "record_id", F.sha2(content, 256).alias("hash"))


def _digest_of(order: str) -> Column:
    """SHA-256 over the children's places and hashes, in order of place."""
    return F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct(order, "hash")))).cast("binary"), 256)


def leaf_hashes(hashes: DataFrame) -> DataFrame:
    """The trees' leaves: file, node (number of the offset range) and hash."""
    leaf = F.floor(F.col("offset") / LEAF_BYTES)
    return hashes.groupBy("file", leaf.alias("node")).agg(_digest_of("offset").alias("hash"))


def _above(level: int) -> Column:
    """The parent of a node on `level`; the last level has one root, however long the file is."""
    return F.floor(F.col("node") / FAN_OUT) if level < LEVELS - 1 else F.lit(0).cast("long")


def parent_hashes(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes above those of `level`, in the same form."""
    parents = nodes.withColumn("above", _above(level)).groupBy("file", "above").agg(_digest_of("node").alias("hash"))
    return parents.withColumnRenamed("above", "node")


def differing_records(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that are not the same in both replicas (file, offset, record_id, record).

    Returns file, record_id, offset, replica_offset and problem: `changed`, `missing` (not in the
    replica) or `added` (only there). A record that only stands at another offset is not reported. A
    file that one side lacks differs in all its records. Of records with equal ids, as many are
    matched as are equal. Equal replicas, empty ones included, give no rows.
    """
    spark = records.sparkSession
    root = run_dir(spark, "archive_audit")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    sides = []
    for name, rows in (("own", records), ("replica", replica)):
        hashes = stored(record_hashes(rows), f"{name}_records")
        levels = [stored(leaf_hashes(hashes), f"{name}_0")]
        for level in range(LEVELS):
            levels.append(stored(parent_hashes(levels[-1], level), f"{name}_{level + 1}"))
        sides.append((hashes, levels))
    (own, own_levels), (other, other_levels) = sides

    def differing(a: DataFrame, b: DataFrame) -> DataFrame:
        b = b.select("file", "node", F.col("hash").alias("other_hash"))
        return a.join(b, ["file", "node"], "full").where("not hash <=> other_hash").select("file", "node")

    below = differing(own_levels[-1], other_levels[-1])
    for level in reversed(range(LEVELS)):
        parents = below.select("file", F.col("node").alias("above"))
        under = lambda rows: rows.withColumn("above", _above(level)).join(parents, ["file", "above"], "left_semi")
        below = stored(differing(under(own_levels[level]), under(other_levels[level])), f"differing_{level}")
    leaf = F.floor(F.col("offset") / LEAF_BYTES)
    within = lambda rows: rows.withColumn("node", leaf).join(below, ["file", "node"], "left_semi").drop("node")

    def numbered(rows: DataFrame, *keys: str) -> DataFrame:
        """The rows, with those of equal keys counted by offset. NULL ids are equal too."""
        return rows.withColumn("copy", F.row_number().over(Window.partitionBy(*keys).orderBy("offset")))

    # Equal records cancel out, wherever they stand; what is left is paired by record_id.
    sides = [numbered(within(rows), "file", "record_id", "hash") for rows in (own, other)]
    same = lambda a, b: (a["file"].eqNullSafe(b["file"])) & (a["record_id"].eqNullSafe(b["record_id"])) & (a["copy"] == b["copy"])
    left = [numbered(a.join(b, same(a, b) & (a["hash"] == b["hash"]), "left_anti"), "file", "record_id") for a, b in (sides, sides[::-1])]
    mine, theirs = left[0].alias("a"), left[1].alias("b")
    paired = F.expr("a.file <=> b.file and a.record_id <=> b.record_id and a.copy = b.copy")
    return mine.join(theirs, paired, "full").select(
        F.coalesce("a.file", "b.file").alias("file"), F.coalesce("a.record_id", "b.record_id").alias("record_id"), "a.offset",
        F.col("b.offset").alias("replica_offset"),
        F.when(F.col("b.hash").isNull(), "missing").when(F.col("a.hash").isNull(), "added").otherwise("changed").alias("problem"))
