"""Mixing sources to target weights by Pareto order sampling, in DataFrame operations only.

Each source has a target size in words, so its documents are wanted target / size times each.
The whole part of that multiplicity is certain: every document is copied so often. For the rest,
documents are ranked by their random odds divided by the odds of their inclusion probability, and
the first ones are taken until the source has its target. Documents longer than their source's mean
are settled first; the shorter ones then make up what the long ones missed or exceeded, which
keeps each source within about half a mean document of its target. The random numbers are hashes
of doc_id, so reruns agree.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fleetlens.plans.storage import run_dir

#: Weights of the sources in order of their names (NULL last), repeating.
WEIGHTS = (5, 2, 1)
#: A source is used at most so many times over.
MOST_COPIES = 3
#: Ranks are cut into so many ranges, to find each source's last document without sorting all.
RANGES = 1 << 13


def word_count(text: Column) -> Column:
    """Words between ASCII spaces; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Target size of each source, from (source, source_size).

    All sizes together are shared by weight. No target exceeds `MOST_COPIES` times its source;
    what is above goes to the others by weight, again and again until none is above. The
    sources that end at that limit are those with the smallest limit per unit of weight, so
    one pass in that order finds them.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    ordered = Window.orderBy("limit_per_weight", F.col("source").isNull(), "source")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    rest = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.withColumn("weight", F.element_at(
            F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("limit", MOST_COPIES * F.col("source_size"))
        .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()))
        # What each unit of weight gets if exactly the sources before this one are at their limit.
        .withColumn("share", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0)))
                    / F.sum("weight").over(rest))
        .withColumn("free", F.col("share") <= F.col("limit_per_weight"))
        .withColumn("level", F.min(F.when(F.col("free"), F.struct("limit_per_weight", "share"))).over(Window.partitionBy()))
        .withColumn("target", F.coalesce(F.least(F.col("weight") * F.col("level.share"), F.col("limit")), F.col("limit"))
                    .cast("double"))
        .select("source", "source_size", "target")
    )


def _cutoffs(ranked: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each source the rank of the last document to take, and the words taken.

    `ranked` has source, rank (0 to 1) and size; `wanted` has source and wanted (words). Only the
    sums of rank ranges and the documents of one range per source are put in order. The last
    document is taken if that comes nearer to what is wanted. Sources without a document to take
    have no row.
    """
    wanted = wanted.select(F.col("source").alias("key"), "wanted")
    in_order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranked.groupBy("source", F.floor(F.col("rank") * RANGES).alias("range")).agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
        .join(wanted, F.col("source").eqNullSafe(F.col("key"))).where("before <= wanted")
        .groupBy("source").agg(F.max(F.struct("range", "before", "wanted")).alias("last"))
        .select(F.col("source").alias("last_source"), "last.*")
    )
    by_rank = Window.partitionBy("source").orderBy("rank")
    return (
        ranked.join(ranges, F.col("source").eqNullSafe(F.col("last_source"))
                    & (F.floor(F.col("rank") * RANGES) == F.col("range")))
        .withColumn("before", F.col("before") + F.sum("size").over(by_rank) - F.col("size"))
        .withColumn("take", F.col("before") + F.col("size") / 2 <= F.col("wanted"))
        .groupBy("source").agg(
            F.coalesce(F.max(F.when(F.col("take"), F.col("rank"))), F.min("range") / F.lit(float(RANGES))).alias("cutoff"),
            F.coalesce(F.max(F.when(F.col("take"), F.col("before") + F.col("size"))), F.min("before")).alias("taken"),
        )
    )


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document, one row per input row.

    Returns `document` (struct of the input's columns), size, source_size (words, long), target
    (double) and copies (long). Texts without words have size 0 and are ranked like any other.
    Rows without a source form a source of their own. Rows with equal doc_id are ranked alike.
    """
    spark = documents.sparkSession
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "document.doc_id"), 11) + 0.5) / float(1 << 53)
    sized = documents.select(F.struct("*").alias("document")).select(
        "document", F.col("document.source").alias("source"), word_count(F.col("document.text")).alias("size"),
        random.alias("random"),
    )
    path = f"{run_dir(spark, 'source_mixing')}/sizes"
    sized.select("source", "size", "random").write.parquet(path)
    sizes = spark.read.parquet(path)

    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    plan_path = f"{run_dir(spark, 'source_mixing')}/plan"
    source_targets(totals, weights).join(
        totals.select(F.col("source").alias("key"), "mean_size"), F.col("source").eqNullSafe(F.col("key"))
    ).select(
        F.col("source").alias("plan_source"), "source_size", "target", "mean_size",
        F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).alias("certain"),
        F.coalesce(F.try_divide("target", "source_size") % 1, F.lit(0.0)).alias("inclusion"),
    ).write.parquet(plan_path)
    plan = spark.read.parquet(plan_path)  # one row per source

    # Random odds over inclusion odds, brought to the range from 0 to 1.
    ratio = (F.col("random") * (1 - F.col("inclusion"))) / ((1 - F.col("random")) * F.col("inclusion"))
    rank = F.when(F.col("inclusion") > 0, ratio / (1 + ratio))

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).withColumns(
            {"rank": rank, "long": F.col("size") > F.col("mean_size")}
        )

    rows = ranked(sizes).where("rank is not null").select("source", "rank", "size", "long", "inclusion")
    long = rows.where("long")
    long_cut = _cutoffs(long, long.groupBy("source").agg((F.sum("size") * F.first("inclusion")).alias("wanted")))
    cut_path = f"{run_dir(spark, 'source_mixing')}/cutoffs"
    long_cut.select(F.col("source").alias("cut_source"), F.col("cutoff").alias("long_cutoff"), "taken").write.parquet(cut_path)
    long_cut = spark.read.parquet(cut_path)
    left = plan.join(long_cut, F.col("plan_source").eqNullSafe(F.col("cut_source")), "left").select(
        F.col("plan_source").alias("source"), "long_cutoff",
        (F.col("source_size") * F.col("inclusion") - F.coalesce("taken", F.lit(0))).alias("wanted"),
    )
    cuts = left.join(
        _cutoffs(rows.where("not long"), left).select(F.col("source").alias("short_source"), F.col("cutoff").alias("short_cutoff")),
        F.col("source").eqNullSafe(F.col("short_source")), "left",
    ).select(F.col("source").alias("cut_source"), "long_cutoff", "short_cutoff")
    # Like the plan, one row per source once it is written, so Spark sends it to the documents.
    last_path = f"{run_dir(spark, 'source_mixing')}/last"
    cuts.write.parquet(last_path)
    cuts = spark.read.parquet(last_path)

    cutoff = F.when(F.col("long"), F.col("long_cutoff")).otherwise(F.col("short_cutoff"))
    extra = F.coalesce((F.col("rank") <= cutoff).cast("long"), F.lit(0))
    return ranked(sized).join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        "document", "size", "source_size", "target", (F.col("certain") + extra).alias("copies")
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document of the `documents` table the mix takes.

    Returns doc_id, size, source_size, target (of the document's source) and taken (words,
    repeats counted).
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source")
    return mix(documents).select(
        "document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def take_mix(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """The rows of `documents`, each as often as the mix takes it."""
    mixed = mix(documents).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
