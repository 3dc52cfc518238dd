"""Which configuration features, transitions and permissions instances use together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.fleet import features_in_use
from fleetlens.plans.storage import run_dir

WORD = 64


def closed_sets(used: DataFrame, least: int) -> DataFrame:
    """Sets of two or more features that at least ``least`` instances use and that can't be extended.

    ``used`` has one row per instance (``url_id``) and ``feature``. A set is closed if no further
    feature is used by all of its instances. Sets with the same instances are thus reported once,
    as the largest of them, and nothing is lost: every other frequent set is a part of one.

    Features are numbered and an instance is a bit map of them, so the features common to a group
    of instances are a ``bit_and`` that is pre-aggregated in every task. Each round extends the sets
    of the last one by one feature and closes them. An extended set is kept only where its closure
    adds no feature numbered lower than the extending one, which reaches every set exactly once.
    Rounds are written to the shared folder; there are at most as many as features.
    """
    spark = used.sparkSession
    root = run_dir(spark, "feature_sets")
    used.select("url_id", "feature").write.parquet(f"{root}/used")
    used = spark.read.parquet(f"{root}/used")
    # One row per distinct feature that is frequent enough: names of settings, not data.
    frequent = used.groupBy("feature").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    frequent.select("feature", (F.row_number().over(Window.orderBy("n", "feature")) - 1).alias("item")).write.parquet(f"{root}/features")
    features = spark.read.parquet(f"{root}/features")
    size = features.count()
    words = [f"word{k}" for k in range(-(-size // WORD) or 1)]
    common = F.filter(F.sequence(F.lit(0), F.lit(max(size - 1, 0))), lambda i: F.getbit(
        F.get(F.array(*words), F.floor(i / WORD).cast("int")), i % WORD) == 1)

    bits = [F.bit_or(F.when(F.floor(F.col("item") / WORD) == k, F.expr(f"shiftleft(1L, item % {WORD})")).otherwise(F.lit(0).cast("bigint"))).alias(w)
            for k, w in enumerate(words)]
    instances = used.join(features, "feature").groupBy("url_id").agg(*bits).groupBy(*words).agg(F.count("*").alias("n"))
    everywhere = instances.agg(*(F.bit_and(w).alias(w) for w in words)).select(common.alias("closed")).first()["closed"]
    columns = ["closed", "item", "items", "n", *words]
    rounds = [f"{root}/round=0"]
    instances.select("n", *words, common.alias("items")).withColumn("closed", F.array(*map(F.lit, everywhere)).cast("array<int>")).withColumn(
        "item", F.lit(-1)).select(columns).write.parquet(rounds[0])
    while not (members := spark.read.parquet(rounds[-1])).isEmpty():
        longer = members.withColumn("item", F.explode(F.filter(
            F.array_except("items", "closed"), lambda i: i > F.col("item"))))
        below = lambda items: F.filter(items, lambda i: i < F.col("item"))
        kept = longer.groupBy("closed", "item").agg(F.sum("n").alias("total"), *(F.bit_and(w).alias(w) for w in words)).where(
            F.col("total") >= least).select("closed", "item", common.alias("closure")).where(below("closure") == below("closed"))
        rounds.append(f"{root}/round={len(rounds)}")
        longer.join(kept, ["closed", "item"]).withColumn("closed", F.col("closure")).select(columns).write.parquet(rounds[-1])

    sets = spark.read.parquet(*rounds).groupBy("closed").agg(F.sum("n").alias("instances")).where(F.size("closed") > 1)
    return sets.select("closed", "instances", F.explode("closed").alias("item")).join(features, "item").groupBy(
        "closed", "instances").agg(F.array_sort(F.collect_list("feature")).alias("features")).select("features", "instances")


def feature_sets(snapshots: DataFrame, urls: DataFrame, least: int = 3) -> DataFrame:
    """Closed sets of features that at least ``least`` instances use, by their latest profiles.

    Features are those of ``instance_features`` and the permissions that some user holds. Returns
    features (in ascending order) and instances (how many use all of them).
    """
    return closed_sets(features_in_use(snapshots, urls, ("transitions.", "permission.")), least)
