"""Connected components of a link table, computed by alternating star contractions in Spark."""

from pyspark.sql import DataFrame, functions as F

from fleetlens.plans.storage import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id reaches, from undirected links (`a`, `b`: long).

    Returns `id` and `component`, without ids that have no link to another one. Each step
    replaces links by links to smaller ids and is written out, so lost executors only repeat
    one step. Steps grow with the logarithm of the longest path.
    """
    spark = links.sparkSession
    root = run_dir(spark, "components")

    def stored(edges: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        edges.where("a != b").distinct().write.parquet(f"{root}/{step}")
        out = spark.read.parquet(f"{root}/{step}")
        return out, tuple(out.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def to_smallest(edges: DataFrame, only_larger: bool) -> DataFrame:
        """Link every neighbour of a node (or only the larger ones) to the smallest of them and the node."""
        least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        out = edges.join(least, "a")
        if only_larger:
            return out.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        return out.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)

    larger = F.greatest("a", "b").alias("a")
    edges, state = stored(links.select(larger, F.least("a", "b").alias("b")), 0)
    step = 0
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = to_smallest(both, only_larger=True)
        step += 1
        new, _ = stored(large.select(larger, F.least("a", "b").alias("b")), step)
        step += 1
        new, after = stored(to_smallest(new, only_larger=False), step)
        if after == state:
            found = new.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return found.union(new.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        edges, state = new, after
