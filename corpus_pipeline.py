"""From raw documents to a token table: filter, de-duplicate, decontaminate, mix, encode.

    from pyspark.sql import SparkSession
    import corpus_pipeline

    spark = SparkSession.builder.config("spark.checkpoint.dir", "hdfs:///shared").getOrCreate()
    corpus_pipeline.run(spark, "s3://bucket/corpus").show()

Each stage takes the session, the documents that the stage before it kept and the folder of
tables. It returns the documents it keeps, and the last stage returns their tokens.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.decontamination import drop_contaminated
from fleetlens.llm.near_duplicates import keep_one_of_each
from fleetlens.llm.quality_rules import keep_good
from fleetlens.llm.source_mixing import take_mix
from fleetlens.llm.token_table import tokenise
from fleetlens.plans.storage import run_dir

STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("source mixing", take_mix),
    ("token table", tokenise),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the `documents` table; each stage's result is written and read again."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    root = run_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, documents, tables).write.parquet(f"{root}/{k}")
        documents = spark.read.parquet(f"{root}/{k}")
    return documents
