"""Connected components of a link table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the folder that ``spark.checkpoint.dir`` names; a session without one gets a folder in its warehouse."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir") or f"{warehouse}/_checkpoints")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that occurs in ``links(a, b)``.

    ``component`` is the smallest node that can be reached.  Alternates two
    rewiring steps that keep connectivity: every node first passes its larger
    neighbours to its smallest one, then its smaller ones.  Links shrink to
    stars around the smallest nodes in a number of steps that grows with the
    logarithm of the longest chain.  Each step is one aggregation and one join
    on the node, cut off by a checkpoint; links with a NULL end are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = links.union(links.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        links = both.where("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        least = links.groupBy("v").agg(F.min("u").alias("m"))
        links = (
            links.join(least, "v")
            .select(F.explode(F.array(F.struct(F.col("u").alias("v"), F.col("m").alias("u")), F.struct("v", F.col("m").alias("u")))).alias("link"))
            .select("link.*")
            .where("u < v")
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("u").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("v").alias("node"), F.col("u").alias("component")).union(roots)
