"""Customer identity resolution: customer ids linked by shared business keys.

Ids and normalised keys form a bipartite graph (an id is linked to every key its raw
versions carry); identities are its connected components. They are found by min-label
propagation: every round each key takes the smallest label of its ids, each id the
smallest label of its keys, and then each id jumps to its label's own label (pointer
jumping, which shortens long chains geometrically). Every step is a grouped minimum,
a partial aggregate, so hot keys and giant components cost one row per task before
each shuffle. Each round's labels are checkpointed to the shared folder, which keeps
the lineage (and the cost of recovering a lost executor) bounded by one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse import model
from tierhouse.functions import text
from tierhouse.session import shared_dir
from tierhouse.sources.tables import read_table


def identity_edges(customers: DataFrame) -> DataFrame:
    """Distinct (id, normalised key) links of the raw customer records."""
    return (
        customers.select("cst_id", text.identity_key("cst_key", model.ERP_CUSTOMER_PREFIX).alias("key"))
        .filter(F.col("cst_id").isNotNull() & F.col("key").isNotNull())
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's component in a node-key bipartite graph.

    ``nodes`` has column ``cst_id``; ``edges`` has ``cst_id`` and ``key``. Returns
    ``cst_id``, ``group_id``.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    edges = edges.checkpoint()
    labels = nodes.select("cst_id").distinct().withColumn("label", F.col("cst_id")).checkpoint()
    while True:
        key_label = edges.join(labels, "cst_id").groupBy("key").agg(F.min("label").alias("key_label"))
        via_keys = edges.join(key_label, "key").groupBy("cst_id").agg(F.min("key_label").alias("cand"))
        step = labels.join(via_keys, "cst_id", "left").select(
            "cst_id", F.least(F.col("label"), F.coalesce(F.col("cand"), F.col("label"))).alias("label")
        )
        parent = step.select(F.col("cst_id").alias("__p"), F.col("label").alias("__pl"))
        jumped = step.join(parent, step["label"] == parent["__p"], "left").select(
            "cst_id", F.least(F.col("label"), F.coalesce(F.col("__pl"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "__old"), "cst_id").filter(
            F.col("label") != F.col("__old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "group_id")


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Per customer id: its identity's smallest id and the number of ids in the identity.

    ERP ids link exactly the customer ids that already share their normalised key, so
    they can never join two groups; the grouping therefore needs only the CRM records.
    """
    nodes = customers.filter(F.col("cst_id").isNotNull()).select("cst_id")
    groups = connected_components(nodes, identity_edges(customers))
    sizes = groups.groupBy(F.col("group_id").alias("__g")).agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, groups["group_id"] == sizes["__g"]).select("cst_id", "group_id", "group_size")


def customer_identity_groups_from(spark: SparkSession, root: str) -> DataFrame:
    return customer_identity_groups(read_table(spark, root, "crm_cust_info"))
