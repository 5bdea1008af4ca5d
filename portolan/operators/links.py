"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(members: DataFrame, node: str, token: str) -> DataFrame:
    """``node`` and ``group``, the smallest node that it reaches over shared tokens, for every node of
    ``members`` (``node``, ``token``).

    Each round gives every node the smallest group among all that share a token with it, then the
    group which that one has found itself, so the distance covered doubles. Groups are passed on
    through one row per token; the nodes of a common token never meet in pairs or in one task.
    """
    members = members.select(node, token).distinct().checkpoint()
    groups = members.select(node).distinct().withColumn("group", F.col(node)).checkpoint()
    while True:
        lowest = members.join(groups, node).groupBy(token).agg(F.min("group").alias("found"))
        near = members.join(lowest, token).groupBy(node).agg(F.min("found").alias("found"))
        # What any member of a group has found counts for the node that the group is named after.
        hooks = groups.join(near, node).groupBy("group").agg(F.min("found").alias("hook"))
        near = near.join(hooks.withColumnRenamed("group", node), node, "left").select(node, F.least("found", "hook").alias("found")).checkpoint()
        ahead = near.select(F.col(node).alias("found"), F.col("found").alias("next"))
        moved = groups.join(near, node).join(ahead, "found").select(node, F.col("next").alias("group"), (F.col("next") != F.col("group")).alias("moved")).checkpoint()
        groups = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return groups
