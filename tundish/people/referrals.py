"""Referral trees covering direct and indirect referrals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tundish.operators.graphs import resolve_roots_and_subtree_sums
from tundish.operators.grouping import aggregate_by_id, union_all


def build_referral_trees(referrals: DataFrame, journeys: DataFrame) -> DataFrame:
    """Return every referrer and invitee with their parent, root, depth and descendant counts.

    A visitor's parent is their earliest referrer. The root, depth and counts are null for visitors
    whose referral chain reaches a cycle.
    """
    invitations = referrals.filter(F.col("referrer_id") != F.col("visitor_id"))
    invitation = F.struct("invited_at", "referral_id", "referrer_id").alias(
        "invitation"
    )
    node = F.col("visitor_id").alias("node")
    parents = aggregate_by_id(
        union_all(
            [
                invitations.select(node, invitation),
                invitations.select(F.col("referrer_id").alias("node")),
            ]
        ),
        ["node"],
        F.min("invitation")["referrer_id"].alias("parent"),
    )
    payers = (
        journeys.filter("converted_paid")
        .select(node, F.lit(1).alias("is_payer"))
        .distinct()
    )
    nodes = (
        parents.join(payers, "node", "left")
        .fillna(0, "is_payer")
        .withColumns(
            {"size": F.lit(1).cast("long"), "payers": F.col("is_payer").cast("long")}
        )
    )
    return resolve_roots_and_subtree_sums(nodes, ["size", "payers"]).select(
        F.col("node").alias("visitor_id"),
        F.col("parent").alias("parent_id"),
        F.col("root").alias("root_id"),
        "depth",
        (F.col("size") - 1).alias("n_descendants"),
        (F.col("payers") - F.col("is_payer")).alias("n_paying_descendants"),
    )
