"""Reconcile the member roster with the sales table and resolve the lineage of reissued member numbers.

A ``roster`` has one row per ``member_no``, as returned by :func:`loadbay.operators.snapshots.get_latest_records`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.values import total
from loadbay.operators.joins import fits_broadcast, salted_join
from loadbay.session import materialize


def reconcile_roster_with_sales(roster: DataFrame, sales: DataFrame) -> DataFrame:
    """Return member numbers that are missing from the roster, have no sales, or have sales outside their roster club.

    Sales are aggregated to one row per member before the join. A member has sales under another club if and only if
    their minimum or maximum club number differs from the roster's.
    """
    member_sales = (
        sales.where(F.col("memberno").isNotNull())
        .groupBy(F.col("memberno").alias("member_no"))
        .agg(
            F.count("*").alias("trans_rows"),
            F.max("transactiondate").alias("last_date"),
            F.min("clubno").alias("least_club"),
            F.max("clubno").alias("greatest_club"),
        )
    )
    roster_club = F.col("club_no")
    finding = (
        F.when(roster_club.isNull(), "not_in_roster")
        .when(F.col("trans_rows").isNull(), "no_transactions")
        .when(
            (F.col("least_club") != roster_club)
            | (F.col("greatest_club") != roster_club),
            "other_club",
        )
    )
    return (
        roster.join(member_sales, "member_no", "full")
        .select(
            "member_no",
            finding.alias("finding"),
            roster_club.alias("roster_club"),
            "trans_rows",
            "last_date",
        )
        .dropna(subset="finding")
        .fillna(0, "trans_rows")
    )


def resolve_member_lineage(roster: DataFrame) -> DataFrame:
    """Follow each member's ``prior_member_no`` links back to the original number; ``endless`` flags cycles.

    Uses pointer jumping, which doubles the distance covered per iteration: a chain of a million links takes twenty
    iterations. While an acyclic chain is unresolved, each iteration resolves at least the remaining member closest to
    its root. Once an iteration resolves no members, all remaining ones are therefore in a cycle or lead into one.
    """
    members = materialize(
        roster.select("member_no", F.col("prior_member_no").alias("target"))
    )
    candidate_links = members.where(F.col("target") != "")
    valid_targets = (
        candidate_links.select("target")
        .distinct()
        .join(members.selectExpr("member_no AS target"), "target", "left_semi")
    )
    can_broadcast = fits_broadcast(
        candidate_links.selectExpr(
            "*", "target AS next_target", "0 AS hops", "false AS finished"
        )
    )

    def join_on_target(df: DataFrame, targets: DataFrame, how: str) -> DataFrame:
        """Broadcast or salt the join. No lookup has more rows than ``candidate_links``, so one size check covers all."""
        return (
            df.join(F.broadcast(targets), "target", how)
            if can_broadcast
            else salted_join(df, targets, ["target"], how)
        )

    links = join_on_target(candidate_links, valid_targets, "left_semi")
    links = materialize(
        links.selectExpr("member_no", "target", "1L AS hops", "false AS finished")
    )
    unresolved_count = links.count()
    prev_unresolved_count = None
    while 0 < unresolved_count != prev_unresolved_count:
        next_links = links.toDF("target", "next_target", "next_hops", "next_finished")
        updated_links = join_on_target(links, next_links, "left").selectExpr(
            "member_no",
            "coalesce(next_target, target) AS target",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_finished, true) AS finished",
        )
        links = materialize(updated_links)
        unresolved_count, prev_unresolved_count = (
            links.where("NOT finished").count(),
            unresolved_count,
        )
    has_cycle = F.col("finished").eqNullSafe(False)
    return (
        members.select("member_no")
        .join(links, "member_no", "left")
        .select(
            "member_no",
            F.when(~has_cycle, F.coalesce("target", "member_no")).alias(
                "original_member_no"
            ),
            F.when(~has_cycle, F.coalesce("hops", F.lit(0)).cast("int")).alias("hops"),
            has_cycle.alias("endless"),
        )
    )


def sales_by_original_member(member_lineage: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate lifetime sales across each person's member numbers, given the output of :func:`resolve_member_lineage`.

    A member number that is missing from the roster, or whose lineage has a cycle, is treated as its own original.
    """
    member_sales = (
        sales.where(F.col("memberno").isNotNull())
        .groupBy(F.col("memberno").alias("member_no"))
        .agg(
            F.count("*").alias("rows"),
            F.sum("adminfee").alias("fee"),
            F.min("transactiondate").alias("first_date"),
            F.max("transactiondate").alias("last_date"),
        )
    )
    return (
        member_sales.join(member_lineage.where(F.col("hops") > 0), "member_no", "left")
        .groupBy(
            F.coalesce("original_member_no", "member_no").alias("original_member_no")
        )
        .agg(
            F.count("*").alias("numbers_used"),
            F.sum("rows").alias("row_count"),
            total("fee").alias("fee_total"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
