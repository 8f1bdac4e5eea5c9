"""Sales reports. Skewed club, agent and member keys are handled by partial aggregation before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.dates import month_key
from loadbay.functions.values import total
from loadbay.operators.joins import SKEWED_BUCKET_FACTOR, KEY_BUCKETS
from loadbay.specs.sales import FLAG_COLUMNS

OFFICE_LEVELS = ("month", "clubno", "salesregion", "officeno")
LATEST_COLUMNS = ("transtype", "clubno", "agentid", "arindicator")
SORTED_ROWS_PER_TASK = 500_000


def compute_monthly_totals(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows, timestamped rows and exact distinct members, and sum fees, per month and ``group_cols``."""
    return sales.groupBy(_month(), *group_cols).agg(
        F.count("*").alias("row_count"),
        F.count("extract_t").alias("stamped_rows"),
        F.count_distinct("memberno").alias("members"),
        total("adminfee").alias("fee_total"),
    )


def monthly_summary(sales: DataFrame) -> DataFrame:
    """Build the summary stored alongside the base table: one row per month, club and transaction type."""
    return compute_monthly_totals(sales, "clubno", "transtype").drop("stamped_rows")


def compute_office_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales by month, club, sales region and office; ``depth`` is the number of grouping columns.

    A plain rollup with a distinct count would shuffle every sale once per depth. Instead, each member's offices are
    sorted and the member is counted only in the first office of each group. This makes member counts additive like the
    other measures, which are pre-aggregated by office. The grand total row is returned even for empty input.
    """
    office_totals = sales.groupBy(_month(), *OFFICE_LEVELS[1:]).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("transtype").rlike(r"(?i)\ANEW\z")).alias("new_rows"),
        F.sum("adminfee").alias("fee"),
    )
    depths = range(len(OFFICE_LEVELS) + 1)
    member_window = Window.partitionBy("memberno").orderBy(*OFFICE_LEVELS)
    first_changed_depth = F.when(F.row_number().over(member_window) == 1, 0)
    for depth, level in enumerate(OFFICE_LEVELS, start=1):
        first_changed_depth = first_changed_depth.when(
            ~F.lag(level).over(member_window).eqNullSafe(F.col(level)), depth
        )
    member_counts = (
        _offices_by_member(sales)
        .withColumn("first_from", first_changed_depth)
        .groupBy(*OFFICE_LEVELS)
        .agg(
            *(
                F.count_if(F.col("first_from") <= depth).alias(f"members_{depth}")
                for depth in depths
            )
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("row_count", "new_rows")]
    members_by_depth = F.array(
        *[F.coalesce(F.sum(f"members_{depth}"), F.lit(0)) for depth in depths]
    )
    row_depth = (len(OFFICE_LEVELS) - F.bit_count(F.grouping_id())).cast("int")
    zero_row = sales.sparkSession.range(0, 1, 1, 1).selectExpr(
        "0L AS row_count", "0L AS new_rows"
    )
    return (
        office_totals.unionByName(member_counts, allowMissingColumns=True)
        .unionByName(zero_row, allowMissingColumns=True)
        .rollup(*OFFICE_LEVELS)
        .agg(
            row_depth.alias("depth"),
            *sum_exprs,
            members_by_depth[row_depth].alias("members"),
            total("fee").alias("fee_total"),
        )
        .where((F.col("row_count") > 0) | (F.col("depth") == 0))
        .select(
            "depth", *OFFICE_LEVELS, "row_count", "new_rows", "members", "fee_total"
        )
    )


def _offices_by_member(sales: DataFrame) -> DataFrame:
    """Return the months and offices in which each member has sales, partitioned by member. May contain duplicates.

    Deduplication costs an extra shuffle, which is only worthwhile for skewed keys such as a placeholder member number.
    These are detected by counting sales in a fixed number of hash buckets, and reduced to one row per office and month.
    """
    member_offices = _filter_not_null(sales, "memberno").select(
        _month(), *OFFICE_LEVELS[1:], "memberno"
    )
    bucket = F.pmod(F.xxhash64("memberno"), F.lit(KEY_BUCKETS)).cast("int")
    bucket_sizes = dict(member_offices.groupBy(bucket).count().collect())
    row_count = sum(bucket_sizes.values())
    skew_threshold = min(
        SKEWED_BUCKET_FACTOR * row_count / KEY_BUCKETS,
        row_count / KEY_BUCKETS + SORTED_ROWS_PER_TASK,
    )
    is_skewed = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )
    num_partitions = max(
        int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        row_count // SORTED_ROWS_PER_TASK + 1,
    )
    return (
        member_offices.where(~is_skewed)
        .union(member_offices.where(is_skewed).distinct())
        .repartition(num_partitions, "memberno")
    )


def compute_flag_distribution(sales: DataFrame) -> DataFrame:
    """Count each flag's values per campaign and channel, pre-aggregating by flag combination before the unpivot."""
    group_cols = ["campaigncode", "agenttype"]
    flag_totals = sales.groupBy(*group_cols, *FLAG_COLUMNS).agg(
        F.count("*").alias("rows"), F.sum("adminfee").alias("fee")
    )
    is_yes = F.col("flag").isin("Y", "y")
    is_no = F.col("flag").isin("N", "n")
    row_count = F.col("rows")
    yes_rows, no_rows = (
        F.sum(F.when(condition, row_count).otherwise(0))
        for condition in (is_yes, is_no)
    )
    return (
        flag_totals.unpivot(
            [*group_cols, "rows", "fee"], list(FLAG_COLUMNS), "flag_name", "flag"
        )
        .groupBy(*group_cols, "flag_name")
        .agg(
            yes_rows.alias("yes_rows"),
            no_rows.alias("no_rows"),
            (F.sum(row_count) - yes_rows - no_rows).alias("other_rows"),
            F.try_divide(yes_rows, yes_rows + no_rows).alias("yes_share"),
            total(F.when(is_yes, F.col("fee"))).alias("yes_fee"),
        )
    )


def get_top_agents(sales: DataFrame, places: int = 5) -> DataFrame:
    """Return the top agents by total fees per month and club. Spark applies the limit per task before the final ranking."""
    rank_window = Window.partitionBy("month", "clubno").orderBy(
        F.desc("fee_total"), F.desc("row_count"), "agentid"
    )
    return (
        _filter_not_null(sales, "transactiondate", "clubno", "agentid")
        .groupBy(_month(), "clubno", "agentid")
        .agg(F.count("*").alias("row_count"), total("adminfee").alias("fee_total"))
        .select(
            "month",
            "clubno",
            F.row_number().over(rank_window).alias("place"),
            "agentid",
            "row_count",
            "fee_total",
        )
        .where(F.col("place") <= places)
    )


def summarize_members(sales: DataFrame) -> DataFrame:
    """Return one row per member with lifetime totals and the latest transaction.

    The latest transaction is selected with an aggregate, not a window: date descending, then values ascending, nulls last.
    """
    sort_cols = {
        "age": -F.unix_date("transactiondate"),
        **{name: F.col(name) for name in LATEST_COLUMNS},
    }
    sort_key = F.struct(
        *[
            part
            for name, value in sort_cols.items()
            for part in (value.isNull(), value.alias(name))
        ]
    )
    return (
        _filter_not_null(sales, "memberno")
        .groupBy("memberno")
        .agg(
            F.count("*").alias("row_count"),
            total("adminfee").alias("fee_total"),
            F.min("transactiondate").alias("first_date"),
            F.max("transactiondate").alias("last_date"),
            *[F.min(sort_key)[name].alias(name) for name in LATEST_COLUMNS],
        )
    )


def compute_office_tenures(sales: DataFrame) -> DataFrame:
    """Find each agent's contiguous periods with the same primary office. The window runs on one row per agent and day."""
    primary_office = F.min(F.struct(-F.col("count"), "officeno")).officeno
    daily_offices = (
        _filter_not_null(sales, "agentid", "officeno", "transactiondate")
        .groupBy("agentid", "transactiondate", "officeno")
        .count()
        .groupBy("agentid", "transactiondate")
        .agg(primary_office.alias("officeno"), F.sum("count").alias("rows"))
    )
    agent_window = Window.partitionBy("agentid").orderBy("transactiondate")
    return (
        daily_offices.withColumn(
            "moved", ~F.col("officeno").eqNullSafe(F.lag("officeno").over(agent_window))
        )
        .withColumn("spell_no", F.count_if("moved").over(agent_window).cast("int"))
        .groupBy("agentid", "spell_no", "officeno")
        .agg(
            F.min("transactiondate").alias("first_date"),
            F.max("transactiondate").alias("last_date"),
            F.count("*").alias("active_days"),
            F.sum("rows").alias("row_count"),
        )
    )


def _month() -> Column:
    return month_key("transactiondate").alias("month")


def _filter_not_null(sales: DataFrame, *column_names: str) -> DataFrame:
    """Drop rows with a null in any given column, like ``dropna`` but with predicate pushdown."""
    return sales.where(" AND ".join(f"{name} IS NOT NULL" for name in column_names))
