"""Tests for sketch accuracy against exact results and model accuracy on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import ceil, isfinite, sqrt
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadbay import Dataset
from loadbay.operators.fee_model import FEATURES, estimate_fees
from loadbay.operators.volume_forecast import forecast_volumes
from loadbay.plans import sales
from tests.helpers import collect_rows


@pytest.fixture(scope="module", params=["edge", "sf0.1"])
def data_dir(request, datasets, data_root) -> str:
    return datasets.get(request.param) or str(data_root / request.param)


def read_sales(data_dir: str, *column_names: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/member_trans.parquet", columns=list(column_names)
    )
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def test_approx_distinct_members_is_within_five_percent(spark, data_dir):
    members = defaultdict(list)
    for day, club, member in read_sales(
        data_dir, "transactiondate", "clubno", "memberno"
    ):
        for period in (
            (f"{day.year:04d}{day.month:02d}", f"{day.year:04d}", "all") if day else ()
        ):
            members[club, period].append(member)
    result = sales.approx_distinct_members(spark, data_dir).collect()
    assert Counter((row.clubno, row.period) for row in result) == Counter(
        members.keys()
    )
    for row in result:
        group = members[row.clubno, row.period]
        exact_count = len(set(group) - {None})
        assert row.row_count == len(group)
        assert abs(row.members_estimate - exact_count) <= (
            max(2, 0.05 * exact_count) if exact_count else 0
        )


def test_approx_fee_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    fees_by_group = defaultdict(list)
    for club, trans_type, fee in read_sales(
        data_dir, "clubno", "transtype", "adminfee"
    ):
        if fee is not None:
            fees_by_group[club, trans_type].append(fee)
    result = sales.approx_fee_quantiles(spark, data_dir).collect()
    assert Counter((row.clubno, row.transtype) for row in result) == Counter(
        fees_by_group.keys()
    )
    for row in result:
        fees = sorted(fees_by_group[row.clubno, row.transtype])
        assert (row.fee_count, row.min_fee, row.max_fee) == (
            len(fees),
            fees[0],
            fees[-1],
        )
        assert row.p05 <= row.p50 <= row.p95 <= row.p99
        for quantile, fee in {
            0.05: row.p05,
            0.5: row.p50,
            0.95: row.p95,
            0.99: row.p99,
        }.items():
            assert fee in fees
            assert bisect_left(fees, fee) <= (quantile + 0.005) * len(fees) + 1
            assert bisect_right(fees, fee) >= (quantile - 0.005) * len(fees) - 1


def test_finds_all_heavy_hitters_with_counts_within_tolerance(spark, data_dir):
    columns = ("memberno", "agentid", "officeno", "campaigncode")
    rows = read_sales(data_dir, *columns)
    exact_counts = Counter(
        pair
        for row in rows
        for pair in zip(columns, row, strict=True)
        if pair[1] is not None
    )
    result = {
        (row.column_name, row.key_value): row
        for row in sales.approx_dominant_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= result.keys()
    for key, row in result.items():
        assert exact_counts[key] >= 0.005 * len(rows)
        assert abs(row.rows_estimate - exact_counts[key]) <= ceil(0.002 * len(rows))
        assert row.total_rows == len(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline_on_held_out_months(
    spark, data_root, scale
):
    data_dir = str(data_root / scale)
    rows = read_sales(data_dir, "clubno", "transactiondate")
    counts = Counter((club, day.year * 100 + day.month) for club, day in rows if day)
    clubs = {
        club for club, month in counts if club is not None and 202301 <= month <= 202508
    }
    result = sales.month_volume_forecast(spark, data_dir).collect()
    assert sorted(row[:4] for row in result) == sorted(
        (club, str(month), counts[club, month], counts[club, month - 100])
        for club in clubs
        for month in (202509, 202510, 202511)
    )
    assert all(isfinite(row.expected_rows) and row.expected_rows >= 0 for row in result)
    total_abs_error = sum(abs(row.expected_rows - row.actual_rows) for row in result)
    assert total_abs_error < sum(
        abs(row.year_ago_rows - row.actual_rows) for row in result
    )
    assert total_abs_error < 1.25 * sum(sqrt(row.actual_rows) for row in result)


def test_fee_model_mae_is_under_half_of_type_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    splits = defaultdict(list)
    for day, fee, *features in read_sales(
        data_dir, "transactiondate", "adminfee", *FEATURES
    ):
        split = (
            "missing"
            if fee is None
            else day and ("train" if day < sales.FEE_TEST_FROM else "test")
        )
        splits[split].append((tuple(features), fee and float(fee)))
    result = {
        row[: len(FEATURES)]: row
        for row in sales.missing_fee_estimate(spark, data_dir).collect()
    }
    assert result.keys() == {
        features for rows in splits.values() for features, _ in rows
    }
    assert all(isfinite(row.estimated_fee) for row in result.values())
    for split in ("train", "test", "missing"):
        counts = Counter(features for features, _ in splits[split])
        assert all(
            row[f"{split}_rows"] == counts[features] for features, row in result.items()
        )
    fees_by_type = defaultdict(list)
    for features, fee in splits["train"]:
        fees_by_type[features[1]].append(float(fee))
    type_means = {trans_type: mean(fees) for trans_type, fees in fees_by_type.items()}
    global_mean = mean(float(fee) for _, fee in splits["train"])
    baseline_mae = mean(
        abs(type_means.get(features[1], global_mean) - float(fee))
        for features, fee in splits["test"]
    )
    assert (
        mean(
            abs(result[features].estimated_fee - float(fee))
            for features, fee in splits["test"]
        )
        < baseline_mae / 2
    )


def test_held_out_rows_do_not_leak_into_training(spark, datasets):
    transactions_df = Dataset(spark, datasets["generated"]).table("member_trans")
    holdout_df = transactions_df.where(F.col("transactiondate") >= sales.FORECAST_FROM)
    perturbed_df = transactions_df.union(
        holdout_df.withColumn("adminfee", F.col("adminfee") + 100)
    )

    def collect_estimates(df):
        volumes_df = forecast_volumes(
            df, sales.HISTORY_FROM, sales.FORECAST_FROM, 3
        ).drop("actual_rows")
        return collect_rows(volumes_df), collect_rows(
            estimate_fees(df, sales.FORECAST_FROM).drop("test_rows", "missing_rows")
        )

    assert collect_estimates(perturbed_df) == collect_estimates(transactions_df)


def test_fee_estimates_are_null_without_training_rows(spark, datasets):
    transactions_df = Dataset(spark, datasets["edge"]).table("member_trans")
    estimates_df = estimate_fees(
        transactions_df.where(F.col("transactiondate") >= sales.FEE_TEST_FROM),
        sales.FEE_TEST_FROM,
    )
    assert {row.estimated_fee for row in estimates_df.collect()} == {None}
