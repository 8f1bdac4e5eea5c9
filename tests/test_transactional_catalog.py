"""Test loads into externally created tables and a catalog plugin, using the test doubles in the ``java`` directory."""

import shutil
import subprocess
import uuid
from datetime import date
from functools import partial
from pathlib import Path

import pyspark
import pytest

from loadbay import (
    FIXED_WIDTH,
    MONTHLY_EXTRACT,
    FolderLanding,
    Job,
    JobFailed,
    MonthTable,
    Site,
    Warehouse,
)
from loadbay.jobs import maintenance
from loadbay.jobs.backlog import backfill, load_strictly
from loadbay.jobs.fixed_width import load_fixed_width
from loadbay.jobs.monthly_extract import load_monthly_extract, load_with_quarantine
from loadbay.session import local_frame
from loadbay.sinks.catalogs import get_table_details
from loadbay.sinks.unsliced_table import GenericMonthTable
from tests.helpers import (
    ORDERS,
    ORDERS_HEADER,
    write_landing_file,
    collect_rows,
    collect_values,
)

pytestmark = pytest.mark.skipif(
    shutil.which("javac") is None, reason="the stand-in catalog needs a Java compiler"
)

CATALOG = "plugged_in"

parametrize_catalogs = pytest.mark.parametrize(
    "catalog_name", [CATALOG, "spark_catalog"]
)


@pytest.fixture(scope="module", autouse=True)
def catalog(spark, class_folder):
    java_sources = (Path(__file__).parent / "java").glob("*.java")
    spark_jars = Path(pyspark.__file__).parent / "jars" / "*"
    subprocess.run(
        ["javac", "-proc:none", "-cp", spark_jars, "-d", class_folder, *java_sources],
        check=True,
    )
    spark.conf.set(f"spark.sql.catalog.{CATALOG}", "MemoryCatalog")


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse(spark)


@pytest.fixture
def catalog_name() -> str:
    return CATALOG


@pytest.fixture
def job(catalog_name) -> Job:
    return Job(
        "orders",
        MONTHLY_EXTRACT,
        catalog_name,
        f"club_{uuid.uuid4().hex}",
        suffix_pattern=r"\.csv",
    )


@pytest.fixture
def table(job, warehouse) -> str:
    return warehouse.target(job)


@pytest.fixture
def unsliced(spark, table) -> None:
    rows = [
        ("jan", date(2026, 1, 31)),
        ("feb", date(2026, 2, 1)),
        ("mar", date(2026, 3, 1)),
        ("undated", None),
    ]
    existing_df = local_frame(spark, rows, "Id string, Day date")
    existing_df.selectExpr(
        "*", "cast(NULL AS decimal(18,2)) Fee", "timestamp(NULL) Loaded_At"
    ).writeTo(table).create()


def write_orders_file(bucket, records, day):
    write_landing_file(bucket, f"raw/orders/{day}.csv", [ORDERS_HEADER, *records], day)


def test_full_refresh_replaces_table_and_preserves_its_name(spark, site, bucket):
    cards_job = Job(
        "card-list", FIXED_WIDTH, CATALOG, "club", "raw", "feeds/cards", "cards.csv"
    )
    for day, name in enumerate(["a", "b"], start=1):
        write_landing_file(bucket, "cards.csv", ["Start,End,Field_Name", f"1,1,{name}"])
        write_landing_file(bucket, "raw/card-list/cards.txt", [name], day)
        load_fixed_width(cards_job, site)
        assert [
            row.asDict() for row in spark.table(f"{CATALOG}.club.`card-list`").collect()
        ] == [{name: name}]


def test_new_base_table_is_partitioned_and_supports_rollback(
    spark, site, bucket, job, table
):
    write_orders_file(
        bucket, ["jan,2026-01-05,1", "feb,2026-02-05,2", "undated,,3"], day=1
    )
    load_monthly_extract(job, site, mapping=ORDERS)
    rows_before = collect_rows(spark.table(table))
    write_orders_file(
        bucket, ["new feb,2026-02-09,1", "mar,2026-03-01,1", "new undated,,1"], day=2
    )
    run = load_monthly_extract(
        job, site, mapping=ORDERS, apply=maintenance.replace_with_undo
    )
    assert collect_values(spark.table(table)) == [
        "jan",
        "mar",
        "new feb",
        "new undated",
        "undated",
    ]
    maintenance.undo(site.base_table(job, ORDERS), run.file.delivery_id)
    assert collect_rows(spark.table(table)) == rows_before


@parametrize_catalogs
def test_loads_into_externally_created_table_without_migration(
    spark, site, bucket, job, table, unsliced
):
    write_orders_file(bucket, ["new feb,2026-02-09,1", "new undated,,1"], day=1)
    replace_and_count_deleted = partial(maintenance.replace_staged, count_deleted=True)
    assert (
        load_monthly_extract(
            job, site, mapping=ORDERS, apply=replace_and_count_deleted
        ).change.deleted_rows
        == 1
    )
    assert collect_values(spark.table(table), "Id") == [
        "jan",
        "mar",
        "new feb",
        "new undated",
        "undated",
    ]
    write_orders_file(bucket, ["last undated,,1"], day=2)
    load_monthly_extract(
        job,
        site,
        mapping=ORDERS,
        apply=partial(maintenance.replace_staged, undated="replace"),
    )
    write_orders_file(bucket, [], day=3)
    load_monthly_extract(job, site, mapping=ORDERS)
    write_orders_file(bucket, ["old mar,2026-03-02,1"], day=4)
    write_orders_file(bucket, ["new mar,2026-03-03,1"], day=5)
    backfill(job, site, mapping=ORDERS)
    assert collect_values(spark.table(table), "Id") == [
        "jan",
        "last undated",
        "new feb",
        "new mar",
    ]


@parametrize_catalogs
def test_strict_and_quarantine_loads_support_externally_created_table(
    spark, site, bucket, job, table, unsliced
):
    write_orders_file(bucket, ["strict feb,2026-02-09,1", "strict undated,,1"], day=1)
    assert [run.status for run in load_strictly(job, site, mapping=ORDERS)] == [
        "SUCCESS"
    ]
    write_orders_file(bucket, ["good mar,2026-03-09,1", "held,2026-01-01,$1"], day=2)
    load_with_quarantine(job, site, mapping=ORDERS)
    assert collect_values(spark.table(table), "Id") == [
        "good mar",
        "jan",
        "strict feb",
        "strict undated",
        "undated",
    ]


@parametrize_catalogs
@pytest.mark.parametrize(
    "stop", ["before the change", "before the journal", "before the archive"]
)
def test_retry_is_idempotent_on_externally_created_table(
    spark, site, bucket, job, table, unsliced, monkeypatch, stop
):
    write_orders_file(bucket, ["new feb,2026-02-09,1", "new undated,,1"], day=1)
    original_note = GenericMonthTable._note
    settle_calls = iter([GenericMonthTable._settle])
    faults = {
        "before the change": (
            GenericMonthTable,
            "_note",
            lambda *args: original_note(*args) or next(iter([])),
        ),
        "before the journal": (
            GenericMonthTable,
            "_settle",
            lambda base_table: next(settle_calls)(base_table),
        ),
        "before the archive": (site.landing, "archive", None),
    }
    with monkeypatch.context() as patch, pytest.raises(JobFailed):
        patch.setattr(*faults[stop])
        load_monthly_extract(job, site, mapping=ORDERS)
    write_orders_file(bucket, ["next undated,,1"], day=2)
    backfill(job, site, mapping=ORDERS)
    assert collect_values(spark.table(table), "Id") == [
        "jan",
        "mar",
        "new feb",
        "new undated",
        "next undated",
        "undated",
    ]


@parametrize_catalogs
@pytest.mark.parametrize("is_sliced", [True, False])
def test_insert_by_position_allows_different_column_names(
    spark, site, bucket, job, table, is_sliced
):
    rows = [
        ("jan", date(2026, 1, 31), None, None),
        ("feb", date(2026, 2, 1), None, None),
    ]
    existing_df = local_frame(
        spark, rows, "day string, `when` date, c3 decimal(18,2), c4 timestamp_ntz"
    )
    if is_sliced:
        MonthTable(spark, table, "when").create(existing_df)
    else:
        existing_df.writeTo(table).create()
    write_orders_file(bucket, ["new feb,2026-02-09,1"], day=1)
    load_monthly_extract(job, site, mapping=ORDERS, insert_by="position")
    assert spark.table(table).columns[:4] == existing_df.columns
    assert collect_values(spark.table(table), "day") == ["jan", "new feb"]


def test_loads_support_session_catalog_extension(spark, bucket, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.catalog.spark_catalog", "SessionMemoryCatalog")
    site = Site(
        FolderLanding(session, str(bucket)), Warehouse(session), str(tmp_path / "logs")
    )
    orders_job = Job(
        "orders", MONTHLY_EXTRACT, "spark_catalog", "extended", suffix_pattern=r"\.csv"
    )
    cards_job = Job(
        "cards",
        FIXED_WIDTH,
        "spark_catalog",
        "extended",
        "raw",
        "feeds/cards",
        "cards.csv",
    )
    for name in map(site.table_name, (orders_job, cards_job)):
        session.sql(
            f"CREATE TABLE {name} (id string, day date, fee decimal(18,2), loaded_at timestamp_ntz) USING noop"
        )
        session.sql(
            f"INSERT INTO {name} VALUES ('jan', date'2026-01-01', 1, NULL), ('feb', date'2026-02-01', 1, NULL)"
        )
    write_orders_file(bucket, ["new feb,2026-02-09,1", "undated,,1"], day=1)
    write_landing_file(bucket, "cards.csv", ["Start,End,Field_Name", "1,1,card"])
    write_landing_file(bucket, "raw/cards/cards.txt", ["a"])
    load_monthly_extract(orders_job, site, mapping=ORDERS)
    load_fixed_width(cards_job, site)
    assert collect_values(session.table("extended.orders")) == [
        "jan",
        "new feb",
        "undated",
    ]
    assert collect_values(session.table("extended.cards"), "card") == ["a"]
    assert {
        get_table_details(session, f"extended.{name}")["Provider"]
        for name in ("orders", "cards")
    } == {"noop"}


@parametrize_catalogs
def test_load_into_incompatible_table_fails_without_deleting_rows(
    spark, site, bucket, job, table
):
    local_frame(spark, [("feb", date(2026, 2, 1))], "id string, day date").writeTo(
        table
    ).create()
    write_orders_file(bucket, ["new feb,2026-02-09,1"], day=1)
    for insert_by in ("name", "position"):
        with pytest.raises(JobFailed, match="columns"):
            load_monthly_extract(job, site, mapping=ORDERS, insert_by=insert_by)
    with pytest.raises(JobFailed, match="only the plain month replace"):
        load_monthly_extract(
            job, site, mapping=ORDERS, apply=maintenance.replace_with_undo
        )
    assert collect_values(spark.table(table)) == ["feb"]


def test_trial_runs_use_session_catalog_instead_of_job_catalog(spark, job, tmp_path):
    assert (
        Warehouse(spark, str(tmp_path), prefix="trial_")
        .target(job)
        .startswith("`spark_catalog`.`trial_")
    )
