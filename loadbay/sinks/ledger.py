"""A ledger that tracks which deliveries have been loaded and archived."""

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.session import local_frame
from loadbay.sinks.warehouse import identifier
from loadbay.sources.landing import LandingFile
from loadbay.sources.storage import Bucket

LEDGER_FOLDER = "ledger"
RESERVATIONS_FOLDER = "archive_keys"
LOADED, SUPERSEDED = "loaded", "superseded"
RECEIPT_SCHEMA = (
    "table_name string, load_id string, file_id bigint, object_key string, modified_at timestamp_ntz, "
    "content_tag string, size_bytes bigint, archive_key string, archived_at timestamp_ntz, months array<string>, "
    "outcome string"
)


class Ledger:
    """A JSON table with one receipt per delivery. A file with a receipt is no longer pending.

    Each receipt is a separate object named after its delivery, so concurrent jobs never write to the same key and a
    single listing returns all receipts for a table.
    """

    def __init__(self, bucket: Bucket):
        self.bucket = bucket

    def settled(self, table_name: str) -> set[str]:
        """Return the ``delivery_id`` of every file that has a receipt for this table."""
        receipt_names = self.bucket.names(
            f"{LEDGER_FOLDER}/{identifier(table_name)}", r"\w+\.json"
        )
        return {name.removesuffix(".json") for name in receipt_names}

    def reserve_archive_key(
        self, table_name: str, file: LandingFile, proposed_key: str
    ) -> str:
        """Reserve and return a delivery's archive key. Retries reuse the key that was reserved first."""
        attempt = 0
        while not self.bucket.create(
            key := _reservation_key(table_name, file, attempt), f"{proposed_key}\n"
        ):
            if (content := self.bucket.read(key)).endswith(b"\n"):
                return content[:-1].decode()
            attempt += 1
        return proposed_key

    def record(
        self,
        table_name: str,
        file: LandingFile,
        archive_key: str | None,
        at: datetime | None,
        months: Sequence[str] = (),
        outcome: str = LOADED,
    ) -> None:
        """Write a file's receipt, including the months for which it contained rows."""
        load_metadata = {
            "table_name": table_name,
            "load_id": file.delivery_id,
            "months": months,
            "outcome": outcome,
        }
        receipt = {
            **load_metadata,
            **asdict(file),
            "archive_key": archive_key,
            "archived_at": at,
        }
        self.bucket.create(
            _receipt_key(table_name, file),
            json.dumps(receipt, default=datetime.isoformat) + "\n",
        )

    def supersede(self, table_name: str, file: LandingFile) -> None:
        """Mark a snapshot as superseded by a newer one, so that it is never loaded."""
        self.record(table_name, file, None, None, outcome=SUPERSEDED)

    def read(self, table_name: str | None = None) -> DataFrame:
        """Read all receipts, or only those of the given table."""
        folder = (
            LEDGER_FOLDER
            if table_name is None
            else f"{LEDGER_FOLDER}/{identifier(table_name)}"
        )
        if not self.bucket.exists(folder):
            return local_frame(self.bucket.spark, [], RECEIPT_SCHEMA)
        return self.bucket.spark.read.json(
            self.bucket.read_path(folder), RECEIPT_SCHEMA, recursiveFileLookup=True
        )

    def month_suppliers(self, table_name: str) -> dict[str, tuple[datetime, str]]:
        """Map each month of a table to the ``(modified_at, object_key)`` of the latest file loaded for it."""
        months_df = self.read(table_name).withColumn("month", F.explode("months"))
        return {
            month: tuple(arrival)
            for month, arrival in months_df.groupBy("month")
            .agg(_last_arrival())
            .collect()
        }

    def last_arrival(self, table_name: str) -> tuple[datetime, str] | None:
        """Return the ``(modified_at, object_key)`` of the latest file loaded into a table, if any."""
        arrival = self.read(table_name).agg(_last_arrival()).first()[0]
        return tuple(arrival) if arrival else None


def _last_arrival() -> Column:
    return F.max(F.struct("modified_at", "object_key"))


def _receipt_key(table_name: str, file: LandingFile) -> str:
    return f"{LEDGER_FOLDER}/{identifier(table_name)}/{file.delivery_id}.json"


def _reservation_key(table_name: str, file: LandingFile, attempt: int) -> str:
    """Build a reservation's object key. The attempt number lets retries skip a partially written reservation."""
    return (
        f"{RESERVATIONS_FOLDER}/{identifier(table_name)}/{file.delivery_id}-{attempt}"
    )
