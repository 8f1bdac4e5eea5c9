"""A landing zone backed by a file system or object store."""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.errors import LayoutError, LoadError
from loadbay.functions.csv_fields import parse_all_fields
from loadbay.functions.object_keys import archive_folder
from loadbay.functions.text import fingerprint, is_blank
from loadbay.operators.extracts import split_by_header
from loadbay.operators.joins import join_lookup
from loadbay.session import local_frame, collect_or_checkpoint
from loadbay.sources import byte_copy
from loadbay.sources.landing import LandingZone, LandingFile
from loadbay.sources.storage import COMPLETE_MARKER, Bucket, StoredObject
from loadbay.specs.job import Job
from loadbay.specs.layout import LAYOUT_HEADERS, LayoutRow

# Extensions of compression formats that Spark cannot split, so each file is decompressed by a single task.
UNSPLITTABLE_EXTENSIONS = (".deflate", ".gz", ".lz4", ".snappy", ".zst")

# monotonically_increasing_id() stores the task's partition ID in the upper bits and the row number in the lower 33.
ROWS_PER_TASK = 2**33

MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
DRAFT_PREFIX = "_draft-"
ARCHIVE_ENTRY_SCHEMA = (
    "archive_key string, size_bytes bigint, modified_at timestamp_ntz"
)


class FolderLanding(LandingZone):
    """Reads files under ``root`` with Spark's text reader, which splits large files across tasks.

    A delivery that is too large for one object may arrive as a folder with the file's name. Its part files are read in
    name order, and its arrival time is the modification time of its ``_SUCCESS`` marker.

    Source files are never modified or deleted. The ledger prevents them from being reloaded until the store's
    retention policy removes them. If they are retained indefinitely, ``copy_to_archive=False`` skips the archive copy.
    """

    def __init__(self, spark: SparkSession, root: str, copy_to_archive: bool = True):
        self.spark = spark
        self.bucket = Bucket(spark, root)
        self.copy_to_archive = copy_to_archive

    def list_files(self, job: Job) -> list[LandingFile]:
        """List the files in the job's folder. The parts of a multipart delivery are not listed until it is read."""
        files = []
        for stored in self.bucket.list(job.folder, sealed=job.takes):
            delivery_key = stored.key.removesuffix(f"/{COMPLETE_MARKER}")
            files.append(
                _to_landing_file(
                    delivery_key if job.takes(delivery_key) else stored.key, stored
                )
            )
        return files

    def arrivals(self, job: Job) -> DataFrame:
        """Return a stream that emits one row per trigger, on which :meth:`arrived` polls the whole folder.

        Spark's built-in file source reports each path only once, and skips empty files and multipart deliveries.
        """
        return (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )

    def arrived(self, arrivals_df: DataFrame, jobs: Sequence[Job]) -> list[LandingFile]:
        return sorted({file for job in jobs for file in self.list_files(job)})

    def read_layout_rows(self, layout_path: str | None) -> list[LayoutRow]:
        if not layout_path or not self.bucket.exists(layout_path):
            raise LayoutError(f"there is no layout file {layout_path!r}")
        layout_df = self.spark.read.csv(self.bucket.read_path(layout_path), header=True)
        header = [name.strip() for name in layout_df.columns]
        missing = [name for name in LAYOUT_HEADERS if name not in header]
        if missing:
            raise LayoutError(
                f"the layout file {layout_path!r} lacks the columns {missing}"
            )
        return [
            tuple(row[header.index(name)] for name in LAYOUT_HEADERS)
            for row in layout_df.collect()
        ]

    def is_readable(self, file: LandingFile) -> bool:
        return not any(
            map(_is_hidden, _get_non_empty_objects(self.bucket.list(file.object_key)))
        )

    def read_text(self, file: LandingFile) -> DataFrame:
        parts = self._parts(file)
        return _repartition_if_unsplittable(self._scan(parts), parts)

    def read_delimited(self, file: LandingFile) -> DataFrame:
        """Read a CSV file, taking the header from one split. Its part is scanned separately so each task has one split."""
        is_non_blank = ~is_blank(F.col("line_text"))
        parts = self._parts(file)
        for part_no, part in enumerate(parts, start=1):
            lines_df = (
                self._scan([part])
                .withColumn("row_id", F.col("row_id") % ROWS_PER_TASK)
                .where(is_non_blank)
            )
            if header := lines_df.withColumn(
                "fields", parse_all_fields(F.col("line_text"))
            ).first():
                records_df = lines_df.where(
                    (F.col("split_start") != header.split_start)
                    | (F.col("row_id") != header.row_id)
                )
                if remaining_parts := parts[part_no:]:
                    records_df = records_df.union(
                        self._scan(remaining_parts).where(is_non_blank)
                    )
                return split_by_header(
                    _repartition_if_unsplittable(records_df, parts), header.fields
                )
        return self._scan([]).select()

    def read_lines(self, files: Sequence[LandingFile]) -> DataFrame:
        """Assign line numbers without sorting: count each split's lines, then offset them by the preceding splits.

        The text is not cached, so later scans must produce the same splits that were counted. Unless configured, the
        minimum number of splits varies with the number of executors, so it is pinned here. A scan that still produces
        different splits fails rather than return incorrect line numbers.
        """
        if self.spark.conf.get(MIN_SCAN_PARTITIONS_CONF, None) is None:
            self.spark.conf.set(
                MIN_SCAN_PARTITIONS_CONF, self.spark.sparkContext.defaultParallelism
            )
        parts = [(file.file_id, part) for file in files for part in self._parts(file)]
        part_lookup_df = local_frame(
            self.spark,
            [
                (file_id, part_no, part.uri)
                for part_no, (file_id, part) in enumerate(parts)
            ],
            "file_id bigint, part_no int, uri string",
        )
        split_keys = ["uri", "split_start", "split_bytes", "task"]
        lines_df = self._scan([part for _, part in parts]).withColumn(
            "task", F.expr(f"row_id DIV {ROWS_PER_TASK}")
        )
        cumulative_window = Window.partitionBy("file_id").orderBy(
            "part_no", "split_start"
        )
        offsets_df = (
            lines_df.groupBy(*split_keys)
            .agg(F.count("*").alias("lines"), F.max("row_id").alias("last_row"))
            .join(part_lookup_df, "uri")
            .select(
                *split_keys,
                "file_id",
                (F.sum("lines").over(cumulative_window) - F.col("last_row")).alias(
                    "shift"
                ),
            )
        )
        unmatched_split_error = F.raise_error(
            "the files or the split settings changed after the lines were counted"
        )
        return join_lookup(
            lines_df, collect_or_checkpoint(offsets_df), split_keys, "left"
        ).select(
            F.coalesce("file_id", unmatched_split_error).alias("file_id"),
            (F.col("row_id") + F.coalesce("shift", unmatched_split_error)).alias(
                "line_no"
            ),
            "line_text",
        )

    def archive(self, file: LandingFile, archive_key: str) -> None:
        """Archive the file byte for byte as a multipart copy, unless an interrupted run already did.

        The copy is written to a temporary key and published once complete, so a partial copy is never visible.
        """
        if not self.copy_to_archive:
            return
        parts = self._parts(file)
        if not self.bucket.exists(archive_key):
            temp_key = (
                f"{archive_key.rpartition('/')[0]}/{DRAFT_PREFIX}{uuid.uuid4().hex}"
            )
            byte_copy.copy_bytes(self.bucket, parts, temp_key)
            self.bucket.create(f"{temp_key}/{COMPLETE_MARKER}", "")
            self.bucket.publish(temp_key, archive_key)
        if _total_bytes(
            _get_non_empty_objects(self.bucket.list(archive_key))
        ) != _total_bytes(parts):
            raise LoadError(f"{archive_key} is not a whole copy of {file.object_key}")

    def archive_entries(self, jobs: Sequence[Job]) -> DataFrame:
        """List the jobs' archive folders, treating each multipart copy as a single entry."""
        entries = defaultdict(list)
        for folder in {archive_folder(job.root, job.table_name) for job in jobs}:
            for stored in self.bucket.list(folder):
                name = stored.key.removeprefix(folder).partition("/")[0]
                if not name.startswith(DRAFT_PREFIX):
                    entries[folder + name].append(stored)
        rows = [
            (
                key,
                _total_bytes(_get_non_empty_objects(parts)),
                max(part.modified_at for part in parts),
            )
            for key, parts in entries.items()
        ]
        return local_frame(self.spark, rows, ARCHIVE_ENTRY_SCHEMA)

    def measure(self, keys: Sequence[str]) -> list[tuple[int, int]]:
        """Return the size in bytes and the CRC-32 checksum for each delivery or archive key."""
        files = [_get_non_empty_objects(self.bucket.list(key)) for key in keys]
        return list(
            zip(
                map(_total_bytes, files),
                byte_copy.checksums(self.bucket, files),
                strict=True,
            )
        )

    def _parts(self, file: LandingFile) -> list[StoredObject]:
        """Return a delivery's non-empty data objects, sorted by key."""
        objects = list(self.bucket.list(file.object_key))
        if not objects:
            raise LoadError(f"{file.object_key} is no longer there")
        parts = _get_non_empty_objects(objects)
        if hidden_part := next(filter(_is_hidden, parts), None):
            raise LoadError(
                f"Spark would read {hidden_part.key} as empty; its name must not start with '_' or '.'"
            )
        return parts

    def _scan(self, parts: Sequence[StoredObject]) -> DataFrame:
        """Read lines with their source URI and split metadata. ``row_id`` is consecutive within a split."""
        return self.spark.read.text(
            [self.bucket.read_path(part.key) for part in parts]
        ).select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("_metadata.file_block_length").alias("split_bytes"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("line_text"),
        )


def _repartition_if_unsplittable(
    lines_df: DataFrame, parts: Sequence[StoredObject]
) -> DataFrame:
    """Select ``line_text``, rebalancing if any part is unsplittable so that parsing and writing run in parallel."""
    text_df = lines_df.select("line_text")
    return (
        text_df.hint("rebalance")
        if any(part.key.endswith(UNSPLITTABLE_EXTENSIONS) for part in parts)
        else text_df
    )


def _get_non_empty_objects(objects: Iterable[StoredObject]) -> list[StoredObject]:
    """Return the non-empty objects sorted by key, excluding completion markers."""
    parts = (
        stored
        for stored in objects
        if stored.size_bytes and not stored.key.endswith(f"/{COMPLETE_MARKER}")
    )
    return sorted(parts, key=lambda part: part.key)


def _is_hidden(stored: StoredObject) -> bool:
    return stored.key.rpartition("/")[2].startswith(("_", "."))


def _total_bytes(parts: Iterable[StoredObject]) -> int:
    return sum(part.size_bytes for part in parts)


def _to_landing_file(key: str, stored: StoredObject) -> LandingFile:
    """Build a landing file from a single object or a completion marker. The content tag hashes metadata, not content."""
    content_tag = fingerprint(
        key, stored.modified_at.isoformat(), str(stored.size_bytes)
    )
    size_bytes = stored.size_bytes if key == stored.key else None
    return LandingFile(
        stored.modified_at, key, content_tag, int(content_tag[:15], 16), size_bytes
    )
