"""Reports on pending files in the landing area, across all jobs."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.object_keys import file_name
from loadbay.functions.text import strip_whitespace
from loadbay.operators.joins import join_lookup
from loadbay.session import collect_or_checkpoint
from loadbay.specs.job import JOB_KINDS, TARGET_PARAMETERS


def describe_jobs(jobs: DataFrame) -> DataFrame:
    """Add each job's landing ``folder`` and a ``complete`` flag for whether all its required parameters are set."""
    root = F.rtrim(strip_whitespace(F.col("raw_file_folder")), F.lit("/"))
    completeness_checks = [
        reduce(
            and_,
            [F.coalesce(name, F.lit("")) != "" for name in kind.required],
            F.col("job_kind") == job_kind,
        )
        for job_kind, kind in JOB_KINDS.items()
    ]
    folder = F.concat(root, F.lit("/"), "table_name", F.lit("/"))
    return jobs.withColumns(
        {"folder": folder, "complete": reduce(or_, completeness_checks)}
    )


def match_objects_to_jobs(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per job and object in its folder; ``is_candidate`` flags objects with the job's file suffix.

    Each object key is exploded into its ancestor folders, which turns a prefix match into an equi-join.
    """
    depths = "sequence(1, size(split(object_key, '/')) - 1)"
    prefixes = F.expr(
        f"transform({depths}, depth -> concat(substring_index(object_key, '/', depth), '/'))"
    )
    objects = files.where(F.col("object_key").contains("/")).withColumn(
        "folder", F.explode(prefixes)
    )
    suffix_checks = [
        (F.col("job_kind") == job_kind)
        & F.col("object_key").rlike(rf"{kind.suffix_pattern}\z")
        for job_kind, kind in JOB_KINDS.items()
    ]
    return objects.join(describe_jobs(jobs), "folder").withColumn(
        "is_candidate", reduce(or_, suffix_checks)
    )


def candidates(
    jobs: DataFrame, files: DataFrame, job_kind: str | None = None
) -> DataFrame:
    """Return one row per job and file that it could load, with the columns of both."""
    jobs = jobs if job_kind is None else jobs.where(F.col("job_kind") == job_kind)
    return match_objects_to_jobs(jobs, files).where("is_candidate").drop("is_candidate")


def build_manifest(
    candidate_files: DataFrame, lines_by_kind: dict[str, DataFrame]
) -> DataFrame:
    """Number each job's candidate files in arrival order and compute their line statistics."""
    lines = reduce(
        DataFrame.union,
        [df.withColumn("job_kind", F.lit(kind)) for kind, df in lines_by_kind.items()],
    )
    metrics = {
        "line_count": F.count("*"),
        "text_bytes": F.sum(F.octet_length("line_text")),
        "longest_line": F.max(F.length("line_text")),
    }
    line_stats = lines.groupBy("file_id", "job_kind").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    arrival_no = F.row_number().over(
        Window.partitionBy("table_name").orderBy("modified_at", "object_key")
    )
    return (
        candidate_files.withColumn("arrival_no", arrival_no)
        .join(line_stats, ["file_id", "job_kind"], "left")
        .select(
            "table_name", "file_id", "object_key", "modified_at", "arrival_no", *metrics
        )
        .fillna(0, list(metrics))
    )


def run_preflight_checks(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Determine whether each job would load, skip, fail or be rejected, without reading file contents."""
    counts = (
        match_objects_to_jobs(jobs, files)
        .groupBy("table_name")
        .agg(
            F.count("*").alias("object_count"),
            F.count_if("is_candidate").alias("candidate_count"),
            F.min(F.when(F.col("is_candidate"), F.col("file_id"))).alias("file_id"),
        )
    )
    problem = (
        F.when(~F.col("complete"), "parameters")
        .when(F.col("object_count") == 0, "empty_folder")
        .when(F.col("candidate_count") == 0, "no_match")
        .when(F.col("candidate_count") > 1, "several")
    )
    decision = F.when(problem.isNull(), "load").when(~F.col("complete"), "refuse")
    for job_kind, kind in JOB_KINDS.items():
        decision = decision.when(F.col("job_kind") == job_kind, kind.on_missing)
    return (
        describe_jobs(jobs)
        .join(counts, "table_name", "left")
        .fillna(0, ["object_count", "candidate_count"])
        .select(
            "table_name",
            "folder",
            F.when(F.col("complete"), F.concat_ws(".", *TARGET_PARAMETERS)).alias(
                "target_name"
            ),
            "object_count",
            "candidate_count",
            problem.alias("problem"),
            decision.alias("decision"),
            F.when(problem.isNull(), F.col("file_id")).alias("file_id"),
        )
    )


def find_unprocessed_files(candidate_files: DataFrame, entries: DataFrame) -> DataFrame:
    """Return candidate files that match none of their table's archive entries on both name and content.

    Each file and entry yields three match keys: name, content, and both combined. The archive is filtered map-side
    to the candidates' keys, so only those keys are shuffled, each at most once per task.
    """
    name = F.col("file_name")
    tag = F.col("content_tag")
    match_keys = F.stack(
        F.lit(3),
        *(F.lit("name"), name),
        *(F.lit("content"), tag),
        *(F.lit("both"), F.concat_ws("/", name, tag)),
    ).alias("mark", "value")
    file_cols = ["table_name", "file_id", "object_key", "modified_at"]
    join_keys = ["table_name", "mark", "value"]
    candidate_keys = collect_or_checkpoint(
        candidate_files.withColumn("file_name", file_name(F.col("object_key"))).select(
            *file_cols, match_keys
        )
    )
    archive_matches = join_lookup(
        entries.select("table_name", match_keys), candidate_keys, join_keys, "left_semi"
    ).distinct()
    seen_flags = [
        F.bool_or(F.col("seen").eqNullSafe(key_type)).alias(f"{key_type}_seen")
        for key_type in ("name", "content", "both")
    ]
    return (
        candidate_keys.join(
            archive_matches.withColumn("seen", F.col("mark")), join_keys, "left"
        )
        .groupBy(*file_cols)
        .agg(*seen_flags)
        .where(~F.col("both_seen"))
        .drop("both_seen")
    )
