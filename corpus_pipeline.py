"""Build packed training sequences from raw documents: language filtering, deduplication, secret redaction and packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last return the ``documents`` columns and pass extra columns through unchanged. Texts are never truncated, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm import queries
from loadbay.llm.language import filter_by_language_score
from loadbay.llm.secret_scan import EXAMPLE, find_secrets, redact
from loadbay.llm.simhash import drop_near_duplicates
from loadbay.session import new_scratch_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or have no corpus language with a probability above 0.5.

    Null and empty texts are dropped. Documents with a null ``lang`` are excluded from training but still scored.
    Duplicate rows are scored independently.
    """
    return filter_by_language_score(docs, queries.fit_on_training_split(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates.

    Exact duplicate rows are kept once, null IDs sort last, and null and blank texts form a single group.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets except widely copied example values. All rows are kept, including duplicates.

    ``n_chars`` is updated when the text changes. Null and empty texts are unchanged, and null sources are treated as
    a single owner.
    """
    return redact(
        docs,
        find_secrets(docs).where(F.col("verdict") != EXAMPLE),
        length_column="n_chars",
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per document chunk.

    A null or empty text yields only the end-of-document token. Duplicate rows are packed separately, and null IDs are
    passed through.
    """
    return queries.build_packing_manifest(docs)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing intermediate Parquet to the shared scratch folder."""
    scratch_dir = new_scratch_folder(spark)
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return final_stage(spark, docs, sf_dir)
