"""End-to-end pipeline tests on a synthetic corpus with known cases. The credentials are fake."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadbay.session import local_frame
from tests.helpers import collect_rows
from tests.llm.corpus import SYLLABLES, prose, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"


def make_corpus_df(spark, rows):
    docs_df = local_frame(spark, rows, DOCUMENT_SCHEMA).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    return with_conflicting_columns(docs_df)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (i, prose(i, 300, language), language, f"s{i % 5}")
        for i, language in enumerate([*SYLLABLES] * 10)
    ]
    clean += [(None, prose(40, 50), None, None), (41, prose(41, 30_000), "aa", "s1")]
    clean += [
        (50 + i, f"{prose(50 + i, 99)} password=k3Xv9Qm2Lp7", "aa", f"s{i}")
        for i in range(5)
    ]
    secret_row, redacted_row = (
        (60, f"{prose(60, 99)} token={value}", "aa", "s1")
        for value in ("Zt4Hq8Wn1Bc6", "[REDACTED]")
    )
    duplicates = [
        clean[0],
        (70, clean[1][1], None, "s9"),
        (71, clean[31][1] + " more", "aa", "s9"),
    ]
    invalid = [(80, None, "aa", "s1"), (81, "", None, None), (82, "12 34", "bb", "s2")]

    docs_df = make_corpus_df(spark, [*clean, secret_row, *duplicates, *invalid])
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), extra_rows in zip(
        filters, [[secret_row, *duplicates], [secret_row], [redacted_row]], strict=True
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        expected_df = make_corpus_df(spark, clean + extra_rows)
        assert docs_df.dtypes == expected_df.dtypes and collect_rows(
            docs_df
        ) == collect_rows(expected_df)
    first_chunks_df = pack(spark, docs_df, str(tmp_path)).where("start = 0")
    assert collect_rows(first_chunks_df.select("doc_id")) == collect_rows(
        docs_df.select("doc_id")
    )


@pytest.mark.parametrize(
    ("rows", "packed"),
    [([], []), ([(1, "kalo", None, None), (2, None, None, None)], [1])],
)
def test_pipeline_handles_empty_or_unlabelled_corpus(spark, tmp_path, rows, packed):
    make_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert [
        chunk.doc_id for chunk in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == packed
