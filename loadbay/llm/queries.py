"""Run each operator with production settings over a full corpus table. A corpus is a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.bm25 import search_bm25
from loadbay.llm.inverted_index import build_index
from loadbay.llm.language import LanguageModel, fit_language_model, predict_language
from loadbay.llm.main_text import extract_main_text
from loadbay.llm.neighbours import nearest_neighbours
from loadbay.llm.packing import pack_documents
from loadbay.llm.piece_codec import encode_pieces
from loadbay.llm.runtime import resolve_tokenizer_path
from loadbay.llm.secret_scan import (
    BASE_KINDS,
    EXAMPLE,
    LIVE,
    find_secrets,
    with_findings,
)
from loadbay.llm.simhash import find_near_duplicate_groups
from loadbay.llm.token_counts import count_tokens
from loadbay.llm.url_rules import ALLOW, BLOCK, RuleTrie, UrlRule, apply_url_rules

PACKING_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 2048

PIECE_MODEL = "piece_bpe_32k.model"

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Independent reference implementation of url_verdicts in DuckDB SQL. The results must match.
URL_VERDICTS_SQL = """
WITH rules(rule_verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(rule_verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def read_corpus_table(spark: SparkSession, corpus: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split, which is excluded from language model training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_on_training_split(docs: DataFrame) -> LanguageModel:
    return fit_language_model(docs.where(~is_held_out()))


def build_packing_manifest(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed sequences, with a checksum of its token ids."""
    vocabulary_path = resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_folder)
    return pack_documents(docs, vocabulary_path, EOS_TOKEN_ID, SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Pack all documents into training sequences with little padding, returning one row per document chunk."""
    return build_packing_manifest(read_corpus_table(spark, corpus, "documents"))


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language and flag the documents held out for evaluation."""
    docs = read_corpus_table(spark, corpus, "documents")
    predicted = predict_language(spark, fit_on_training_split(docs)).alias("predicted")
    return docs.select("doc_id", predicted).select(
        "doc_id", is_held_out().alias("held_out"), "predicted.*"
    )


def simhash_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, corpus, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_main_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the main text of each page, removing its host's boilerplate."""
    texts = extract_main_text(read_corpus_table(spark, corpus, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "repeated_chars",
    )


def nearest_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_corpus_table(spark, corpus, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def bm25_top_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of each document whose id is divisible by 50."""
    docs = read_corpus_table(spark, corpus, "documents")
    return search_bm25(build_index(docs), docs.where(F.col("doc_id") % 50 == 0), k=10)


def piece_encodings(
    spark: SparkSession, corpus: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids and report whether they decode back to the original text."""
    encoded = encode_pieces(
        read_corpus_table(spark, corpus, "documents"),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_folder),
    )
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), "round_trip"
    )


def document_token_counts(
    spark: SparkSession, corpus: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count the tokens in each document."""
    return count_tokens(
        read_corpus_table(spark, corpus, "documents"),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_folder),
    )


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL. Unmatched pages are allowed."""
    return apply_url_rules(
        read_corpus_table(spark, corpus, "pages"), RuleTrie(URL_RULES)
    )


def secret_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count them by kind and by verdict.

    ``base_sha256`` hashes the spans determined by pattern matching alone, which stay stable as the corpus grows.
    """
    docs = read_corpus_table(spark, corpus, "documents")

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)),
        )

    return with_findings(docs, find_secrets(docs)).select(
        "row.doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_findings("kind", *BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        *(
            F.size(filter_findings("verdict", verdict))
            .cast("bigint")
            .alias(f"n_{verdict}")
            for verdict in (LIVE, EXAMPLE)
        ),
    )
