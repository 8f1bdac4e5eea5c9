"""Small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.session import local_frame

SYLLABLES = {
    "aa": "ka lo mi ku ta ri no sa".split(),
    "bb": "sch ung ver ein ber heit ü ä".split(),
    "cc": "то на ки ло ве ру да же".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block bucket component_id copy_no count dimensions document draw findings fingerprint host id ids key kind label "
    "match node owner partition path rank root row score shard size start text_hash turn vector verdict _salt"
).split()


def prose(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "a",
    "1234 !!",
    "Ünï\u0301 ß İ 森の道 🙂🙂 \x00 tab\there\u00a0nbsp\u2028end ",
    "it's  THE <|endoftext|> End, isn't it?\r\n\n   indented",
    "x" * 3000,
    prose(99, 30_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=1000),
    (None, prose(98, 12)),
    (-7, prose(97, 40)),
    (-7, prose(97, 40)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 2) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that expose column name collisions in operators."""
    return with_conflicting_columns(
        local_frame(spark, rows, "doc_id bigint, text string").repartition(partitions)
    )


def simulate_shuffle_loss(spark: SparkSession) -> None:
    """Unregister all shuffle map outputs to simulate the loss of every executor."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    for shuffle_id in list(
        spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            tracker.shuffleStatuses()
        ).keySet()
    ):
        if tracker.containsShuffle(shuffle_id):
            tracker.unregisterAllMapAndMergeOutput(shuffle_id)
