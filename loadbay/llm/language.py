"""Language identification with a byte-level recurrent network, mean-pooling per-byte predictions per document."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.text import column
from loadbay.llm.arrays import concat_ranges, iter_text_slices
from loadbay.llm.gru import PAD, ByteGru, train
from loadbay.llm.runtime import ship_package, text_or_empty
from loadbay.session import local_frame

UNDETERMINED = "und"
LETTER_PATTERN = r"\pL"
MAX_LANGUAGES = 1000

WINDOW_BYTES = 128
TRAIN_BATCH_SIZE = 64
INFERENCE_BATCH_SIZE = 512
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. A model with no languages predicts ``und`` for every text."""

    languages: tuple[str, ...]
    network: ByteGru

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's language probabilities averaged over its bytes, or zeros for an empty text.

        Texts of any length are split into consecutive windows, each processed bidirectionally as in training.
        """
        text_lengths = np.array([len(text) for text in texts], np.int64)
        window_counts = -(-text_lengths // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        remaining_bytes = (
            text_lengths[text_indices]
            - concat_ranges(np.zeros_like(window_counts), window_counts) * WINDOW_BYTES
        )
        padded = b"".join(
            text.ljust(count * WINDOW_BYTES)
            for text, count in zip(texts, window_counts.tolist())
        )
        windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for offset in range(0, len(windows), INFERENCE_BATCH_SIZE):
            batch_slice = slice(offset, offset + INFERENCE_BATCH_SIZE)
            byte_probs = self.network.label(
                _encode_windows(windows[batch_slice], remaining_bytes[batch_slice])
            )
            np.add.at(
                prob_sums,
                text_indices[batch_slice],
                byte_probs.sum(axis=1).T.astype(np.float64),
            )
        return prob_sums / np.maximum(text_lengths, 1)[:, None]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            mean_probs = self.probabilities(
                texts.filter(has_letter).cast(pa.binary()).to_pylist()
            )
            predictions[has_letter] = np.array(self.languages, object)[
                mean_probs.argmax(axis=1)
            ]
            scores[has_letter] = mean_probs.max(axis=1).clip(0, 1).round(6)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)],
            ["lang_pred", "score"],
        )


def fit_language_model(
    labelled_df: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    sample_rows: int = 8192,
    sample_chars: int = 1024,
    hidden_size: int = 8,
    updates: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train on at most ``sample_rows`` passages of ``sample_chars`` characters, balanced across languages.

    Rows and passage offsets are sampled by text hash, so the model is independent of row order and partitioning,
    and duplicates count once. Rows with a null label or no letters are ignored.
    """
    examples_df = labelled_df.select(
        column(label_column).cast("string").alias("label"),
        text_or_empty(text_column).alias("text"),
    ).where(F.col("label").isNotNull())
    passages_by_language: dict[str, list[bytes]] = {}
    for row in _stratified_sample(examples_df, sample_rows, sample_chars).collect():
        passages_by_language.setdefault(row.label, []).append(row.passage.encode())
    languages = tuple(sorted(passages_by_language))
    rng = np.random.default_rng(seed)
    network = ByteGru.untrained(hidden_size, len(languages), rng)
    if len(languages) > 1:
        train(
            network,
            _iter_training_batches(
                [passages_by_language[language] for language in languages], rng
            ),
            updates,
        )
    return LanguageModel(languages, network)


def predict_language(
    spark: SparkSession, model: LanguageModel, text_column: str = "text"
) -> Column:
    """Return a struct column of the most likely language (``lang_pred``) and its mean probability (``score``).

    Null text or text with no letters yields ``und`` and 0. Ties are broken by language name in ascending order.
    Predictions use only the text, without truncation, so duplicate rows and nulls in other columns have no effect.
    """
    ship_package(spark)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(chunk) for chunk in iter_text_slices(texts, SLICE_BYTES)]
        )

    return identify_language(text_or_empty(text_column))


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose top language score is at least ``min_score``. Undetermined texts are always dropped.

    A model with no languages cannot score texts, so in that case only texts with no letters are dropped.
    Duplicate rows are evaluated independently. All columns pass through unchanged regardless of their names, and
    empty input produces empty output.
    """
    if not model.languages:
        return docs.where(text_or_empty(text_column).rlike(LETTER_PATTERN))
    score = predict_language(docs.sparkSession, model, text_column)["score"]
    return docs.where(score >= min_score if min_score > 0 else score > 0)


def _stratified_sample(
    examples_df: DataFrame, sample_rows: int, sample_chars: int
) -> DataFrame:
    """Sample passages evenly across languages by taking the rows with the lowest ``turn``.

    ``turn`` approximates a text's rank in a random ordering within its language. Duplicates share a rank and texts
    with no letters are excluded, so neither inflates a language's count.
    """
    valid_df = examples_df.where(F.col("text").rlike(LETTER_PATTERN))
    label_counts = (
        valid_df.groupBy("label")
        .agg(F.count_distinct(F.xxhash64("text")))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    with_counts_df = examples_df.join(
        F.broadcast(
            local_frame(
                examples_df.sparkSession, label_counts, "label string, size bigint"
            )
        ),
        "label",
    )
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 11)
    start = 1 + F.pmod(
        "draw", F.greatest(F.length("text") - sample_chars + 1, F.lit(1))
    ).cast("int")
    return (
        with_counts_df.withColumn("draw", text_hash)
        .withColumn("turn", F.col("draw") / 2**53 * F.col("size"))
        .where(F.col("turn") < sample_rows / max(1, len(label_counts)))
        .select(
            "turn",
            "label",
            F.substring("text", start, F.lit(sample_chars)).alias("passage"),
        )
        .where(F.col("passage").rlike(LETTER_PATTERN))
        .distinct()
        .orderBy("turn", "label", "passage")
        .limit(sample_rows)
    )


def _iter_training_batches(
    passages: list[list[bytes]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and their class IDs, sampling languages uniformly.

    About a quarter of the windows are truncated to simulate short texts and the final windows of long texts.
    """
    while True:
        class_ids = rng.integers(len(passages), size=TRAIN_BATCH_SIZE)
        windows = []
        for class_id, (passage_rand, start_rand, length_rand) in zip(
            class_ids, rng.random((TRAIN_BATCH_SIZE, 3))
        ):
            passage = passages[class_id][int(passage_rand * len(passages[class_id]))]
            start = int(start_rand * max(1, len(passage) - WINDOW_BYTES + 1))
            windows.append(
                passage[
                    start : start
                    + min(WINDOW_BYTES, 1 + int(4 * length_rand * WINDOW_BYTES))
                ]
            )
        padded = np.frombuffer(
            b"".join(window.ljust(WINDOW_BYTES) for window in windows), np.uint8
        )
        yield _encode_windows(
            padded.reshape(-1, WINDOW_BYTES),
            np.array([len(window) for window in windows]),
        ), class_ids


def _encode_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(
        np.arange(WINDOW_BYTES)[:, None] < lengths, windows.T, np.int16(PAD)
    )
