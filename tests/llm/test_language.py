"""Tests for language identification, including finite-difference gradient checks and held-out accuracy."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from loadbay.llm import queries
from loadbay.llm.gru import PAD, ByteGru
from loadbay.llm.language import (
    LanguageModel,
    fit_language_model,
    filter_by_language_score,
    predict_language,
)
from loadbay.session import local_frame
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    prose,
    with_conflicting_columns,
)

LABELLED_ROWS = [
    (prose(seed, 40, language), language)
    for language in SYLLABLES
    for seed in range(20)
]
UNUSABLE_ROWS = [(None, "xx"), ("12 34", "yy"), (prose(1, 9), None)]


def fit_model(spark, rows, **options) -> LanguageModel:
    return fit_language_model(
        with_conflicting_columns(local_frame(spark, rows, "text string, lang string")),
        **options,
    )


def predict(spark, model, texts) -> list[tuple]:
    rows = (
        documents(spark, list(enumerate(texts)))
        .select("doc_id", predict_language(spark, model))
        .collect()
    )
    return [tuple(prediction) for _, prediction in sorted(rows)]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return fit_model(spark, LABELLED_ROWS + UNUSABLE_ROWS, updates=60)


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(weights.astype(np.float64) for weights in ByteGru.untrained(3, 2, rng))
    )
    tokens = rng.integers(0, 4, (7, 5))
    labels = rng.integers(0, 2, 5)
    tokens[4:, 0] = PAD

    def compute_loss() -> float:
        return -np.log(
            network.label(tokens)[labels, :, np.arange(5)][tokens.T != PAD]
        ).mean()

    for weights, gradient in zip(network, network.gradients(tokens, labels)):
        for i in np.flatnonzero(gradient):
            loss_before = compute_loss()
            weights.flat[i] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient.flat[i], abs=1e-5
            )


def test_predictions_ignore_padding_and_use_bidirectional_context(model):
    tokens = np.frombuffer(b"kalo verein", np.uint8).astype(np.int16)[:, None]
    probs = model.network.label(tokens)
    assert np.allclose(
        model.network.label(np.vstack([tokens, [[PAD]] * 9]))[:, :11], probs, atol=1e-5
    )
    assert not np.allclose(model.network.label(tokens[:5]), probs[:, :5], atol=1e-3)
    assert not np.allclose(model.network.label(tokens[5:]), probs[:, 5:], atol=1e-3)


def test_predicts_language_of_unseen_texts(spark, model):
    assert model.languages == tuple(SYLLABLES)
    predictions = predict(
        spark,
        model,
        [prose(500 + i, 15, language) for language in SYLLABLES for i in range(10)],
    )
    assert [label for label, _ in predictions] == [
        language for language in SYLLABLES for _ in range(10)
    ]
    assert all(0.8 < score <= 1 for _, score in predictions)


def test_pools_scores_over_entire_long_text(spark, model):
    prefix = prose(1, 10_000, "bb")
    body = prose(2, 40_000, "aa")
    [(label, score)] = predict(spark, model, [f"{prefix} {body}"])
    assert label == "aa" and score == pytest.approx(
        len(body) / len((prefix + body).encode()), abs=0.03
    )


def test_texts_without_letters_are_undetermined(spark, model):
    assert predict(spark, model, [None, "", " \n", "12 + 3 🙂"]) == [("und", 0.0)] * 4
    assert predict(spark, model, []) == []


def test_filter_drops_only_undetermined_and_low_confidence_texts(spark, model):
    monolingual_rows = [
        (1, prose(1, 30)),
        (1, prose(1, 30)),
        (None, prose(2, 30, "cc")),
    ]
    multilingual_text = " ".join(
        prose(3, 900, language).encode()[:2000].decode(errors="ignore")
        for language in SYLLABLES
    )
    docs_df = documents(
        spark, [*monolingual_rows, (2, None), (3, "123"), (4, multilingual_text)]
    )
    assert collect_rows(filter_by_language_score(docs_df, model)) == collect_rows(
        documents(spark, monolingual_rows)
    )


def test_training_ignores_row_order_and_duplicates(spark):
    first, second = (
        fit_model(spark, rows, updates=3)
        for rows in (LABELLED_ROWS, LABELLED_ROWS[::-1] + LABELLED_ROWS[:1] * 50)
    )
    assert all(map(np.array_equal, first.network, second.network))


def test_small_sample_includes_rare_language(spark):
    rows = [(prose(seed, 5), "aa") for seed in range(2000)] + [
        (prose(1, 5, "cc"), "cc")
    ]
    assert fit_model(spark, rows, sample_rows=40, updates=1).languages == ("aa", "cc")


@pytest.mark.parametrize(
    "filler",
    [[prose(1, 5, "cc")] * 5000, list(map(str, range(5000)))],
    ids=["copies", "numbers"],
)
def test_rare_language_sampling_ignores_duplicates_and_texts_without_letters(
    spark, filler
):
    rows = [(prose(seed, 5), "aa") for seed in range(200)] + [
        (prose(seed, 5, "cc"), "cc") for seed in range(5)
    ]
    baseline_model = fit_model(spark, rows, sample_rows=40, updates=3)
    model_with_filler = fit_model(
        spark, rows + [(text, "cc") for text in filler], sample_rows=40, updates=3
    )
    assert model_with_filler.languages == ("aa", "cc")
    assert all(map(np.array_equal, baseline_model.network, model_with_filler.network))


def test_handles_single_language_and_empty_training_sets(spark):
    assert predict(spark, fit_model(spark, LABELLED_ROWS[:1]), ["verein"]) == [
        ("aa", 1.0)
    ]
    empty_model = fit_model(spark, [])
    assert predict(spark, empty_model, ["kalo"]) == [("und", 0.0)]
    assert (
        filter_by_language_score(documents(spark, EDGE_CASE_ROWS), empty_model).count()
        == len(EDGE_CASE_ROWS) - 4
    )


def test_held_out_accuracy_on_corpus(spark, data_root):
    table = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pydict()
    true_labels = dict(zip(table["doc_id"], table["lang"]))
    rows = queries.document_languages(spark, str(data_root / "sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
