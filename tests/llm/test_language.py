import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from gamekin.llm.language import Spectrum, fit_language_model, identify_languages
from tests.llm.corpora import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import rows_of

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. The first two use the same letters and differ only in letter order.
SYLLABLES = {
    "aa": "ka ti mo lu sen".split(),
    "bb": "ak it om ul nes".split(),
    "cc": "да не то ми ру".split(),
}


def make_language_text(language: str, seed: int, length: int = 30) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4)))
        for _ in range(length)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["aa"] * 600 + ["bb"] * 60 + ["cc"] * 10
    rows = [
        (doc_id, make_language_text(language, doc_id), language)
        for doc_id, language in enumerate(languages)
    ]
    noise_rows = [
        (0, None, "dd"),
        (0, "123", "dd"),
        (None, "unlabelled", None),
        *[rows[0]] * 300,
    ]
    return with_conflicting_columns(table(spark, rows + noise_rows, LABELLED_SCHEMA))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, sample_size=90, landmarks=30)


@pytest.mark.parametrize("run_characters", [1, 4, 1000])
def test_kernel_counts_shared_ngrams_for_any_chunk_size(monkeypatch, run_characters):
    monkeypatch.setattr("gamekin.llm.language.RUN_CHARACTERS", run_characters)
    texts = ["Abra, cadabra!", "bra  ÄBC", "z", "12", None]
    normalized = [
        re.sub(r"[\W\d]+", " ", f" {text} ".lower()) for text in texts[:3]
    ] + ["", ""]
    ngrams = [
        {text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}
        for text in normalized
    ]
    spectrum = Spectrum.of(pa.array(texts), 3)
    expected = [
        [len(a & b) / max(len(a) * len(b), 1) ** 0.5 for b in ngrams] for a in ngrams
    ]
    assert np.allclose(spectrum.kernel(spectrum), expected)


def test_classifies_unseen_texts_including_rare_language(spark, model):
    rows = [
        (doc_id, make_language_text(language, -doc_id, 8).upper(), language)
        for doc_id in range(1, 60)
        for language in SYLLABLES
    ]
    actual = rows_of(
        identify_languages(table(spark, rows, LABELLED_SCHEMA), model),
        "lang",
        "lang_pred",
        "score",
    )
    assert model.languages == list(SYLLABLES) and all(
        label == predicted and 0.5 < score <= 1 for label, predicted, score in actual
    )


def test_primal_weights_match_direct_kernel_ridge_regression(spark):
    rows = [
        (doc_id, make_language_text(language, doc_id, 6), language)
        for doc_id in range(8)
        for language in SYLLABLES
    ]
    model = fit_language_model(
        table(spark, rows, LABELLED_SCHEMA), landmarks=len(rows), ridge=0.1
    )
    train = Spectrum.of(pa.array([text for _, text, _ in rows]), model.longest)
    unseen = Spectrum.of(
        pa.array([make_language_text(language, -1, 4) for language in SYLLABLES]),
        model.longest,
    )
    targets = np.array(
        [[language == name for name in SYLLABLES] for *_, language in rows], float
    )
    expected = unseen.kernel(train) @ np.linalg.solve(
        train.kernel(train) + 0.1 * np.eye(len(rows)), targets
    )
    actual = (
        unseen.presence(unseen.vocabulary())
        @ model.weights[model.places[unseen.vocabulary()]]
    )
    assert np.allclose(actual / actual.max(), expected / expected.max(), atol=1e-3)


def test_peak_memory_is_bounded_for_very_long_text():
    texts = pa.array([make_language_text("aa", 1, 2000) * 1500])
    tracemalloc.start()
    Spectrum.of(texts, 4)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 4 * texts.nbytes


def test_fit_is_independent_of_partitioning(labelled, model):
    refitted = fit_language_model(labelled.repartition(7), sample_size=90, landmarks=30)
    assert np.allclose(refitted.weights, model.weights, atol=1e-4)


def test_handles_edge_case_rows(spark, model):
    digit_prefixed_text = "1 " * 1_500_000 + make_language_text("bb", 1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, "日本語の文章です"),
        (8, digit_prefixed_text),
        (8, digit_prefixed_text),
        (None, make_language_text("cc", 1)),
    ]
    result = (
        identify_languages(with_conflicting_columns(table(spark, rows)), model)
        .drop("text")
        .collect()
    )
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in result}
    assert len(result) == len(rows) and {
        doc_id for doc_id in predictions if predictions[doc_id] == ("und", 0)
    } == {0, 1, 2, 4}
    assert (
        (predictions[8][0], predictions[None][0]) == ("bb", "cc")
        and predictions[7][0] in SYLLABLES
        and predictions[7][1] < 0.5
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], ("und", 0)),
        ([(1, "abc", "xx")], ("xx", 1)),
        ([(1, "abc", "yy"), (2, "abc", "xx")], ("xx", 0.5)),
    ],
)
def test_handles_zero_one_and_tied_training_languages(spark, rows, expected):
    model = fit_language_model(table(spark, rows, LABELLED_SCHEMA))
    assert rows_of(
        identify_languages(table(spark, [(1, "abc")]), model), "lang_pred", "score"
    ) == [expected]


def test_handles_empty_input(spark, model):
    assert identify_languages(table(spark, []), model).collect() == []
