import random

import numpy as np
import pyarrow as pa
import pytest

from shopstream.llm import language, plans
from shopstream.llm.ftrl import Ftrl, fit_temperature, softmax
from shopstream.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language_confidence,
    train_language_model,
)
from tests.llm.corpora import (
    documents,
    make_df,
    read_table_rows,
    with_conflicting_columns,
)

LABELLED_SCHEMA = pa.schema({"text": pa.string(), "lang": pa.string()})

# Syllables for the synthetic test languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta"],
    "bb": ["sch", "ung", "ta", "ör"],
    "cc": ["да", "ни", "ко"],
}


def generate_text(lang: str, seed: int, words: int = 30) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(lang, seed), lang) for lang in SYLLABLES for seed in range(40)
    ]
    return with_conflicting_columns(
        make_df(
            spark,
            [*rows, *rows[:1] * 30, (None, "dd"), ("123", "dd"), ("text", None)],
            LABELLED_SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_examples=60)


def test_identifies_languages_of_held_out_documents(spark, sample_corpus):
    lang_by_doc_id = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(sample_corpus, "documents")
    }
    held_out = (
        plans.predicted_languages(spark, sample_corpus).filter("held_out").collect()
    )
    accuracy = np.mean(
        [row.lang_pred == lang_by_doc_id[row.doc_id] for row in held_out]
    )
    assert len(held_out) == pytest.approx(len(lang_by_doc_id) / 4, rel=0.1)
    assert accuracy > 0.97
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.05)


def test_handles_edge_case_texts(spark, model):
    mixed_text = f"{generate_text('aa', 0, 3)} {generate_text('bb', 0, 300_000)}"
    texts = [
        None,
        "",
        "12 !? 😀",
        generate_text("cc", 99).upper(),
        mixed_text,
        "漢字だけの文章です",
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(
            documents(spark, list(enumerate(texts))), "score", "lang"
        ),
        model,
    )
    *undetermined, upper_case, mixed, unseen_language = (
        predictions_df.orderBy("doc_id").select("lang_pred", "score").collect()
    )
    assert model.languages == ("aa", "bb", "cc")
    assert undetermined == [("und", 0)] * 3
    assert (upper_case.lang_pred, mixed.lang_pred) == ("cc", "bb")
    assert unseen_language.score < 0.5 < upper_case.score <= 1


def test_filter_preserves_rows_in_known_languages(spark, model):
    docs_df = with_conflicting_columns(
        documents(
            spark, [(None, generate_text("aa", 99))] * 2 + [(1, None), (2, "漢字だけ")]
        ),
        "score",
    )
    assert (
        filter_by_language_confidence(docs_df, model).collect()
        == docs_df.filter("doc_id IS NULL").collect()
    )


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    empty_model = train_language_model(
        make_df(spark, [("text", None)], LABELLED_SCHEMA)
    )
    docs_df = documents(spark, [(1, "text"), (2, "42")])
    assert (
        identify_languages(docs_df, empty_model).select("lang_pred", "score").collect()
        == [("und", 0)] * 2
    )
    assert filter_by_language_confidence(docs_df, empty_model).collect() == [
        (1, "text")
    ]


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.npz"))
    loaded = LanguageModel.load(spark, str(tmp_path / "model.npz"))
    texts = pa.array([generate_text("bb", 99)])
    assert loaded.languages == model.languages
    assert (loaded.logits(texts) == model.logits(texts)).all()


def test_trains_on_single_example(spark):
    single_example_model = train_language_model(
        make_df(spark, [("text", "en")], LABELLED_SCHEMA)
    )
    assert identify_languages(
        documents(spark, [(1, "other")]), single_example_model
    ).collect() == [(1, "other", "en", 1)]


def test_stronger_l1_penalty_increases_sparsity(labelled, model):
    sparse_model = train_language_model(
        labelled, max_examples=60, optimizer=Ftrl(l1=0.5)
    )
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < 0.7 * np.count_nonzero(model.weights)
    )


def test_logits_are_independent_of_chunk_size(model, monkeypatch):
    texts = pa.array([generate_text("aa", 1), None, generate_text("bb", 1)])
    expected = model.logits(texts)
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    assert model.logits(texts) == pytest.approx(expected)
    assert model.logits(texts[2:]) == pytest.approx(expected[2:])


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5_000, 3))
    labels = rng.multinomial(1, softmax(logits)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
