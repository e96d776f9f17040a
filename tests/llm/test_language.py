import random

import numpy as np
import pyarrow as pa

from logkiln.llm import language
from logkiln.llm.language import LanguageModel, identify_language, train_language_model
from tests.llm.builders import make_documents_df

# Synthetic languages. The first two use the same letters in different orders.
SYLLABLES = {"aa": "ta ne ki ro su", "bb": "at en ik or us", "cc": "да ше мо 東 é"}
LABELLED_SCHEMA = "text string, lang string"


def random_sentence(lang: str, seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
    )


def test_classifies_held_out_texts_regardless_of_prefix(spark):
    train_rows = [
        (random_sentence(lang, n, 5 + n), lang) for lang in SYLLABLES for n in range(80)
    ]
    train_rows += [(None, "aa"), ("123", "dd"), ("no label", None), train_rows[0]]
    model = train_language_model(
        spark.createDataFrame(train_rows, LABELLED_SCHEMA), docs_per_language=40
    )
    cases = [
        (lang, random_sentence(lang, -n, 3 + n).upper())
        for lang in SYLLABLES
        for n in range(1, 30)
    ]
    cases += [
        ("bb", f"{random_sentence('cc', 0, 2000)} {random_sentence('bb', 0, 100_000)}")
    ]
    cases += [("und", None), ("und", ""), ("und", "12 + 🙂")]
    docs_df = make_documents_df(
        spark, [(n, text) for n, (_, text) in enumerate(cases)], "score"
    )
    predictions = identify_language(docs_df, model).orderBy("doc_id").collect()
    assert model.languages == list(SYLLABLES)
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in cases]
    assert all(
        0 < row.score <= 1 if row.lang_pred != "und" else row.score == 0
        for row in predictions
    )
    assert identify_language(make_documents_df(spark, []), model).count() == 0


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    predictions_df = identify_language(
        make_documents_df(spark, [(None, "a"), (None, "a")]), model, keep=[]
    )
    assert [tuple(row) for row in predictions_df.collect()] == [("und", 0.0)] * 2


def test_scores_match_exact_kernel_ridge_when_all_texts_are_landmarks(spark):
    def featurize(texts: list[str]) -> np.ndarray:
        batches = language._iter_chunk_batches(pa.array(texts))
        return np.concatenate(
            [presence * scale for _, _, presence, scale in batches]
        ).astype(float)

    train_rows = [
        (random_sentence(lang, n, 200)[:400], lang)
        for lang in SYLLABLES
        for n in range(12)
    ]
    test_texts = [random_sentence(lang, -1, 8) for lang in SYLLABLES]
    model = train_language_model(
        spark.createDataFrame(train_rows, LABELLED_SCHEMA), ridge=0.1
    )
    predictions = identify_language(
        make_documents_df(spark, list(enumerate(test_texts))), model
    ).collect()

    x_train = featurize([text for text, _ in train_rows])
    y_train = np.repeat(np.eye(3), 12, axis=0)
    coefficients = np.linalg.solve(
        x_train @ x_train.T + 0.1 * np.eye(len(x_train)), y_train
    )
    scores = featurize(test_texts) @ x_train.T @ coefficients
    assert np.allclose(
        [row.score for row in sorted(predictions)], scores.max(axis=1), atol=0.001
    )


def test_supports_many_languages(spark):
    train_rows = [
        ("".join(chr(0x4E00 + 4 * n + k) for k in range(4)), f"l{n}")
        for n in range(600)
    ]
    labelled_df = spark.createDataFrame(train_rows, LABELLED_SCHEMA)
    predictions_df = identify_language(labelled_df, train_language_model(labelled_df))
    assert predictions_df.filter("lang = lang_pred").count() == 600


def test_ties_resolve_to_first_language(spark):
    model = LanguageModel(
        ["aa", "bb"], np.ones((2**language._FEATURE_BITS, 2), np.float32)
    )
    assert (
        identify_language(make_documents_df(spark, [(1, "word")]), model)
        .first()
        .lang_pred
        == "aa"
    )
