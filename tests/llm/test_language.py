import random
import string

import numpy as np
import pytest

from namesieve.llm import queries
from namesieve.llm.language import (
    codeword_losses,
    generate_codewords,
    fit_languages,
    identify_languages,
)
from tests.helpers import assert_same_rows, records
from tests.llm.corpus import documents, generate_text


def generate_syllables(language):
    rng = random.Random(language)
    return [
        "".join(rng.choices(string.ascii_lowercase + "éжλ", k=2)) for _ in range(15)
    ]


@pytest.mark.parametrize("languages", [4, 5, 6, 40])
def test_decoding_corrects_single_bit_errors(languages):
    codewords = generate_codewords(languages)
    for bit_flip in 1 - 2 * np.eye(codewords.shape[1]):
        losses = codeword_losses(
            5.0 * codewords * bit_flip, codewords, np.ones(codewords.shape)
        )
        assert losses.argmin(axis=1).tolist() == list(range(languages))


@pytest.mark.parametrize("languages", [2, 12])
def test_identifies_language_of_unseen_texts(spark, languages):
    lang_codes = [f"l{i}" for i in range(languages)]
    train_rows = [
        (0, generate_text(n, 30, generate_syllables(lang)), lang)
        for lang in lang_codes
        for n in range(20)
    ]
    model = fit_languages(documents(spark, train_rows))
    unseen_rows = [
        (0, generate_text("unseen", 25, generate_syllables(lang)).upper(), lang)
        for lang in lang_codes
    ]
    misleading_prefix_row = (
        1,
        generate_text(1, 100, generate_syllables("l0"))
        + generate_text(2, 3_000, generate_syllables("l1")),
        "l1",
    )
    non_alpha_rows = [(2, text, "und") for text in (None, "", "12 + 3 …")]
    bilingual_row = (
        3,
        generate_text(3, 60, generate_syllables("l0"))
        + generate_text(4, 60, generate_syllables("l1")),
    )
    docs = documents(
        spark, [*unseen_rows, misleading_prefix_row, *non_alpha_rows, bilingual_row]
    )
    for row in records(identify_languages(docs, model, keep=["doc_id", "lang"])):
        assert row["ambiguous"] == (row["lang"] is None)
        assert (
            row["lang_pred"] == row["lang"]
            if row["lang"]
            else {row["lang_pred"], row["runner_up"]} == {"l0", "l1"}
        )
        assert 0 <= row["score"] <= 1 and (row["score"] == 0) == (row["lang"] == "und")


@pytest.mark.parametrize(
    "known, expected",
    [
        ([(1, "words", "aa")], ("aa", 1.0)),
        ([(1, "words"), (2, "1", "aa")], ("und", 0.0)),
    ],
)
def test_handles_zero_or_one_training_language(spark, known, expected):
    predictions_df = identify_languages(
        documents(spark, [(1, "other")]), fit_languages(documents(spark, known))
    )
    assert_same_rows(predictions_df.select("lang_pred", "score"), [expected])


def test_held_out_accuracy_on_sample_corpus(spark, sample_folder, realistic):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in realistic("documents")}
    predictions = records(queries.document_languages(spark, sample_folder))
    assert len(predictions) == len(true_labels)
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        >= 0.97
    )
