import numpy as np

from namesieve.llm import queries
from namesieve.llm.quality import drop_low_quality, fit_quality, score_quality
from tests.helpers import assert_same_rows, records
from tests.llm.corpus import LABELS_SCHEMA, documents, frame, generate_text


def generate_corrupted_text(seed):
    """Generate low-quality text with symbol noise (odd seeds) or repeated words (even seeds)."""
    words = generate_text(seed, 40 + seed % 50).split()
    return " ".join(
        [f"{word}###" for word in words] if seed % 2 else np.repeat(words[:6], 20)
    )


def test_pseudo_labelling_classifies_corpus_from_few_labels(spark):
    texts = [
        generate_corrupted_text(n) if n < 100 else generate_text(n, 20 + n % 90)
        for n in range(400)
    ]
    docs = documents(
        spark, [(n, text, "aa", f"s{n % 3}") for n, text in enumerate(texts)]
    )
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [(n, int(n >= 100)) for n in range(76, 130)]
        + [(77, None), (None, 1), (999, 0)],
    )
    model = fit_quality(docs, labels, rounds=2, labels_per_round=10)
    assert model.pseudo_labels == {"content": 40, "page": 40}
    assert_same_rows(
        drop_low_quality(docs, model).select("doc_id"), [(n,) for n in range(100, 400)]
    )


def test_rejects_only_null_or_blank_texts_without_labels(spark):
    docs = documents(spark, [(1, generate_text(1, 20)), (2, None), (3, " ")])
    scored_df = score_quality(docs, fit_quality(docs, frame(spark, LABELS_SCHEMA, [])))
    assert_same_rows(
        scored_df.select("doc_id", "score"), [(1, 0.5), (2, 0.0), (3, 0.0)]
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_folder, realistic):
    true_labels = {label["doc_id"]: label["quality"] for label in realistic("labels")}
    predictions = records(queries.document_quality(spark, sample_folder))
    assert len(predictions) == len(realistic("documents"))
    held_out = [
        row for row in predictions if row["held_out"] and row["doc_id"] in true_labels
    ]
    for score_col in ("score", "content_score", "page_score"):
        assert (
            np.mean(
                [
                    (row[score_col] >= 0.5) == true_labels[row["doc_id"]]
                    for row in held_out
                ]
            )
            >= 0.97
        )
