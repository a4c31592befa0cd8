import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from namesieve.llm import queries
from namesieve.llm.block_max import BlockMaxIndex
from namesieve.llm.documents import in_fold
from namesieve.llm.toxicity import fit_toxicity, score_toxicity
from tests.helpers import assert_same_rows, records
from tests.llm.corpus import LABELS_SCHEMA, documents, frame, generate_text

# Synthetic stand-ins for toxic words.
TOXIC_WORDS = ("grobnik", "zwarf", "plugwort")


@pytest.mark.parametrize("count", [1, 15, 2_000])
def test_block_max_index_returns_exact_top_k_dot_products(count):
    rng = np.random.default_rng(count)
    matrix = rng.integers(1, 4, (1_000, 30)) * (rng.random((1_000, 30)) < 0.1) / 4
    index = BlockMaxIndex.of(*np.nonzero(matrix), matrix[matrix > 0], 30)
    for query in matrix[:50]:
        products = matrix @ query
        expected = np.argsort(-products, kind="stable")[
            : min(count, np.count_nonzero(products))
        ]
        actual, scores = index.top(np.flatnonzero(query), query[query > 0], count)
        assert (
            actual.tolist() == expected.tolist()
            and scores.tolist() == products[expected].tolist()
        )


def test_detects_toxic_words_at_any_position_and_ignores_duplicated_benign_words(spark):
    def make_toxic_text(n):
        return f"{generate_text(n, 60)} {TOXIC_WORDS[n % 3]} {generate_text(-n, 20 * n)} {TOXIC_WORDS[(n + 1) % 3]}!"

    texts = [make_toxic_text(n) for n in range(60)] + [
        f"{make_toxic_text(1)} bystander {n}" for n in range(20)
    ]
    texts += [generate_text(n, 80) for n in range(80, 400)]
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [(n, None, int(n < 80)) for n in range(400)]
        + [(0, None, None), (None, None, 1)],
    )
    model = fit_toxicity(documents(spark, enumerate(texts)), labels)

    unseen_texts = [
        f"{generate_text('long', 20_000)} “GROBNIKS”, zwarf",
        f"{generate_text('clean', 50)} bystander",
        "",
        None,
    ]
    toxic_row, *clean_rows = records(
        score_toxicity(documents(spark, enumerate(unseen_texts)), model).orderBy(
            "doc_id"
        )
    )
    assert toxic_row["score"] > 0.9 and toxic_row["words"] == ["grobniks", "zwarf"]
    assert [
        (example["doc_id"] < 80, example["label"]) for example in toxic_row["evidence"]
    ] == [(True, 1)] * 3
    assert [row["score"] < 0.1 for row in clean_rows] == [True] * 3


def test_learns_rare_toxic_word_that_always_cooccurs_with_common_one(spark):
    common, rare, _ = TOXIC_WORDS
    texts = [
        f"{generate_text(n, 40)} {common} {generate_text(-n - 1, 40)} {rare * (n < 13)}"
        for n in range(80)
    ]
    texts += [f"{texts[20]} bystander {generate_text(n, 2)}" for n in range(80, 100)]
    texts += [generate_text(n, 80) for n in range(100, 600)]
    labels = frame(spark, LABELS_SCHEMA, [(n, None, int(n < 100)) for n in range(600)])
    model = fit_toxicity(documents(spark, enumerate(texts)), labels)

    unseen_texts = [
        f"{generate_text('unseen', 60)} {word}" for word in (rare, "bystander")
    ]
    scored = records(
        score_toxicity(documents(spark, enumerate(unseen_texts)), model).orderBy(
            "doc_id"
        )
    )
    assert [(row["words"], row["score"] >= 0.5) for row in scored] == [
        ([rare], True),
        ([], False),
    ]


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    rng = random.Random(0)
    toxic_words = ["".join(rng.choices("cfghjpqvwyz", k=9)) for _ in range(1_200)]
    texts = [f"{word} {n}" for word in toxic_words for n in range(4)] + [
        generate_text(n, 6) for n in range(15_000)
    ]
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [(n, None, int(n < 4 * len(toxic_words))) for n in range(len(texts))],
    )
    model = fit_toxicity(documents(spark, enumerate(texts)), labels)
    scored = records(score_toxicity(documents(spark, enumerate(toxic_words)), model))
    assert [row["score"] > 0.9 for row in scored] == [True] * len(toxic_words)


def test_scores_are_zero_without_toxic_examples(spark):
    docs = documents(spark, [(1, "zwarf"), (2, None)])
    scored = score_toxicity(docs, fit_toxicity(docs, frame(spark, LABELS_SCHEMA, [])))
    assert_same_rows(scored.select("doc_id", "score"), [(1, 0.0), (2, 0.0)])


def test_holdout_accuracy_on_realistic_corpus(spark, sample_folder, realistic):
    """Cross-validate, since a single fold has few toxic documents. Fold 0 is scored by the query itself."""
    docs, labels = (
        queries.read_table(spark, sample_folder, name)
        for name in ("documents", "labels")
    )

    def score_holdout_fold(fold):
        if fold == 0:
            return records(
                queries.document_toxicity(spark, sample_folder).filter("held_out")
            )
        model = fit_toxicity(docs, labels.filter(~in_fold(5, fold)))
        return records(score_toxicity(docs.filter(in_fold(5, fold)), model))

    with ThreadPoolExecutor() as pool:
        scores = {
            row["doc_id"]: row["score"]
            for scored in pool.map(score_holdout_fold, range(5))
            for row in scored
        }
    assert len(scores) == docs.count()
    for toxic, min_recall in ((1, 0.75), (0, 0.95)):
        class_scores = [
            scores[label["doc_id"]]
            for label in realistic("labels")
            if label["toxic"] == toxic
        ]
        assert np.mean((np.array(class_scores) >= 0.5) == toxic) >= min_recall
