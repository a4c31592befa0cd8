"""Check that every document operator returns one result per row, regardless of row contents or extra columns."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from namesieve.llm.decontamination import find_contamination
from namesieve.llm.language import fit_languages, identify_languages
from namesieve.llm.licenses import scan_licenses
from namesieve.llm.mixing import cyclic_weights, plan_mix
from namesieve.llm.quality import fit_quality, score_quality
from namesieve.llm.repeats import remove_duplicate_spans
from namesieve.llm.simhash import group_near_duplicates
from namesieve.llm.token_counts import Tokenizer, count_tokens
from namesieve.llm.toxicity import fit_toxicity, score_toxicity
from tests.helpers import run_cases_concurrently
from tests.llm import corpus
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    COLLIDING_COLUMN_NAMES,
    LABELS_SCHEMA,
    edge_case_documents,
    documents,
    frame,
)

OPERATORS = {
    "licenses": lambda docs, labels, items, keep: scan_licenses(docs, keep=keep),
    "n_removed": lambda docs, labels, items, keep: remove_duplicate_spans(
        docs, keep=keep
    ),
    "fingerprint": lambda docs, labels, items, keep: group_near_duplicates(
        docs, keep=keep
    ),
    "lang_pred": lambda docs, labels, items, keep: identify_languages(
        docs, fit_languages(docs), keep=keep
    ),
    "taken": lambda docs, labels, items, keep: plan_mix(
        docs, cyclic_weights(docs), keep=keep
    ),
    "evidence": lambda docs, labels, items, keep: score_toxicity(
        docs, fit_toxicity(docs, labels), keep
    ),
    "n_hit": lambda docs, labels, items, keep: find_contamination(
        docs, items, keep=keep
    ),
    "n_tokens": lambda docs, labels, items, keep: count_tokens(
        docs, Tokenizer.load(), keep
    ),
    "score": lambda docs, labels, items, keep: score_quality(
        docs, fit_quality(docs, labels), keep
    ),
}


@pytest.fixture(scope="module")
def results(request, spark):
    def run_operator(result, is_empty):
        edge_cases = (
            edge_case_documents(),
            corpus.EDGE_CASE_LABELS,
            corpus.EDGE_CASE_ITEMS,
        )
        docs, labels, items = ([], [], []) if is_empty else edge_cases
        colliding_df = documents(spark, docs).withColumns(
            {name: F.lit("clash") for name in (*COLLIDING_COLUMN_NAMES, *OPERATORS)}
        )
        tables = frame(spark, LABELS_SCHEMA, labels), frame(
            spark, BENCHMARK_SCHEMA, items
        )
        return OPERATORS[result](colliding_df, *tables, colliding_df.columns).toArrow()

    return run_cases_concurrently(request, run_operator)


@pytest.mark.parametrize(
    "result, is_empty",
    [(result, is_empty) for result in OPERATORS for is_empty in (False, True)],
)
def test_returns_one_result_per_input_row(results, result, is_empty):
    actual = results[result, is_empty].result()
    assert Counter(actual["doc_id"].to_pylist()) == Counter(
        row[0] for row in edge_case_documents() if not is_empty
    )
    assert len(set(actual.column_names)) == len(actual.column_names)
    assert not any(
        value in (None, "clash") or value != value
        for value in actual[result].to_pylist()
    )
    assert actual["odd.name"].to_pylist() == ["clash"] * len(actual)
