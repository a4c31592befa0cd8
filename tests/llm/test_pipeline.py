import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from namesieve.llm.queries import read_table
from tests.helpers import records
from tests.llm import brute_force, corpus


@pytest.fixture(scope="module")
def stages(spark, sample_folder, tmp_path_factory):
    """Return the pipeline's input rows followed by the output rows of each stage."""
    output_dir = tmp_path_factory.mktemp("stages")
    dfs = [read_table(spark, sample_folder, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, dfs[-1], sample_folder).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
        dfs.append(read_table(spark, output_dir, name))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    return [records(df.orderBy("doc_id")) for df in dfs]


def ids(docs):
    return [doc["doc_id"] for doc in docs]


def test_quality_filter_agrees_with_labels(stages, realistic):
    retained_ids = set(ids(stages[1]))
    labels = realistic("labels")
    assert sum(
        (label["doc_id"] in retained_ids) != label["quality"] for label in labels
    ) <= 0.01 * len(labels)


def test_keeps_first_document_per_near_duplicate_group(stages):
    fingerprints = [brute_force.simhash(doc["text"]) for doc in stages[1]]
    components = brute_force.connected_components(
        fingerprints, brute_force.close_pairs(fingerprints, 3)
    )
    first_ids = {
        components[value]: doc_id
        for value, doc_id in reversed(list(zip(fingerprints, ids(stages[1]))))
    }
    assert ids(stages[2]) == sorted(first_ids.values()) != ids(stages[1])


def test_removes_duplicate_substrings(stages):
    texts = [doc["text"].encode() for doc in stages[2]]
    expected = []
    for doc, text, mask in zip(
        stages[2], texts, brute_force.duplicate_byte_mask(texts, 100)
    ):
        deduped_text = bytes(
            0xFF if is_duplicate else byte for byte, is_duplicate in zip(text, mask)
        ).decode(errors="ignore")
        expected += [
            {**doc, "text": deduped_text, "n_chars": len(deduped_text)}
        ] * bool(deduped_text.strip())
    assert stages[3] == expected != stages[2]


def test_drops_contaminated_documents(stages, realistic):
    ngram_index = brute_force.build_ngram_index(
        [(item["item_id"], item["text"]) for item in realistic("benchmark")], 10
    )
    expected = [
        doc
        for doc in stages[3]
        if not brute_force.contamination(doc["text"], ngram_index)[1]
    ]
    assert stages[4] == expected != stages[3]


def test_mixing_preserves_total_word_count(stages):
    words_before, words_after = (
        sum(len(brute_force.tokenize(doc["text"])) for doc in stages[n]) for n in (4, 5)
    )
    assert (
        abs(words_before - words_after) <= len({doc["source"] for doc in stages[4]}) / 2
    )
    assert set(ids(stages[5])) < set(ids(stages[4])) and max(
        doc["epoch"] for doc in stages[5]
    ) in (2, 3)


@pytest.mark.parametrize("is_empty", [False, True])
def test_handles_edge_case_and_empty_tables(spark, tmp_path, is_empty):
    tables = {
        "documents": corpus.table(
            corpus.DOCUMENTS_SCHEMA, corpus.edge_case_documents()
        ),
        "labels": corpus.table(corpus.LABELS_SCHEMA, corpus.EDGE_CASE_LABELS),
        "benchmark": corpus.table(corpus.BENCHMARK_SCHEMA, corpus.EDGE_CASE_ITEMS),
    }
    for name, table in tables.items():
        for column in corpus.COLLIDING_COLUMN_NAMES:
            table = table.append_column(column, pa.repeat("clash", len(table)))
        pq.write_table(table[:0] if is_empty else table, tmp_path / f"{name}.parquet")
    actual = records(corpus_pipeline.run(spark, str(tmp_path)))
    assert (-9 in ids(actual)) != is_empty
    assert len({(doc["text"], doc["epoch"]) for doc in actual}) == len(actual)
    assert all(
        doc["odd.name"] == doc["size"] == "clash" and doc["n_words"] > 0
        for doc in actual
    )
