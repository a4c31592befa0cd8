import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from namesieve.llm import queries
from namesieve.llm.arrays import TextBuffer
from namesieve.llm.prefix_free import PrefixFreeParser
from namesieve.llm.repeats import remove_duplicate_spans, deduplicate_substrings
from tests.helpers import assert_same_rows, records, rows
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"\0", b"ab", b"abracadabra", b"\xff" * 9]), max_size=30
).map(b"".join)


@settings(deadline=None)
@given(st.lists(REPETITIVE_BYTES, min_size=1, max_size=4), st.integers(8, 40))
def test_prefix_free_parsing_sorts_all_suffixes(raw_texts, length):
    parser = PrefixFreeParser(length)
    text_buffer = TextBuffer.of(pa.array(raw_texts))
    phrases, repeated_windows = parser.parse(text_buffer)
    assert phrases.windows.lengths.sum() + repeated_windows.lengths.sum() == sum(
        max(len(text) - length + 1, 0) for text in raw_texts
    )

    suffix_order = parser.sort_suffixes(
        parser.contexts(text_buffer, phrases),
        phrases.trigger_starts - phrases.windows.starts,
    )
    starts = phrases.windows.starts[suffix_order.contexts] + suffix_order.offsets
    windows = [b"".join(raw_texts)[start : start + length] for start in starts]
    distinct_windows = sorted(
        {
            text[start : start + length]
            for text in raw_texts
            for start in range(len(text) - length + 1)
        }
    )
    assert windows == sorted(windows)
    assert [distinct_windows[rank] for rank in suffix_order.window_ranks] == windows


def generate_repetitive_texts():
    """Generate exact duplicates, a shared passage in varying contexts, edited copies and periodic texts."""
    rng = random.Random(1)
    passage = generate_text("passage", 30)
    texts = [
        generate_text(n, 12)[: rng.randrange(90)]
        + passage[rng.randrange(40) :]
        + generate_text(-n, 9)
        for n in range(60)
    ]
    texts += [texts[3]] * 20 + [
        passage[:n] + "#" + passage[n:] for n in range(0, 150, 7)
    ]
    return texts + [
        "ab" * 200,
        "b" + "ab" * 70,
        "z" * 99,
        "z" * 100,
        "z" * 101,
        passage * 3,
        "",
        None,
    ]


@pytest.mark.parametrize(
    "length, phrases_per_trigger", [(100, 1024), (100, 3), (21, 10)]
)
def test_removed_spans_match_brute_force(in_small_pieces, length, phrases_per_trigger):
    texts = generate_repetitive_texts()
    raw_texts = [(text or "").encode() for text in texts]
    deduped_df = remove_duplicate_spans(
        documents(in_small_pieces, enumerate(texts)),
        length,
        phrases_per_trigger=phrases_per_trigger,
    )
    actual = sorted(records(deduped_df), key=lambda row: row["doc_id"])
    for row, text, mask in zip(
        actual,
        raw_texts,
        brute_force.duplicate_byte_mask(raw_texts, length),
        strict=True,
    ):
        assert [
            (span["start"], span["end"]) for span in row["removed_spans"]
        ] == brute_force.runs(mask)
        assert row["kept"] == bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        assert (row["n_bytes"], row["n_removed"]) == (len(text), sum(mask))


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_text(1, 50)
    deduped_df = remove_duplicate_spans(
        documents(spark, [(None, text), (7, text), (7, text), (8, text), (8, text)])
    )
    assert_same_rows(
        deduped_df.selectExpr("doc_id", "n_removed / n_bytes"),
        [(None, 1), (7, 0), (7, 0), (8, 1), (8, 1)],
    )


def test_keeps_valid_utf8_and_drops_fully_duplicated_documents(spark):
    passage = generate_text(1, 40)
    docs = documents(
        spark,
        [
            (1, f"é{passage}é"),
            (2, f"own ĩ{passage}è words"),
            (3, passage),
            (4, None),
            (5, ""),
        ],
    )
    deduped_df = deduplicate_substrings(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(1, f"é{passage}é"), (2, "own  words"), (4, None), (5, "")],
    )


def test_repeated_passages_query_on_sample_corpus(spark, sample_folder, realistic):
    doc_ids, texts = zip(
        *sorted((doc["doc_id"], doc["text"].encode()) for doc in realistic("documents"))
    )
    expected = []
    for doc_id, text, mask in zip(
        doc_ids, texts, brute_force.duplicate_byte_mask(texts, 100)
    ):
        retained_bytes = np.frombuffer(text, np.uint8)[~np.frombuffer(mask, bool)]
        expected.append(
            (
                doc_id,
                len(text),
                sum(mask),
                len(brute_force.runs(mask)),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert any(row[2] for row in expected)
    assert sorted(rows(queries.repeated_passages(spark, sample_folder))) == expected
