import hashlib
import random
from difflib import SequenceMatcher

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from namesieve.llm import queries
from namesieve.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from namesieve.llm.suffix_arrays import build_suffix_array
from namesieve.scratch import checkpoint
from tests.helpers import assert_same_rows, records
from tests.llm import brute_force
from tests.llm.corpus import BENCHMARK_SCHEMA, documents, frame, generate_text


@given(st.lists(st.integers(-1, 2), max_size=60))
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, -1]
    suffix_array = build_suffix_array(np.array(symbols)).tolist()
    suffixes = [symbols[start : symbols.index(-1, start)] for start in suffix_array]
    assert sorted(suffix_array) == [
        start for start, symbol in enumerate(symbols) if symbol >= 0
    ]
    assert suffixes == sorted(suffixes)


@pytest.mark.parametrize(
    "session, block_bytes",
    [("in_small_pieces", 2**20), ("in_small_pieces", 500), ("spark", 500)],
)
def test_contamination_matches_brute_force(request, session, block_bytes):
    session = request.getfixturevalue(session)
    rng = random.Random(2)

    def make_text(num_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(num_words)
        )

    items = [(n, make_text(rng.randint(7, 16))) for n in range(20)]
    items += [(3, make_text(12)), (None, "É 7"), (30, None), (31, "?")]
    texts = [make_text(rng.randint(0, 80)) for _ in range(80)] + [
        None,
        "",
        "é 7",
        "É",
        "7 É-7",
        "a " * 2_000,
    ]
    texts += [" ".join(item for _, item in items[:20])] * 45
    benchmark = frame(session, BENCHMARK_SCHEMA, items + items[:2])
    actual = records(
        find_contamination(
            documents(session, enumerate(texts)), benchmark, 10, block_bytes
        )
    )
    assert len(actual) == len(texts) and 0 < sum(
        row["n_hit"] > 0 for row in actual
    ) < len(texts)
    for row in actual:
        hit_mask, item_ids = brute_force.contamination(
            texts[row["doc_id"]], brute_force.build_ngram_index(items, 10)
        )
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(hit_mask),
            sum(hit_mask),
            item_ids,
        )
        assert [
            (span["start"], span["end"]) for span in row["hit_spans"]
        ] == brute_force.runs(hit_mask)


def test_multi_block_benchmark_does_not_checkpoint_corpus(spark, monkeypatch):
    checkpoints = []

    def record_checkpoint(df):
        checkpoints.append(checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr("namesieve.llm.decontamination.checkpoint", record_checkpoint)
    items = [(n, generate_text(f"item {n}", 10 + n)) for n in range(8)]
    texts = [f"{generate_text(n, 2_000)} {item}" for n, item in items] + [
        generate_text(n, 2_000) for n in range(8, 30)
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = frame(spark, BENCHMARK_SCHEMA, items)
    assert_same_rows(
        find_contamination(docs, benchmark, block_bytes=200).select(
            "doc_id", "longest_match", "item_ids"
        ),
        [(n, 10 + n, [str(n)]) for n in range(8)] + [(n, 0, []) for n in range(8, 30)],
    )
    assert len(checkpoints) > 2 and sum(
        df.toArrow().nbytes for df in checkpoints
    ) < len(texts[0])


def test_reports_longest_matches_and_offsets(spark):
    benchmark = frame(
        spark, BENCHMARK_SCHEMA, [(1, "a b c d e f"), (2, "x y z"), (3, "nowhere")]
    )
    docs = documents(
        spark,
        [
            (9, "b c d e"),
            (7, "q q B, c d e q b c d e"),
            (8, "y z a b"),
            (None, "y z"),
            (6, "c d"),
        ],
    )
    assert_same_rows(
        find_longest_matches(docs, benchmark), [("1", 4, 7, 2, 1), ("2", 2, 8, 0, 1)]
    )
    assert_same_rows(
        find_contamination(docs, benchmark, window=3).select("doc_id", "longest_match"),
        [(9, 4), (7, 4), (8, 0), (None, 0), (6, 0)],
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark, window=3).select("doc_id"),
        [(8,), (None,), (6,)],
    )


def test_longest_matches_agree_with_difflib(spark):
    rng = random.Random(5)
    items, texts = (
        [rng.choices("aaab", k=rng.randint(20, 90)) for _ in range(count)]
        for count in (25, 40)
    )
    texts += [["c", *item[3:], "c", *item] for item in items[:5]] * 2
    matches = [
        [
            SequenceMatcher(None, text, item, False).find_longest_match()
            for item in items
        ]
        for text in texts
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = frame(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))

    longest_per_text = [
        max((m.size for m in text_matches if m.size >= 17), default=0)
        for text_matches in matches
    ]
    assert_same_rows(
        find_contamination(docs, benchmark, 17).select("doc_id", "longest_match"),
        enumerate(longest_per_text),
    )
    longest_per_item = [
        min((-m.size, n, m.a, m.b) for n, m in enumerate(item_matches))
        for item_matches in zip(*matches)
    ]
    expected = [
        (str(n), -neg_length, *location)
        for n, (neg_length, *location) in enumerate(longest_per_item)
    ]
    assert_same_rows(find_longest_matches(docs, benchmark), expected)


def test_very_long_and_periodic_items_match_in_full(spark):
    long_text = generate_text("book", 150_000)
    repeated_word = "om "
    benchmark = frame(
        spark, BENCHMARK_SCHEMA, [(1, long_text), (2, repeated_word * 150_000)]
    )
    docs = documents(
        spark,
        [
            (1, f"see {long_text} there"),
            (2, repeated_word * 100_000),
            (3, f"hum {repeated_word * 200_000}"),
        ],
    )
    assert_same_rows(
        find_contamination(docs, benchmark).select("doc_id", "n_hit", "longest_match"),
        [(1, 150_000, 150_000), (2, 100_000, 100_000), (3, 200_000, 150_000)],
    )
    assert_same_rows(
        find_longest_matches(docs, benchmark),
        [("1", 150_000, 1, 1, 0), ("2", 150_000, 3, 1, 0)],
    )


def test_contamination_query_on_sample_corpus(spark, sample_folder, realistic):
    ngram_index = brute_force.build_ngram_index(
        [(item["item_id"], item["text"]) for item in realistic("benchmark")], 10
    )
    expected = []
    for doc in realistic("documents"):
        hit_mask, item_ids = brute_force.contamination(doc["text"], ngram_index)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                len(hit_mask),
                sum(hit_mask),
                len(item_ids),
                digest,
                any(hit_mask),
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, sample_folder).drop("longest_match"),
        expected,
    )
