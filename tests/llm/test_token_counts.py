import os

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from namesieve.llm.queries import read_table
from namesieve.llm.token_counts import Tokenizer, apply_edits, count_tokens, with_edits
from namesieve.llm.token_trees import LeafSplitter, TokenTree
from tests.helpers import assert_same_rows, records
from tests.llm.corpus import documents, generate_text

TEXT_FRAGMENTS = [
    "the",
    "ing",
    " ",
    "  ",
    "\n",
    "\t",
    "'",
    "s",
    "ll",
    ".",
    ",",
    "7",
    "é",
    "é",
    "語",
    "。",
    "\xa0",
    "\x1f",
    "🙂",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
EDITS_SCHEMA = "doc_id bigint, edit_id int, start int, length int, replacement string"


@pytest.fixture(scope="module")
def encode():
    return Tokenizer.load().encode


@pytest.fixture(scope="module")
def count_anew():
    """Return a reference token counter that encodes the full text with the same vocabulary in ``tokenizers``."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@settings(max_examples=500, deadline=None)
@given(
    TEXTS,
    st.lists(st.tuples(st.integers(0, 60), st.integers(0, 20), TEXTS), max_size=6),
    st.integers(1, 8),
)
def test_token_tree_counts_are_exact_after_edits(encode, text, edits, leaf_chars):
    splitter = LeafSplitter(encode, leaf_chars)
    tree = TokenTree.over(*splitter.leaves(text))
    for start, length, replacement in [(0, 0, ""), *edits]:
        start, end = min(start, len(text)), min(start + length, len(text))
        tree.replace(text, start, end, replacement, splitter)
        text = text[:start] + replacement + text[end:]
        assert (tree.chars[1], tree.tokens[1]) == (len(text), len(encode(text)))


@pytest.mark.parametrize("run", [9_999, 10_001, 1_100_000])
def test_counts_tokens_in_long_whitespace_runs(encode, count_anew, run):
    text = "a" + "\n" * run + " b\x1f" + "\n" * 10_002
    assert len(encode(text)) == count_anew(text)


def test_persisted_token_trees_update_incrementally(spark, tmp_path, count_anew):
    tokenizer = Tokenizer.load()
    long_text = generate_text(1, 30_000)
    counts_df = count_tokens(
        documents(
            spark, [(1, long_text), (2, None), (3, "short"), (None, "<|endoftext|>")]
        ),
        tokenizer,
    )
    edits = [
        (1, 2, 5, 3, None),
        *[(1, 1, 90_000, 0, "new")] * 2,
        (2, 1, 9, 9, "x"),
        (3, 1, None, 1, "y"),
    ]
    for batch in ("first", "second"):
        pending_df = with_edits(counts_df, spark.createDataFrame(edits, EDITS_SCHEMA))
        apply_edits(pending_df, tokenizer).write.parquet(f"{tmp_path}/{batch}")
        counts_df, long_text = (
            spark.read.parquet(f"{tmp_path}/{batch}"),
            f"{long_text[:5]}{long_text[8:90_000]}new{long_text[90_000:]}",
        )
    expected = {1: long_text, 2: "xx", 3: "short", None: "<|endoftext|>"}
    assert_same_rows(
        counts_df["doc_id", "text", "n_tokens"],
        [(*doc, count_anew(doc[1])) for doc in expected.items()],
    )
    assert 0 < sum(row["n_chars_encoded"] for row in records(counts_df)) < 1_500


def test_token_counts_match_reference_on_sample_corpus(
    spark, sample_folder, realistic, count_anew
):
    counts_df = count_tokens(
        read_table(spark, sample_folder, "documents"), Tokenizer.load()
    )
    expected = [
        (doc["doc_id"], count_anew(doc["text"])) for doc in realistic("documents")
    ]
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)
