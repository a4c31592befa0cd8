"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)

SYLLABLES = "ka lo mi ten ru sé bor an ix du".split()


def generate_text(seed, num_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


def table(schema, rows):
    """Build an Arrow table from tuples. Omitted trailing columns are null."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark, schema, rows):
    return spark.createDataFrame(table(schema, rows)).repartition(3)


def documents(spark, rows):
    return frame(spark, DOCUMENTS_SCHEMA, rows)


def edge_case_documents():
    """Return rows covering nulls in every column, duplicate rows and IDs, and empty, blank, periodic and long texts."""
    shared_text = generate_text("shared", 60)
    return [
        (1, shared_text, "aa", "web", len(shared_text)),
        (1, shared_text, "aa", "web", len(shared_text)),
        (2, f"{generate_text(2, 40)} {shared_text}", None, None, None),
        (2, generate_text("rival", 50), "bb", "web", -5),
        (None, generate_text("nameless", 30), "aa", "books", 7),
        (None, None, None, None, None),
        (3, None, "aa", "web", 0),
        (4, "", "bb", "", 0),
        (5, " \t\n", "aa", "web", 3),
        (6, "12 34 !!", "bb", "books", 8),
        (7, "x" * 3_000, "aa", "web", 3_000),
        (8, "é\x00🙂 " * 300, "bb", "Web", 1_200),
        (-9, generate_text("long", 200_000), "aa", "books", 2**40),
    ]


EDGE_CASE_LABELS = [(1, 1, 0)] * 2 + [
    (2, 1, 1),
    (2, 0, 0),
    (3, 1, 1),
    (7, 0, 1),
    (8,),
    (None, 0, 1),
    (-9, 1, 0),
]
EDGE_CASE_ITEMS = [
    (1, generate_text("rival", 12)),
    (1, generate_text("rival", 12)),
    (None, "12 34"),
    (2, None),
    (3, ""),
]
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "id variant label page size draw group rows first n marks kept weight rank epoch example _kept _salt odd.name"
).split()
