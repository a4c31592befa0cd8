"""Document quality scoring with co-training (Blum and Mitchell, 1998).

One classifier uses only content features and the other only page features (``quality_views``). Both are first
trained on the labelled examples. In each round, each scores all unlabelled documents and adds its most confident
predictions to the other's training set as pseudo-labels. Finally, each view is calibrated on out-of-fold
predictions for the true labels, and the two are combined into one weighted score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.llm.arrays import TextBuffer
from namesieve.llm.documents import (
    DEFAULT_KEEP_COLUMNS,
    PASSTHROUGH_COLUMN,
    pack_passthrough_columns,
    sample_labels,
    unpack_passthrough_columns,
)
from namesieve.llm.logistic import LogisticModel, calibrate, fit_logistic, sigmoid
from namesieve.llm.quality_views import PENALTIES, extract_view_features, page_fields
from namesieve.llm.tasks import Columns, map_batches, map_texts
from namesieve.scratch import checkpoint

QUALITY_THRESHOLD = 0.5

_STUDENT_VIEW = {"content": "page", "page": "content"}
_CALIBRATION_FOLDS = 4
_EXAMPLE_SCHEMA = "example bigint, content binary, page binary, label int"


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, the model that combines them, and the number of pseudo-labels each received."""

    views: dict[str, LogisticModel]
    combiner: LogisticModel
    pseudo_labels: dict[str, int]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    rounds: int = 3,
    labels_per_round: int = 250,
    confidence: float = 0.9,
) -> QualityModel:
    """Co-train a model on all ``docs``, given ``labels`` (``doc_id``, ``quality``) for a subset: 1 is good, 0 is bad.

    At most ``max_examples`` labels are sampled by hash; all other documents are treated as unlabelled. In each of the
    ``rounds``, each view pseudo-labels its ``labels_per_round`` most confident documents per class for the other view,
    provided their probability is at least ``confidence``. Examples are deduplicated, and null labels and texts with
    no words are ignored.
    """
    labelled = docs.select("doc_id", "text", page_fields(docs)).join(
        sample_labels(labels, docs, "quality", max_examples), "doc_id", "left"
    )
    schema = "content binary, page binary, has_words boolean"
    features_df = map_texts(
        labelled, _pack_view_features, schema, ["label"], ["page"]
    ).filter("has_words")
    pool = checkpoint(
        features_df.selectExpr(
            "xxhash64(content, page) AS example", "content", "page", "label"
        )
    )
    ground_truth = (
        pool.dropna(subset="label")
        .distinct()
        .orderBy("example", "label")
        .limit(max_examples)
        .toArrow()
    )

    pseudo_labelled = {view: ground_truth[:0] for view in _STUDENT_VIEW}
    for _ in range(rounds):
        models = {
            view: _fit_view(view, ground_truth, pseudo_labelled[view])
            for view in _STUDENT_VIEW
        }
        used_ids = np.concatenate(
            [examples["example"].to_numpy() for examples in pseudo_labelled.values()]
        )
        selected = _select_pseudo_labels(
            pool.filter("label IS NULL"), models, used_ids, labels_per_round, confidence
        )
        for teacher, student in _STUDENT_VIEW.items():
            new_examples = selected.filter(
                pc.equal(selected["teacher"], teacher)
            ).select(ground_truth.column_names)
            pseudo_labelled[student] = pa.concat_tables(
                [pseudo_labelled[student], new_examples.cast(ground_truth.schema)]
            )
    return _fit_ensemble(ground_truth, pseudo_labelled)


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = DEFAULT_KEEP_COLUMNS
) -> DataFrame:
    """Add ``score``, the probability that a document is good, and the per-view ``content_score`` and ``page_score``.

    Null texts and texts with no words score 0. A null or missing ``source``, ``lang`` or ``n_chars`` is treated as
    its own value. Rows are scored independently, regardless of id. A model trained without labels scores every text
    that has words as 0.5.
    """

    def score_batch(texts: TextBuffer, rows: pa.RecordBatch) -> Columns:
        features, has_words = extract_view_features(texts, rows["page"])
        margins = {
            view: model.views[view].margins(features[view]) for view in _STUDENT_VIEW
        }
        combined = model.combiner.probabilities(np.column_stack(list(margins.values())))
        scores = {
            "score": combined,
            **{f"{view}_score": sigmoid(margins[view]) for view in margins},
        }
        return {name: values * has_words for name, values in scores.items()}

    return map_texts(
        docs,
        score_batch,
        "score double, content_score double, page_score double",
        keep,
        [page_fields(docs)],
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all input columns."""
    input_cols = [
        name for name in ("text", "source", "lang", "n_chars") if name in docs.columns
    ]
    scored = score_quality(
        docs.select(*input_cols, pack_passthrough_columns(docs.columns)),
        model,
        keep=[PASSTHROUGH_COLUMN],
    )
    return unpack_passthrough_columns(scored.filter(F.col("score") >= threshold))


def _pack_view_features(texts: TextBuffer, rows: pa.RecordBatch) -> Columns:
    features, has_words = extract_view_features(texts, rows["page"])
    return {
        "has_words": has_words,
        **{view: [row.tobytes() for row in features[view]] for view in features},
    }


def _unpack_view_features(examples: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    packed = b"".join(examples[view].to_pylist())
    return np.frombuffer(packed, np.float16).reshape(
        len(examples), len(PENALTIES[view])
    )


def _fit_view(view: str, *examples: pa.Table) -> LogisticModel:
    training_set = pa.concat_tables(examples)
    return fit_logistic(
        _unpack_view_features(training_set, view),
        training_set["label"].to_numpy(),
        PENALTIES[view],
    )


def _select_pseudo_labels(
    pool: DataFrame,
    models: dict[str, LogisticModel],
    used: np.ndarray,
    most: int,
    confidence: float,
) -> pa.Table:
    """Select the top ``most`` examples by confidence per ``teacher`` view and ``label``, excluding ids in ``used``."""
    find_candidates = partial(
        _find_pseudo_label_candidates, models, used, most, confidence
    )
    candidates = map_batches(
        pool, find_candidates, f"{_EXAMPLE_SCHEMA}, teacher string, certainty double"
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("teacher", "label").orderBy(F.desc("certainty"), "example")
    )
    return (
        candidates.withColumn("place", rank)
        .filter(F.col("place") <= most)
        .toArrow()
        .sort_by("example")
    )


def _find_pseudo_label_candidates(
    models: dict[str, LogisticModel],
    used: np.ndarray,
    most: int,
    confidence: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in batches:
        example_ids, unique_idx = np.unique(
            batch["example"].to_numpy(), return_index=True
        )
        unused_examples = batch.take(unique_idx[~np.isin(example_ids, used)])
        for teacher, model in models.items():
            margins = model.margins(_unpack_view_features(unused_examples, teacher))
            for label, class_margins in enumerate((-margins, margins)):
                top_k = np.argsort(-class_margins, kind="stable")[:most]
                top_k = top_k[sigmoid(class_margins[top_k]) >= confidence]
                label_cols = {
                    "label": [label] * len(top_k),
                    "teacher": [teacher] * len(top_k),
                }
                example_cols = {
                    name: unused_examples[name].take(top_k)
                    for name in unused_examples.column_names
                }
                yield {**example_cols, **label_cols, "certainty": class_margins[top_k]}


def _fit_ensemble(
    ground_truth: pa.Table, pseudo_labelled: dict[str, pa.Table]
) -> QualityModel:
    """Calibrate each view on its out-of-fold margins for the true labels, then fit the ensemble weights."""
    labels = ground_truth["label"].to_numpy()
    folds = np.arange(len(ground_truth)) % _CALIBRATION_FOLDS
    views, calibrated_margins = {}, []
    for view, pseudo_examples in pseudo_labelled.items():
        features = _unpack_view_features(ground_truth, view)
        margins = np.zeros((len(ground_truth), 1))
        for fold in range(_CALIBRATION_FOLDS):
            fold_model = _fit_view(
                view, ground_truth.filter(folds != fold), pseudo_examples
            )
            margins[folds == fold, 0] = fold_model.margins(features[folds == fold])
        calibrator = calibrate(margins, labels)
        full_model = _fit_view(view, ground_truth, pseudo_examples)
        views[view] = LogisticModel(
            full_model.weights * calibrator.weights[0],
            full_model.bias * calibrator.weights[0] + calibrator.bias,
        )
        calibrated_margins.append(calibrator.margins(margins))
    combiner = calibrate(np.column_stack(calibrated_margins), labels)
    return QualityModel(
        views,
        combiner,
        {
            view: len(pseudo_examples)
            for view, pseudo_examples in pseudo_labelled.items()
        },
    )
