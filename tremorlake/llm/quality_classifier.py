"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labeling functions vote on every document, a label model turns the votes into a
probability, and those soft labels train a linear scorer over hashed word features. The scorer uses
word spelling and shape rather than the labeling functions' metrics, so it also generalizes to
documents on which they abstain or disagree.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, pmod, posexplode, xxhash64

from tremorlake.functions import ColumnOrName
from tremorlake.llm.label_model import LabelingFunction, LabelModel, fit_label_model
from tremorlake.llm.measures import compute_text_metrics
from tremorlake.llm.texts import Words, map_chunks, factorize
from tremorlake.workspace import staged

LABELING_FUNCTIONS = (
    LabelingFunction("symbols", "n_symbols > 1 + 0.15 * n_words", "n_symbols = 0"),
    LabelingFunction(
        "letters",
        "n_letters + n_digits < 0.8 * word_chars - 8",
        "n_letters > 0.9 * word_chars",
    ),
    LabelingFunction(
        "letter_words",
        "n_letter_words < 0.8 * n_words - 3",
        "n_letter_words > 0.95 * n_words",
    ),
    LabelingFunction(
        "capitals", "n_capitals > 4 + 0.3 * n_letters", "n_capitals < 0.15 * n_letters"
    ),
    LabelingFunction(
        "exclamations", "n_exclamations > 2 + 0.2 * n_words", "n_exclamations = 0"
    ),
    LabelingFunction(
        "decoration",
        "n_symbols + n_exclamations > 2 + 0.2 * n_words",
        "n_symbols + n_exclamations <= 0.02 * n_words",
    ),
    LabelingFunction(
        "echoes",
        "n_echo_words > 2 + 0.2 * n_words",
        "n_echo_words <= 1 + 0.05 * n_words",
    ),
    LabelingFunction(
        "repeats", "n_repeat_words > 0.6 * n_words", "n_repeat_words <= 0.3 * n_words"
    ),
    LabelingFunction(
        "top_word", "n_top_word > 4 + 0.2 * n_words", "n_top_word <= 3 + 0.15 * n_words"
    ),
    LabelingFunction(
        "vocabulary",
        "n_words >= 20 AND n_distinct_words < 2.5 * sqrt(n_words)",
        "n_distinct_words >= least(0.6 * n_words, 5 * sqrt(n_words))",
    ),
)

TRAINING_SAMPLE_SIZE = 20_000

# Three feature families, each hashed to its own bucket range: spelling, shape and shape bigrams.
_BUCKET_BITS = 8
_NUM_FEATURES = 3 << _BUCKET_BITS
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()[]-/@+=_",
    "#$%&*<>\\^`{|}~",
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)
_L2_PENALTY = 1e-5
_DOCS_PER_TASK = 4000


@dataclass(frozen=True)
class QualityScorer:
    """A linear model over hashed features, with the label model that produced its training labels."""

    weights: np.ndarray
    intercept: float
    label_model: LabelModel

    def score(self, text: ColumnOrName) -> Column:
        """Return a quality score from 0 (low) to 1 (high). A text with no words scores 0."""
        weights, intercept = self.weights, self.intercept

        def predict_proba(texts: list[bytes]) -> np.ndarray:
            features = hashed_features(texts)
            return (
                features.any(axis=1)
                * (1 + np.tanh((features @ weights + intercept) / 2))
                / 2
            )

        return map_chunks(text, predict_proba, pa.float64())


def train_scorer(
    docs: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    training_docs: int = TRAINING_SAMPLE_SIZE,
) -> QualityScorer:
    """Fit the label model on all documents, then train the scorer on a soft-labeled sample.

    Sampling is hash-based and selects `training_docs` documents on average, or all of them if there
    are fewer. The sample is deduplicated by text. Texts with no words are excluded; if that leaves
    no examples, the scorer accepts every text with at least one word.
    """
    metrics = docs.select(compute_text_metrics("text").alias("measures")).select(
        "measures.*"
    )
    label_model = fit_label_model(metrics.filter("n_words > 0"), labeling_functions)

    is_sampled = (
        pmod(xxhash64("doc_id", "text"), lit(max(docs.count(), 1))) < training_docs
    )
    examples = (
        docs.filter(is_sampled)
        .select("text")
        .distinct()
        .select(
            compute_text_metrics("text").alias("measures"),
            map_chunks("text", _feature_vectors, pa.list_(pa.float32())).alias(
                "features"
            ),
        )
        .select("measures.*", "features")
        .filter("n_words > 0")
        .select("features", label_model.posterior().alias("good"))
    )
    with staged(examples) as examples:
        num_examples = examples.count()
        if not num_examples:
            return QualityScorer(np.zeros(_NUM_FEATURES), 1.0, label_model)
        estimator = LogisticRegression(
            weightCol="weight", regParam=_L2_PENALTY, standardization=False, tol=1e-4
        )
        model = estimator.fit(
            _expand_soft_labels(examples).coalesce(num_examples // _DOCS_PER_TASK + 1)
        )
    return QualityScorer(model.coefficients.toArray(), model.intercept, label_model)


def score_quality(docs: DataFrame, scorer: QualityScorer) -> DataFrame:
    """Return `doc_id`, `score` and `kept` (score >= 0.5) for each row of `docs`.

    The score depends only on the text, so null ids and duplicate rows are preserved. A null or
    empty text scores zero.
    """
    scored = docs.select("doc_id", scorer.score("text").alias("score"))
    return scored.withColumn("kept", col("score") >= 0.5)


def filter_by_quality(docs: DataFrame, scorer: QualityScorer) -> DataFrame:
    """Filter to the rows that `score_quality` keeps, preserving all columns without a shuffle."""
    return docs.filter(scorer.score("text") >= 0.5)


def hashed_features(texts: list[bytes]) -> np.ndarray:
    """Return one feature row per text: the square root of the fraction of words in each bucket."""
    words = Words.of(texts)
    data = np.frombuffer(words.data, np.uint8)
    text_indices = words.owners()
    lengths = words.stops - words.starts
    first, middle, last = (
        data[offsets].astype(np.int64)
        for offsets in (words.starts, words.starts + lengths // 2, words.stops - 1)
    )
    has_prev_word = np.diff(text_indices, prepend=-1) == 0
    is_repeat = has_prev_word & (np.diff(factorize(words.strings()), prepend=-1) == 0)

    spelling = first | middle << 8 | last << 16 | lengths << 24
    shape = (
        is_repeat
        | _CHAR_CLASS_BY_BYTE[first] << 1
        | _CHAR_CLASS_BY_BYTE[middle] << 4
        | _CHAR_CLASS_BY_BYTE[last] << 7
    )
    shape_bigram = shape | has_prev_word * np.roll(shape, 1) << 10

    num_bins = len(texts) << _BUCKET_BITS
    counts = [
        np.bincount(
            text_indices << _BUCKET_BITS | _bucket_index(feature), minlength=num_bins
        )
        for feature in (spelling, shape, shape_bigram)
    ]
    count_matrix = np.hstack(
        [family_counts.reshape(len(texts), -1) for family_counts in counts]
    )
    return np.sqrt(count_matrix / np.maximum(words.counts(), 1)[:, None])


def _bucket_index(feature: np.ndarray) -> np.ndarray:
    return (
        feature.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - _BUCKET_BITS)
    ).view(np.int64)


def _feature_vectors(texts: list[bytes]) -> list[np.ndarray]:
    return list(hashed_features(texts).astype(np.float32))


def _expand_soft_labels(examples: DataFrame) -> DataFrame:
    """Expand each example into a negative and a positive row, weighted by class probability."""
    weights = array(1 - col("good"), col("good"))
    return examples.select(
        array_to_vector("features").alias("features"),
        posexplode(weights).alias("label", "weight"),
    )
