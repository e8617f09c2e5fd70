"""A quality classifier: a linear support vector machine on naive Bayes features (Wang and Manning, ACL 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Each indicator feature is scaled
by its log-count ratio between the two classes, and the hinge loss is minimized by dual coordinate
descent (Hsieh et al., ICML 2008). Spark extracts and counts the features of a bounded sample, and a
single task trains on the whole sample, so the model is the same on any cluster. A sigmoid fitted on a
held-out calibration set converts the margin to a probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    avg,
    broadcast,
    col,
    explode,
    expr,
    lit,
    shiftright,
    xxhash64,
)

from pulseward.llm.arrays import (
    to_list_array,
    rebatch_by_bytes,
    changes,
    combine_hashes,
    sizes_to_offsets,
    offsets_to_row_indices,
)
from pulseward.llm.frames import checkpoint, broadcast_model, clean_text_column
from pulseward.llm.words import Words, hash_words, split_words
from pulseward.sources.scratch import scratch_scope

# Word n-grams hash to the first range of feature indices, and shape n-grams to the range after it.
_WORD_FEATURES, _SHAPE_FEATURES = 1 << 18, 1 << 16
_NUM_FEATURES = _WORD_FEATURES + _SHAPE_FEATURES
_WORD_GRAMS, _SHAPE_GRAMS = 2, 4

# A word's shape encodes the class of its first and last byte: uppercase, other letter, digit, or the symbol itself.
_BYTE_CLASS = np.array(
    [
        ord("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c)
        for c in map(chr, range(128))
    ]
    + [ord("a")] * 128,
    np.uint64,
)

_CALIBRATION_MODULUS = 5
# Prior slope and intercept, which dominate when calibration rows are scarce. A margin of 1 then scores 0.95.
_SIGMOID_PRIOR = np.array([3.0, 0.0])

# A training example: feature indices, feature values, and a label of -1 or 1.
Example = tuple[np.ndarray, np.ndarray, float]


@dataclass(frozen=True)
class QualityModel:
    """The log-count ratios, the SVM weights (bias last), and the sigmoid's slope and intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    sigmoid: np.ndarray

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the signed margin from the decision boundary for each feature set in a ragged array."""
        products = (
            _scale_features(features, offsets, self.ratios) * self.weights[features]
        )
        return (
            np.bincount(offsets_to_row_indices(offsets), products, len(offsets) - 1)
            + self.weights[-1]
        )

    def probability(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1 for a non-null text column."""
        model_broadcast = broadcast_model(spark, self)

        def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            slope, intercept = model_broadcast.value.sigmoid
            for texts in rebatch_by_bytes(batches):
                yield pa.array(
                    _logistic(
                        slope * model_broadcast.value.margins(*_extract_features(texts))
                        + intercept
                    )
                )

        return arrow_udf(predict_probabilities, "double")(text)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_rows: int = 40_000,
    cost: float = 0.3,
    max_indicators: int = 32_000_000,
) -> QualityModel:
    """Train a model on at most ``max_rows`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and the column named by ``label_col``. Null ids, labels other than 0 and 1, and ids
    with conflicting labels are dropped, and duplicate ids count once. If only one class is present, every
    text is assigned that class; with no labels, every text scores 0.5. ``cost`` weights the hinge loss against
    L2 regularization. The solver loads sampled rows in hash order until they total
    ``max_indicators`` features, at 8 bytes per feature.
    """
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("double").alias("label"))
        .dropna()
        .where("label IN (0, 1)")
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    sample = consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", clean_text_column().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    split_hash = F.abs(shiftright(xxhash64(lit("lot"), "doc_id"), 1)).alias("lot")
    features = arrow_udf(_featurize_batches, "array<int>")("text").alias("features")

    with scratch_scope():
        examples = checkpoint(texts.select(split_hash, "label", features), "examples")
        train_examples = examples.where(col("lot") % _CALIBRATION_MODULUS != 0)
        ratios = _compute_log_count_ratios(train_examples)
        model = QualityModel(
            ratios,
            _fit_svm(train_examples, ratios, cost, max_indicators),
            _SIGMOID_PRIOR,
        )
        return replace(
            model,
            sigmoid=_calibrate(
                examples.where(col("lot") % _CALIBRATION_MODULUS == 0), model
            ),
        )


def classify(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least ``threshold`` and 0 otherwise.

    The score depends only on the text. A text with no words gets a dedicated feature and is scored like any other.
    """
    scored = docs.withColumn(
        "score", model.probability(docs.sparkSession, clean_text_column())
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows for which :func:`classify` predicts 1, unchanged."""
    return docs.where(
        model.probability(docs.sparkSession, clean_text_column()) >= threshold
    )


def solve_svm_dual(
    examples: Sequence[Example], cost: float, tolerance: float = 0.05
) -> np.ndarray:
    """Return the weights (bias last) minimizing ``|w|^2 / 2 + cost * hinge loss`` on sparse examples labelled -1 or 1.

    Each step sets one example's dual variable to its optimum within ``[0, cost]``. Between full passes,
    only the active set is visited: the examples whose dual variable is still changing.
    """
    hessian_diag = [float(values @ values) + 1 for _, values, _ in examples]
    weights = np.zeros(_NUM_FEATURES)
    bias = 0.0
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    active_set = range(len(examples))
    while True:
        updated_rows, max_violation = [], 0.0
        for row in rng.permutation(active_set).tolist():
            feature_indices, feature_values, label = examples[row]
            gradient = (
                label * (float(weights.take(feature_indices) @ feature_values) + bias)
                - 1
            )
            new_dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if new_dual != duals[row]:
                step, duals[row] = label * (new_dual - duals[row]), new_dual
                weights[feature_indices] += step * feature_values
                bias += step
                updated_rows.append(row)
                max_violation = max(max_violation, abs(gradient))
        if max_violation < tolerance and len(active_set) == len(examples):
            return np.append(weights, bias)
        active_set = (
            updated_rows if max_violation >= tolerance else range(len(examples))
        )


def _featurize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in rebatch_by_bytes(batches):
        features, offsets = _extract_features(texts)
        yield to_list_array(features.astype(np.int32), offsets)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct feature indices as a ragged array."""
    words = split_words(texts)
    row_indices = offsets_to_row_indices(words.offsets)
    word_hashes = hash_words(words)
    key_arrays = [np.flatnonzero(np.diff(words.offsets) == 0) << 32 | _WORD_FEATURES]
    for tokens, max_ngram, base_index, num_buckets in (
        (word_hashes, _WORD_GRAMS, 0, _WORD_FEATURES),
        (
            _extract_shape_features(words, word_hashes, row_indices),
            _SHAPE_GRAMS,
            _WORD_FEATURES,
            _SHAPE_FEATURES,
        ),
    ):
        ngram_hashes = np.zeros(len(tokens) + 1, np.uint64)
        for shift in range(max_ngram):
            ngram_hashes = combine_hashes(ngram_hashes[:-1], tokens[shift:])
            keys = row_indices[shift:] << 32 | base_index + (
                ngram_hashes.view(np.int64) & num_buckets - 1
            )
            key_arrays.append(
                keys[row_indices[shift:] == row_indices[: len(ngram_hashes)]]
            )
    keys = np.sort(np.concatenate([keys[changes(keys)] for keys in key_arrays]))
    keys = keys[changes(keys)]
    return keys & 0xFFFFFFFF, np.searchsorted(keys, np.arange(len(texts) + 1) << 32)


def _extract_shape_features(
    words: Words, word_hashes: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Encode each word's first and last byte class, and whether it repeats the previous word."""
    is_repeat = ~(changes(word_hashes) | changes(row_indices))
    return (
        _BYTE_CLASS[words.data[words.starts]] << 16
        | _BYTE_CLASS[words.data[words.ends - 1]] << 8
        | is_repeat
    )


def _scale_features(
    features: np.ndarray, offsets: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Return the features' ratios, normalizing words and shapes separately so words don't dominate in long texts."""
    values = ratios[features]
    norm_groups = 2 * offsets_to_row_indices(offsets) + (features >= _WORD_FEATURES)
    return values / np.sqrt(np.bincount(norm_groups, values**2) + 1)[norm_groups]


def _to_ragged_features(
    examples: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    feature_lists = pa.table(examples)["features"].combine_chunks()
    return feature_lists.flatten().to_numpy(), sizes_to_offsets(
        feature_lists.value_lengths().to_numpy()
    )


def _compute_log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Compute each feature's log ratio of smoothed document frequencies in the positive and negative classes."""
    indicators = examples.select(
        "label", explode(array_append("features", _NUM_FEATURES)).alias("feature")
    )
    count_table = (
        indicators.groupBy("feature")
        .agg(expr("count_if(label = 0)"), expr("count_if(label = 1)"))
        .toArrow()
    )
    counts = np.zeros((2, _NUM_FEATURES + 1))
    counts[:, count_table["feature"].to_numpy()] = [
        column.to_numpy() for column in count_table.columns[1:]
    ]
    counts, class_sizes = counts[:, :-1], counts[:, -1:] + 1
    # Use the same smoothing term for both classes so that an unseen feature has a log ratio of 0.
    frequencies = counts / class_sizes + 1 / class_sizes.min()
    return np.log(frequencies[1] / frequencies[0])


def _fit_svm(
    examples: DataFrame, ratios: np.ndarray, cost: float, max_indicators: int
) -> np.ndarray:
    def iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Example]:
        remaining_indicators = max_indicators
        for chunk in (
            chunk for batch in batches for chunk in pa.table(batch).to_batches(100)
        ):
            features, offsets = _to_ragged_features(chunk)
            values = _scale_features(features, offsets, ratios).astype(np.float32)
            for start, end, label in zip(
                offsets, offsets[1:], chunk["label"].to_pylist()
            ):
                if start < remaining_indicators:
                    yield features[start:end], values[start:end], 2 * label - 1
            remaining_indicators -= len(features)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = solve_svm_dual(list(iter_examples(batches)), cost)
        yield pa.record_batch(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    weights_df = (
        examples.repartition(1)
        .sortWithinPartitions("lot")
        .mapInArrow(fit_partition, "feature long, weight double")
    )
    return np.bincount(
        *(column.to_numpy() for column in weights_df.toArrow().columns),
        _NUM_FEATURES + 1,
    )


def _calibrate(examples: DataFrame, model: QualityModel) -> np.ndarray:
    """Fit a sigmoid to the margins of held-out examples (Platt scaling), lightly regularized toward the prior."""

    def compute_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(1000):
                yield pa.record_batch(
                    {
                        "label": chunk["label"],
                        "margin": model.margins(*_to_ragged_features(chunk)),
                    }
                )

    margin_table = examples.mapInArrow(
        compute_margins, "label double, margin double"
    ).toArrow()
    inputs = np.column_stack(
        [margin_table["margin"].to_numpy(), np.ones(len(margin_table))]
    )
    # Using an upper bound on the Hessian gives shorter steps than Newton's method, but they can't overshoot.
    inverse_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    sigmoid = _SIGMOID_PRIOR
    for _ in range(500):
        errors = _logistic(inputs @ sigmoid) - margin_table["label"].to_numpy()
        sigmoid = sigmoid - inverse_hessian_bound @ (
            inputs.T @ errors + sigmoid - _SIGMOID_PRIOR
        )
    return sigmoid


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
