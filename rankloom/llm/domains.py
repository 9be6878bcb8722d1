"""A text classifier that predicts a posterior distribution over domains for each document.

The model is a multinomial logistic regression on hashed, binary bag-of-words features. Feature
selection keeps every word that is significantly associated with a domain in the training examples.
"""

import zlib
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.functions.arrays import from_matrix
from rankloom.llm.tasks import sizes_to_offsets, map_slices
from rankloom.llm.text import sanitize_text
from rankloom.sources.storage import Scratch

NUM_BUCKETS = 1 << 20
MAX_DOMAINS = 100
MAX_EXAMPLES = 5000
# The z-score at which a word counts as overrepresented in a domain's examples.
MIN_EVIDENCE = 3.0
L2_PENALTY = 0.1
# Training stops when no gradient component exceeds this in absolute value.
GRADIENT_TOLERANCE = 1e-3
LBFGS_HISTORY_SIZE = 10
WORD_TRIM_CHARS = b'.,;:!?"()#*$%&|<>'


@dataclass(frozen=True, eq=False)
class DomainClassifier:
    """A fitted domain classifier.

    ``weights`` has a column per domain, a row per selected bucket, and a last row of intercepts.
    """

    domains: tuple[str, ...]
    buckets: np.ndarray
    weights: np.ndarray

    def classify(self, text: Column | str) -> Column:
        """Return a struct of the text's ``n_words`` and its ``posterior``, in ``domains`` order.

        Null or empty text gets the same posterior as text with none of the selected words.
        """

        def classify_slice(texts: pa.Array) -> pa.Array:
            n_words, posteriors = self.score(texts)
            columns = [n_words, from_matrix(posteriors)]
            return pa.StructArray.from_arrays(columns, ["n_words", "posterior"])

        schema = "struct<n_words: bigint, posterior: array<double>>"
        return map_slices(classify_slice, sanitize_text(text), schema)

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word counts and posterior matrix for a batch of texts. Runs inside a task."""
        hashed = [_hash_words(text) for text in texts.cast(pa.binary()).to_pylist()]
        n_words = np.array([len(buckets) for buckets in hashed], np.int64)
        return n_words, _softmax(
            _build_feature_matrix(hashed, self.buckets).times(self.weights)
        ).round(12)


@dataclass(frozen=True, eq=False)
class _Ones:
    """A binary CSR matrix whose row ``i`` is 1 at ``columns[bounds[i]:bounds[i + 1]]``.

    Every row must have at least one nonzero entry.
    """

    columns: np.ndarray
    bounds: np.ndarray

    def times(self, dense: np.ndarray) -> np.ndarray:
        product = np.empty((len(self.bounds) - 1, dense.shape[1]))
        for j, vector in enumerate(dense.T):
            product[:, j] = np.add.reduceat(vector.take(self.columns), self.bounds[:-1])
        return product

    def transposed(self) -> "_Ones":
        rows = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        order = np.argsort(self.columns, kind="stable")
        return _Ones(rows[order], sizes_to_offsets(np.bincount(self.columns)))


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "domain",
    max_examples: int = MAX_EXAMPLES,
) -> DomainClassifier:
    """Fit a classifier on at most ``max_examples`` untruncated texts, joined to ``labels`` by id.

    Identical texts within a domain are deduplicated, regardless of id. Examples are sampled by text
    hash, in roughly equal numbers per domain, and all domains are weighted equally in training.
    Labels with a null id or domain, or with no matching document, are ignored; if none remain, the
    classifier has no domains. Text is never shuffled, and only the examples' hashed words are
    collected to the driver.
    """

    def hash_slice(texts: pa.Array) -> pa.Array:
        bucket_sets = [
            np.unique(_hash_words(text)) for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(bucket_sets, pa.list_(pa.int32()))

    join_key = F.col(id_column).alias("id")
    texts = docs.select(join_key, sanitize_text(text).alias("text"))
    digest = F.unhex(F.md5("text")).alias("digest")
    valid_labels = (
        labels.select(join_key, F.col(label).cast("string").alias("domain"))
        .dropna()
        .distinct()
    )
    labelled = texts.select("id", digest).join(valid_labels, "id")
    with Scratch(docs.sparkSession) as scratch:
        deduped = scratch.keep(
            labelled.groupBy("domain", "digest").agg(F.min("id").alias("id"))
        )
        examples = (
            texts.join(F.broadcast(_sample_by_domain(deduped, max_examples)), "id")
            .filter(F.col("digest") == digest)
            .withColumn("buckets", map_slices(hash_slice, F.col("text"), "array<int>"))
            .groupBy("domain", "digest")
            .agg(F.first("buckets").alias("buckets"))
            .toArrow()
            .sort_by([("domain", "ascending"), ("digest", "ascending")])
        )
    if not len(examples):
        return DomainClassifier((), np.zeros(0, np.int32), np.zeros((1, 0)))
    domains = examples["domain"].combine_chunks().dictionary_encode()
    bucket_sets = examples["buckets"].combine_chunks()
    classes = domains.indices.to_numpy()
    buckets = bucket_sets.flatten().to_numpy()
    row_ids = bucket_sets.value_parent_indices().to_numpy()
    selected_buckets, scales = _select_features(buckets, row_ids, classes)
    features = _build_feature_matrix(
        [row.values.to_numpy() for row in bucket_sets], selected_buckets
    )
    weights = _fit_logistic_regression(features, np.append(scales, 1)[:, None], classes)
    return DomainClassifier(
        tuple(domains.dictionary.to_pylist()), selected_buckets, weights
    )


def _sample_by_domain(df: DataFrame, max_examples: int) -> DataFrame:
    """Take a stratified sample with per-domain rates, so no domain is shuffled to one partition."""
    sizes = dict(df.groupBy("domain").count().take(MAX_DOMAINS + 1))
    if len(sizes) > MAX_DOMAINS:
        raise ValueError(f"the labels name more than {MAX_DOMAINS} domains")
    size = F.coalesce(
        *(F.when(F.col("domain") == name, n) for name, n in sizes.items()), F.lit(0)
    )
    expected_rank = size * (F.shiftrightunsigned(F.xxhash64("digest"), 11) / 2**53)
    sampled = df.filter(expected_rank * len(sizes) < max_examples)
    return sampled.orderBy(expected_rank, "domain", "digest").limit(max_examples)


def _hash_words(text: bytes) -> np.ndarray:
    """Hash each word to a bucket. Punctuation-only words are hashed as the empty string."""
    normalized = b" ".join(text.lower().split())
    words = (
        normalized.translate(None, WORD_TRIM_CHARS).split(b" ") if normalized else []
    )
    return (
        np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % NUM_BUCKETS
    ).view(np.int32)


def _select_features(
    buckets: np.ndarray, row_ids: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that are significantly overrepresented in any class, and their scales.

    Language is signalled by hundreds of words, which would outweigh the few that signal toxicity.
    So the more selected buckets a class has per example, the more those buckets are scaled down.
    """
    totals = np.bincount(buckets, minlength=NUM_BUCKETS)
    scales = np.zeros(NUM_BUCKETS)
    class_sizes = np.bincount(classes)
    entry_classes = classes[row_ids]
    for class_id in np.unique(entry_classes):
        counts = np.bincount(buckets[entry_classes == class_id], minlength=NUM_BUCKETS)
        fraction = counts.sum() / len(buckets)
        z_scores = (counts - fraction * totals) / np.sqrt(
            fraction * (1 - fraction) * totals + 1
        )
        idx = np.flatnonzero(
            z_scores >= min(MIN_EVIDENCE, max(z_scores.max() / 2, 1e-9))
        )
        scales[idx] = np.maximum(
            scales[idx], 1 / (1 + counts[idx].sum() / class_sizes[class_id])
        )
    selected_buckets = np.flatnonzero(scales)
    return selected_buckets, scales[selected_buckets] / scales.max()


def _build_feature_matrix(
    hashed: list[np.ndarray], selected_buckets: np.ndarray
) -> _Ones:
    """Build one row per text, with an indicator per selected bucket and a final intercept of 1."""
    n_features = len(selected_buckets) + 1
    # Unselected buckets map to the intercept column, which is always 1 anyway.
    bucket_to_feature = np.full(NUM_BUCKETS, n_features - 1, np.int32)
    bucket_to_feature[selected_buckets] = np.arange(n_features - 1)
    row_starts = np.arange(len(hashed) + 1) * n_features
    flat_indices = np.repeat(row_starts[:-1], [len(buckets) for buckets in hashed])
    flat_indices += bucket_to_feature[np.concatenate([np.zeros(0, np.int32), *hashed])]
    flat_indices = np.sort(np.concatenate([flat_indices, row_starts[1:] - 1]))
    flat_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
    return _Ones(flat_indices % n_features, np.searchsorted(flat_indices, row_starts))


def _fit_logistic_regression(
    features: _Ones, scales: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized model on scaled features and return weights for unscaled features."""
    class_sizes = np.bincount(classes)
    sample_weights = (class_sizes.mean() / class_sizes)[classes, None]
    targets = np.eye(len(class_sizes))[classes]
    transposed = features.transposed()

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(scales * weights)
        log_p = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        loss = L2_PENALTY / 2 * np.vdot(weights, weights) - np.vdot(
            sample_weights * targets, log_p
        )
        errors = sample_weights * (np.exp(log_p) - targets)
        return loss, scales * transposed.times(errors) + L2_PENALTY * weights

    return scales * _minimize_lbfgs(
        loss_and_gradient, np.zeros((len(scales), len(class_sizes)))
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a strongly convex objective with L-BFGS. It must return its value and gradient."""
    value, gradient = objective(x)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    while np.abs(gradient).max() > GRADIENT_TOLERANCE:
        step, alphas = -gradient, []
        for delta_x, delta_grad, curvature in reversed(history):
            alphas.append(np.vdot(delta_x, step) / curvature)
            step -= alphas[-1] * delta_grad
        if history:
            _, delta_grad, curvature = history[-1]
            step *= curvature / np.vdot(delta_grad, delta_grad)
        for delta_x, delta_grad, curvature in history:
            step += (alphas.pop() - np.vdot(delta_grad, step) / curvature) * delta_x
        while (trial := objective(x + step))[0] > value + 1e-4 * np.vdot(
            gradient, step
        ):
            step /= 2
        if trial[0] >= value:
            # Any further improvement is below the floating-point precision of the objective.
            break
        delta_grad = trial[1] - gradient
        history.append((step, delta_grad, np.vdot(step, delta_grad)))
        x, (value, gradient) = x + step, trial
    return x


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(1, keepdims=True)
