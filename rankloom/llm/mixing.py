"""Resampling a corpus to target domain weights using soft domain assignments.

A document with ``n`` tokens, posterior ``p`` and sampling rate ``r`` is expected to add
``r n p[d]`` tokens to domain ``d``. Rates start out equal, and accelerated projected gradient
descent minimizes

    sum over d of (expected[d] - target[d]) ** 2 / scale[d],    with 0 <= r <= max_rate,

where a domain's scale is the larger of its token count and its target divided by ``max_rate``. With
documents weighted by token count, a step size of 1 is then always safe.

A document's gradient is its posterior times one vector shared by all documents, so rates need not
be stored: each iteration is one scan in which tasks replay earlier steps and aggregate by domain.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.domains import DomainClassifier
from rankloom.llm.tasks import map_slices
from rankloom.llm.text import sanitize_text
from rankloom.sources.storage import Scratch, materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and fitting options for a data mixture.

    Attributes:
        weights: Each domain's target share of tokens. Domains unknown to the classifier are
            ignored, unlisted domains get 0, and the rest are normalized to sum to 1. If no
            positive weight remains, all documents get the same rate.
        epochs: The size of the mixture, as a multiple of the corpus size.
        max_rate: The maximum expected number of copies of a document.
        tolerance: The convergence threshold, as a fraction of the mixture size. Fitting stops when
            all domain totals are within this of their targets, or change by at most a tenth of
            this in an iteration.
        max_iterations: The maximum number of fitting iterations, each of which costs one scan.
        seed: The seed for stochastic rounding of each document's rate.
    """

    weights: Mapping[str, float]
    epochs: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-3
    max_iterations: int = 60
    seed: int = 42

    def __post_init__(self) -> None:
        if not all(0 <= weight < math.inf for weight in self.weights.values()):
            raise ValueError("weights must be finite and not negative")
        if not 0 < self.epochs <= self.max_rate < math.inf:
            raise ValueError("epochs must be positive and at most max_rate")


@dataclass(frozen=True, eq=False)
class SamplingRates:
    """Maps posteriors to rates, using an initial rate and each step's momentum and gradient."""

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def replay(self, posteriors: np.ndarray) -> pa.Array:
        """Compute the rate for each row of a posterior matrix. Runs on executors."""
        rates = previous = np.full(len(posteriors), float(self.start))
        for momentum, gradient in self.steps:
            updated = rates + momentum * (rates - previous) - posteriors @ gradient
            previous = rates
            rates = updated.clip(0, self.max_rate)
        return pa.array(rates.round(9))

    def of(self, posterior_column: str) -> Column:
        """Return the sampling rate expression for a column of posteriors."""

        def compute_rates(column: pa.Array) -> pa.Array:
            return self.replay(column.flatten().to_numpy().reshape(len(column), -1))

        if not self.steps:
            return F.lit(float(self.start))
        return map_slices(compute_rates, F.col(posterior_column), "double")


@dataclass(frozen=True, eq=False)
class Mixture:
    """A fitted mixture, with target and expected token totals per domain.

    ``plan`` has each input row's id, ``n_tokens``, ``posterior``, ``rate`` and ``n_copies``.
    """

    classifier: DomainClassifier
    recipe: MixtureConfig
    rates: SamplingRates
    plan: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    config: MixtureConfig,
    *,
    tokens: str | None = None,
    id_column: str = "doc_id",
    text: str = "text",
    scratch: Scratch | None = None,
) -> Mixture:
    """Classify every text once, and fit sampling rates on all rows without shuffling them.

    ``tokens`` names a column of token counts, in which null and negative values count as 0; word
    counts are used by default. An infeasible target is approached as closely as the bounds on the
    rates allow. Rows without tokens, such as null and empty texts, do not affect the totals, and
    duplicate rows are each counted. Other columns are ignored, and an empty input gives totals
    of 0.
    """
    token_count = (
        F.lit(None) if tokens is None else F.greatest(tokens, F.lit(0)).cast("bigint")
    )
    scored = docs.select(
        F.col(id_column).alias("id"),
        token_count.alias("counted"),
        _uniform_draw(config, id_column, text),
        classifier.classify(text).alias("guess"),
    ).selectExpr(
        "id", "coalesce(counted, guess.n_words) AS n_tokens", "guess.posterior", "draw"
    )
    scored = materialize(scored, scratch)
    rates, target, expected = _fit_sampling_rates(scored, classifier.domains, config)
    plan = scored.withColumn("rate", rates.of("posterior")).select(
        F.col("id").alias(id_column),
        "n_tokens",
        "posterior",
        "rate",
        _copy_count().alias("n_copies"),
    )
    totals = (
        dict(zip(classifier.domains, values.tolist())) for values in (target, expected)
    )
    return Mixture(classifier, config, rates, plan, *totals)


def resample(
    docs: DataFrame, mixture: Mixture, *, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Replicate each row by its stochastically rounded rate, matching the mixture's plan.

    Texts are reclassified, which is cheaper than a shuffle join with the plan. Rounding is
    deterministic given the seed, id and text, so retries and duplicate rows get the same count.
    Copies keep all their columns, including the id.
    """
    classifier = mixture.classifier
    rates = mixture.rates

    def compute_rates(texts: pa.Array) -> pa.Array:
        return rates.replay(classifier.score(texts)[1])

    with_rates = docs.select(
        F.struct("*").alias("row"),
        _uniform_draw(mixture.recipe, id_column, text),
        map_slices(compute_rates, sanitize_text(text), "double").alias("rate"),
    )
    return with_rates.select(
        "row", F.explode(F.array_repeat(F.lit(0), _copy_count()))
    ).select("row.*")


def _fit_sampling_rates(
    scored: DataFrame, domains: tuple[str, ...], config: MixtureConfig
) -> tuple[SamplingRates, np.ndarray, np.ndarray]:
    """Return the fitted rates, and the target and expected token totals per domain."""
    rates = SamplingRates(config.epochs, config.max_rate)
    expected = previous = _expected_tokens(scored, rates, len(domains))
    weights = np.array([config.weights.get(name, 0.0) for name in domains])
    total_tokens = expected.sum()
    if not weights.any() or not total_tokens:
        return rates, expected, expected
    target = total_tokens * weights / weights.sum()
    scale = np.maximum(expected / config.epochs, target / config.max_rate).clip(
        min=1e-9
    )
    steps_since_restart = 0
    while len(rates.steps) < config.max_iterations:
        if np.abs(expected - target).max() <= config.tolerance * total_tokens:
            break
        # Totals are linear in the rates, so the look-ahead point needs no extra scan.
        momentum = steps_since_restart / (steps_since_restart + 3)
        gradient = (expected + momentum * (expected - previous) - target) / scale
        rates = replace(rates, steps=(*rates.steps, (momentum, gradient.round(9))))
        previous = expected
        expected = _expected_tokens(scored, rates, len(domains))
        if np.abs(expected - previous).max() <= config.tolerance * total_tokens / 10:
            break
        steps_since_restart = (
            steps_since_restart + 1 if gradient @ (expected - previous) < 0 else 0
        )
    return rates, target, expected


def _expected_tokens(
    scored: DataFrame, rates: SamplingRates, n_domains: int
) -> np.ndarray:
    sum_exprs = (
        f"coalesce(sum(rate * n_tokens * posterior[{d}]), 0D)" for d in range(n_domains)
    )
    with_rates = scored.withColumn("rate", rates.of("posterior"))
    return np.array(with_rates.selectExpr("count(*)", *sum_exprs).first()[1:])


def _uniform_draw(config: MixtureConfig, id_column: str, text: str) -> Column:
    digest = F.xxhash64(F.lit(config.seed), id_column, text)
    return (F.shiftrightunsigned(digest, 24) / 2**40).alias("draw")


def _copy_count() -> Column:
    return F.floor(F.col("rate") + F.col("draw")).cast("int")
