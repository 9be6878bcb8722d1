"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random bipolar vector. A trigram's vector binds those of its letters,
each rotated by its position, and a text's profile bundles its trigrams. A language's prototype
bundles the trigrams of its training texts, and a text is assigned the language of the nearest
prototype by cosine similarity. Case is ignored, and each run of non-letters is one separator.
"""

import hashlib
import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.functions.arrays import from_matrix
from rankloom.llm.tasks import WorkerSingleton, map_batches, map_slices, iter_slices
from rankloom.llm.text import sanitize_text

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
NGRAM_SIZE = 3
CODE_POINT_BITS = 21
SEPARATOR_CODE = 0
NGRAMS_PER_MATMUL = 512
# Small slices have few distinct trigrams, which keeps the matrix products small.
SLICE_LIMITS = {"max_bytes": 1 << 19, "row_bytes": 2048}
# A cosine similarity is significant when it is this many standard deviations above zero.
CHANCE_Z_SCORE = 4


@dataclass(frozen=True)
class HypervectorSpace:
    """Random hypervectors for all letters, derived from the seed rather than stored."""

    dimensions: int = 2048
    seed: int = 42

    def __post_init__(self) -> None:
        if self.dimensions < 64 or self.dimensions % 8:
            raise ValueError("dimensions must be a multiple of 8 and at least 64")

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each trigram's hypervector as bits, where a set bit represents -1."""
        shifts = CODE_POINT_BITS * np.arange(NGRAM_SIZE)[:, None]
        letters, letter_ids = np.unique(
            (trigrams >> shifts) % (1 << CODE_POINT_BITS), return_inverse=True
        )
        n_bytes = self.dimensions // 8
        digests = (
            hashlib.shake_128(f"{self.seed}:{code}".encode()).digest(n_bytes)
            for code in letters
        )
        vectors = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, n_bytes)
        rotated = [
            np.roll(vectors, shift, axis=1)[ids] for shift, ids in enumerate(letter_ids)
        ]
        return np.unpackbits(np.bitwise_xor.reduce(rotated), axis=1)

    def bundle(
        self,
        group_ids: np.ndarray,
        trigrams: np.ndarray,
        weights: np.ndarray,
        n_groups: int,
    ) -> np.ndarray:
        """Return each group's weighted sum of trigram vectors. Inputs must be sorted by trigram.

        Weights are whole numbers, so a sum does not depend on what else is in the batch.
        """
        distinct, starts, columns = np.unique(
            trigrams, return_index=True, return_inverse=True
        )
        starts = [*starts[::NGRAMS_PER_MATMUL], len(trigrams)]
        negative_sums = np.zeros((n_groups, self.dimensions))
        for block, entries in enumerate(map(slice, starts, starts[1:])):
            bits = self.bind(distinct[block * NGRAMS_PER_MATMUL :][:NGRAMS_PER_MATMUL])
            counts = np.zeros((n_groups, len(bits)), weights.dtype)
            counts[group_ids[entries], columns[entries] % NGRAMS_PER_MATMUL] = weights[
                entries
            ]
            negative_sums += counts @ bits.astype(weights.dtype)
        return np.bincount(group_ids, weights, n_groups)[:, None] - 2 * negative_sums


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """One prototype vector per language, sorted by language name."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """The score threshold that a text sharing no trigram with a language rarely reaches."""
        return CHANCE_Z_SCORE / math.sqrt(self.space.dimensions)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the cosine similarity clipped at 0.

        A text without letters is ``und`` with score 0, as is every text if no language was
        learned. Ties go to the language whose name sorts first.
        """
        space = self.space
        labels = np.array([*self.languages, UNDETERMINED], object)
        prototypes = WorkerSingleton(_normalize_rows, self.prototypes)

        def predict_slice(texts: pa.Array) -> pa.Array:
            rows, trigrams, weights = _count_trigrams(texts)
            best = np.full(len(texts), -1)
            score = np.zeros(len(texts))
            if len(labels) > 1:
                profiles = _normalize_rows(
                    space.bundle(rows, trigrams, weights, len(texts))
                )
                has_letters = np.bincount(rows, minlength=len(texts)) > 0
                cosines = (profiles[has_letters] @ prototypes.get().T).round(9)
                best[has_letters], score[has_letters] = cosines.argmax(1), cosines.max(
                    1
                ).clip(0, 1)
            return pa.StructArray.from_arrays(
                [labels[best], score], ["lang_pred", "score"]
            )

        return_type = "struct<lang_pred: string, score: double>"
        return map_slices(
            predict_slice, sanitize_text(text), return_type, **SLICE_LIMITS
        )


def fit_language_model(
    docs: DataFrame,
    space: HypervectorSpace = HypervectorSpace(),
    *,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit one prototype per label from all rows that have a label and at least one letter.

    Each trigram is weighted by the square root of its total, so that neither frequent words nor
    duplicate texts dominate. Only trigram totals are shuffled, and only prototypes are collected.
    """

    def sum_trigram_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], **SLICE_LIMITS):
                rows, trigrams, weights = _count_trigrams(batch["text"][row_slice])
                entries = {
                    "lang": batch["lang"][row_slice].take(rows),
                    "gram": trigrams,
                    "n": weights,
                }
                grouped = pa.table(entries).group_by(
                    ["lang", "gram"], use_threads=False
                )
                yield from grouped.aggregate([("n", "sum")]).to_batches()

    def bundle_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("gram")
            langs = batch["lang"].dictionary_encode()
            entries = (
                column.to_numpy()
                for column in (langs.indices, batch["gram"], batch["weight"])
            )
            sums = space.bundle(*entries, len(langs.dictionary))
            yield pa.record_batch({"lang": langs.dictionary, "sums": from_matrix(sums)})

    prototype_values = (
        docs.select(
            F.col(label).cast("string").alias("lang"), sanitize_text(text).alias("text")
        )
        .filter("lang IS NOT NULL")
        .transform(
            map_batches, sum_trigram_counts, "lang string, gram bigint, n_sum double"
        )
        .groupBy("lang", "gram")
        .agg(F.round(F.sqrt(F.sum("n_sum"))).alias("weight"))
        .transform(map_batches, bundle_by_language, "lang string, sums array<double>")
        .select("lang", F.posexplode("sums").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .limit(MAX_LANGUAGES * space.dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    if len(prototype_values) > MAX_LANGUAGES * space.dimensions:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} distinct values")
    prototypes = prototype_values["value"].to_numpy().reshape(-1, space.dimensions)
    return LanguageModel(
        space, tuple(prototype_values["lang"].unique().to_pylist()), prototypes
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``lang_pred`` and ``score``, using its full text and no shuffle.

    See :meth:`LanguageModel.predict` for null texts and ties. Duplicate rows and null ids are
    preserved, other columns are ignored, and an empty input gives an empty result.
    """
    predicted = docs.select(
        F.col(id_column).alias("id"), model.predict(text).alias("guess")
    )
    return predicted.select(F.col("id").alias(id_column), "guess.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float | None = None,
    *,
    text: str = "text",
) -> DataFrame:
    """Keep rows in one of ``languages`` (default: all learned) that score at least ``min_score``.

    ``min_score`` defaults to the model's chance score. Null texts, texts without letters and texts
    in an unknown script are dropped. Other rows keep all their columns and are not deduplicated.
    """
    languages = sorted(
        {*(model.languages if languages is None else languages)} - {UNDETERMINED}
    )
    threshold = model.chance_score if min_score is None else min_score
    return (
        docs.select(F.struct("*").alias("row"), model.predict(text).alias("guess"))
        .filter(
            F.col("guess.lang_pred").isin(languages)
            & (F.col("guess.score") >= threshold)
        )
        .select("row.*")
    )


def _count_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, packed trigrams and log-scaled per-row counts, sorted by trigram."""
    padded = [f" {text} " for text in texts.to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4")
    rows = np.repeat(np.arange(len(padded), dtype=np.int32), list(map(len, padded)))
    unique_codes = np.flatnonzero(np.bincount(codes))
    normalized = [
        ord(char.lower()[0]) if char.isalpha() else SEPARATOR_CODE
        for char in map(chr, unique_codes)
    ]
    code_to_id = np.zeros(unique_codes[-1] + 1, np.int32)
    alphabet, code_to_id[unique_codes] = np.unique(normalized, return_inverse=True)
    letters = code_to_id[codes]
    keep_mask = np.ones(len(letters), bool)
    keep_mask[1:] = (
        (letters[1:] != SEPARATOR_CODE)
        | (letters[:-1] != SEPARATOR_CODE)
        | (rows[1:] != rows[:-1])
    )
    letters = letters[keep_mask]
    rows = rows[keep_mask]

    shape = (*[len(alphabet)] * NGRAM_SIZE, len(padded))
    n_windows = max(len(letters) - NGRAM_SIZE + 1, 0)
    keys = np.zeros(n_windows, np.int32 if math.prod(shape) < 2**31 else np.int64)
    for offset in range(NGRAM_SIZE):
        keys = keys * len(alphabet) + letters[offset : offset + n_windows]
    keys = keys * len(padded) + rows[:n_windows]
    keys, counts = np.unique(
        keys[rows[:n_windows] == rows[NGRAM_SIZE - 1 :]], return_counts=True
    )
    *letter_ids, rows = np.unravel_index(keys, shape)
    trigrams = np.zeros(len(keys), np.int64)
    for ids in letter_ids:
        trigrams = trigrams << CODE_POINT_BITS | alphabet[ids]
    return rows, trigrams, np.frexp(counts)[1].astype(np.float32)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
