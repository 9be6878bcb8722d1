"""Document fingerprints as FracMinHash (scaled MinHash) sketches. Everything here runs in the JVM.

A sketch holds every shingle hash that falls in the lowest fixed fraction of the hash range (Broder,
1997; Irber et al., 2022). Whether a shingle is sampled does not depend on its document, so the
sketch of a union is the union of the sketches. Unlike fixed-size sketches, these also give an
unbiased estimate of the containment of a short text in a long one.

A sketch is an ascending ``array<bigint>``. Only sketches from the same :class:`Sketcher` are
comparable.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.text import let, sanitize_text, word_ngrams, split_words

MAX_HASH = 2**63 - 1
HEX_DIGITS = 16


@dataclass(frozen=True)
class Sketcher:
    """Samples one in ``scale`` distinct shingles of ``shingle_words`` words, ignoring case."""

    scale: int = 8
    shingle_words: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if self.scale < 1 or self.shingle_words < 1:
            raise ValueError("scale and shingle_words must be at least 1")

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a text.

        Text shorter than ``shingle_words`` is treated as a single shingle. The sketch is empty for
        null or blank text, and often empty by chance for text with fewer than ``scale`` shingles.
        """

        def build_shingles(words: Column) -> Column:
            is_short = F.size(words).between(1, self.shingle_words - 1)
            full_text = F.array(F.array_join(words, " "))
            return F.when(is_short, full_text).otherwise(
                word_ngrams(words, self.shingle_words)
            )

        hashes = F.transform(
            let(split_words(F.lower(sanitize_text(text))), build_shingles),
            lambda shingle: F.shiftrightunsigned(
                F.xxhash64(F.lit(self.seed), shingle), 1
            ),
        )
        return F.sort_array(F.array_distinct(self.rescale(hashes)))

    def rescale(self, sketch: Column | str) -> Column:
        """Downsample a sketch from a smaller scale to this one, without the original text."""
        return F.filter(sketch, lambda value: value <= MAX_HASH // self.scale)

    def text_containment(
        self,
        query: Column | str,
        reference: Column | str,
        query_sketch: Column | str,
        reference_sketch: Column | str,
    ) -> Column:
        """Return the fraction of the ``query`` text's shingles that also occur in ``reference``.

        The result is estimated from the sketches, falling back to comparing all shingles when
        ``query_sketch`` is empty. A text without words is contained only in an identical text.
        """
        exact_sketcher = replace(self, scale=1)
        return (
            F.when(
                F.size(query_sketch) > 0, containment(query_sketch, reference_sketch)
            )
            .when(sanitize_text(query) == sanitize_text(reference), 1.0)
            .when(F.size(split_words(sanitize_text(query))) == 0, 0.0)
            .otherwise(
                containment(
                    exact_sketcher.sketch(query), exact_sketcher.sketch(reference)
                )
            )
        )


def fingerprint_documents(
    docs: DataFrame,
    sketcher: Sketcher = Sketcher(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id and ``sketch`` of each row, in a single pass without a shuffle.

    See :meth:`Sketcher.sketch` for the handling of null and short texts. Duplicate rows and null
    ids are preserved, other columns are ignored, and empty input produces no rows.
    """
    return docs.select(id_column, sketcher.sketch(text).alias("sketch"))


def merge(left: Column | str, right: Column | str) -> Column:
    """Return the union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def merge_sketches_by_group(
    df: DataFrame, group_column: str, sketch: str = "sketch"
) -> DataFrame:
    """Merge sketches into distinct (group, ``hash``) rows. Null keys form their own group.

    A merged sketch grows with its group, so it is left exploded to stay distributed.
    """
    return df.select(group_column, F.explode(sketch).alias("hash")).distinct()


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    An empty ``query`` sketch is uninformative: it scores 1 if ``reference`` is also empty, else 0.
    If the texts are available, :meth:`Sketcher.text_containment` computes such pairs exactly.
    """
    ratio = F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))
    return F.coalesce(ratio, (F.size(reference) == 0).cast("double"))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of the shingle sets. Two empty sketches score 1."""
    intersection = F.array_intersect(left, right)
    union = F.array_union(left, right)
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def to_hex(sketch: Column | str) -> Column:
    """Serialize a sketch to a string with 16 lowercase hexadecimal digits per hash."""
    hex_hashes = F.transform(
        sketch, lambda value: F.lpad(F.hex(value), HEX_DIGITS, "0")
    )
    return F.lower(F.array_join(hex_hashes, ""))


def from_hex(hex_string: Column | str) -> Column:
    """Parse a sketch serialized by :func:`to_hex`."""
    hex_hashes = F.regexp_extract_all(hex_string, F.lit(f".{{{HEX_DIGITS}}}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("bigint"))
