"""Token counting with a cache keyed by content digest, so each text is tokenized only once."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.llm.joins import skew_safe_left_join
from rankloom.llm.tasks import map_slices
from rankloom.llm.text import sanitize_text
from rankloom.llm.vocabulary import ENCODER_SLICE_BYTES, PACKED_ID, Vocabulary
from rankloom.session import create_local_df
from rankloom.sources.storage import FileSystem, Scratch, escape_glob, materialize

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


class CountCache:
    """An append-only Parquet table of counts, keyed by tokenizer digest and content digest.

    A count depends only on its key, so entries written by a failed job remain valid and duplicate
    entries appended by different jobs are harmless.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def entries(self) -> DataFrame:
        """Return all cache entries. The table is partitioned by tokenizer."""
        if not FileSystem(self._spark).exists(self.path):
            return create_local_df(self._spark, [], CACHE_SCHEMA)
        return self._spark.read.schema(CACHE_SCHEMA).parquet(escape_glob(self.path))

    def counts(self, vocabulary: Vocabulary) -> DataFrame:
        """Return one row of ``digest`` and ``n_tokens`` per text cached for this tokenizer."""
        entries = self.entries().filter(F.col("tokenizer") == vocabulary.digest())
        return entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    def append(self, vocabulary: Vocabulary, counts: DataFrame) -> None:
        """Append rows of ``digest`` and ``n_tokens`` to this tokenizer's partition."""
        entries = counts.withColumn("tokenizer", F.lit(vocabulary.digest()))
        entries.write.mode("append").partitionBy("tokenizer").parquet(self.path)


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache: CountCache,
    *,
    id_column: str = "doc_id",
    text: Column | str = "text",
    scratch: Scratch | None = None,
) -> DataFrame:
    """Count the tokens in each text, tokenizing only the distinct texts missing from the cache.

    Returns the id, ``n_bytes``, ``n_tokens`` and ``was_cached`` for each row. Counts match the
    tokenizer's own library, with no special tokens added and no truncation. Duplicate rows and
    null ids are preserved, other columns are ignored, and empty input produces no rows and leaves
    the cache unchanged.

    The cache key is the SHA-256 of the sanitized text, where null becomes empty (0 tokens) and
    invalid UTF-8 is repaired. Further normalization could change the count; to map more texts to
    the same key, pass a normalizing expression as ``text``. Texts are deduplicated map-side before
    the shuffle, and no text is shuffled if there are no cache misses.
    """
    texts = docs.select(F.col(id_column).alias("id"), sanitize_text(text).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    n_bytes = F.octet_length("text").cast("bigint").alias("n_bytes")
    doc_digests = materialize(texts.select("id", "digest", n_bytes), scratch)
    with Scratch(docs.sparkSession) as tmp:
        lookup_keys = tmp.keep(
            doc_digests.groupBy("digest").agg(F.count("*").alias("n_rows"))
        )
        # Spark pushes a semi-join below an aggregation if its keys can be broadcast. This avoids
        # shuffling the cache for a small batch, or the cached texts when there are few misses.
        hits = tmp.keep(
            cache.counts(vocabulary).join(lookup_keys, "digest", "left_semi")
        )
        misses = tmp.keep(
            lookup_keys.select("digest").join(hits, "digest", "left_anti")
        )
        resolved = hits.withColumn("was_cached", F.lit(True))
        if not misses.isEmpty():
            distinct_texts = texts.select("digest", "text").dropDuplicates(["digest"])
            uncached = distinct_texts.join(misses, "digest", "left_semi")
            computed = tmp.keep(
                uncached.select("digest", _token_count(vocabulary).alias("n_tokens"))
            )
            cache.append(vocabulary, computed)
            resolved = resolved.union(computed.withColumn("was_cached", F.lit(False)))
        counts = materialize(lookup_keys.join(resolved, "digest"), scratch)
    doc_counts = skew_safe_left_join(doc_digests, counts, "digest")
    return doc_counts.select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens", "was_cached"
    )


def _token_count(vocabulary: Vocabulary) -> Column:
    encoder = vocabulary.library_encoder()

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        byte_lengths = pc.binary_length(encoder.get()(texts)).cast(pa.int64())
        return pc.divide(byte_lengths, PACKED_ID.itemsize)

    return map_slices(
        count_batch_tokens, F.col("text"), "bigint", max_bytes=ENCODER_SLICE_BYTES
    )
