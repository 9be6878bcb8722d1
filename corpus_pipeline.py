"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. A
stage consumes the full output of the previous one, and all but the last return ``documents`` rows.

Every stage reads texts without truncation, treats null text as empty, and returns an empty result
for empty input. The first four stages preserve nulls in other columns and any extra columns.
"""

from pyspark.sql import DataFrame, SparkSession

from rankloom.llm import language, mixing, quality, queries, simhash
from rankloom.llm.pivots import PivotSearch
from rankloom.llm.tables import read_corpus_table
from rankloom.sources.storage import new_output_path
from rankloom.sources.tables import write_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus.

    Rows with a null ``lang`` are excluded from training but still filtered. Texts without letters
    are dropped, as are all rows if none has a ``lang``. Duplicate rows get the same result.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any rule of the standard quality policy.

    Null and empty texts fail the minimum word count, and there is no maximum length. Duplicate rows
    get the same result.
    """
    return quality.filter_by_policy(docs, quality.STANDARD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most 2.

    Null and blank texts form one cluster, and null ids sort last. If several rows share an id and a
    cluster, as duplicate rows do, exactly one is kept.
    """
    return simhash.deduplicate_by_simhash(
        docs, PivotSearch(max_distance=2), shingle_words=3
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to balance the languages and downsample toxic text.

    The classifier is trained on the labelled documents in the corpus directory; if there are none,
    every row is kept once. Copies keep the original id, and duplicate rows are resampled equally.
    """
    classifier = queries.domain_classifier(spark, sf_dir)
    return mixing.resample(
        docs, mixing.fit_mixture(docs, classifier, queries.BALANCED_LANGUAGES)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, token count, and digests of the ids and decoded text.

    There is one output row per input row, including duplicates. Null or empty text has no ids.
    """
    return queries.encode_and_decode(docs).drop("decoded")


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_domains),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet for the next stage to read.

    Tables are written to ``output_dir``, by default a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = output_dir or new_output_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), base_dir, name)
    return docs
