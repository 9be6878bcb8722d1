"""Predefined jobs that run the corpus operators on the tables defined in :mod:`.tables`.

Each job takes a SparkSession and a data directory, and returns a DataFrame. Tokenizer files are
loaded from ``$TOKENIZER_DIR``. Jobs that write take an optional directory, which defaults to a new
one under ``spark.checkpoint.dir``. A SQL constant following a job is its DuckDB reference query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.llm import bpe, quality
from rankloom.llm.domains import DomainClassifier, fit_domain_classifier
from rankloom.llm.language import identify_languages, fit_language_model
from rankloom.llm.mixing import MixtureConfig, fit_mixture
from rankloom.llm.simhash import near_duplicate_groups
from rankloom.llm.tables import read_corpus_table
from rankloom.llm.token_counts import CountCache, count_tokens
from rankloom.llm.training_order import read_training_order, write_training_order
from rankloom.llm.vocabulary import Vocabulary
from rankloom.sources.storage import new_output_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_VOCABULARY_END_ID = 50256
WORD_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 512
BALANCED_LANGUAGES = MixtureConfig(
    {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.19, "toxic": 0.01}
)


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 512-token context length."""
    cache = CountCache(spark, cache_dir or new_output_path(spark, "token-counts"))
    counts = count_tokens(
        _documents(spark, data_dir), Vocabulary.load(BYTE_VOCABULARY), cache
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "was_cached")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes fitted without the ``held_out`` third."""
    docs = _documents(spark, data_dir)
    held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    return encode_and_decode(_documents(spark, data_dir)).drop("ids", "decoded")


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Return each row's packed ``ids``, ``decoded`` text and digests, using the word vocabulary."""
    round_trip = bpe.round_trip("text", Vocabulary.load(WORD_VOCABULARY))
    return (
        docs.select("doc_id", round_trip.alias("trip"))
        .select("doc_id", "trip.*")
        .select(
            "doc_id",
            bpe.count_ids("ids").alias("n_tokens"),
            F.sha2("ids", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
            "ids",
            "decoded",
        )
    )


def quality_ledger(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Write each document's quality metrics and rule failures, then apply the standard policy.

    The policy's ablation results are written to the ledger path with an ``.ablations`` suffix.
    """
    path = (ledger_dir or new_output_path(spark, "quality-ledger")).rstrip("/")
    ledger = quality.evaluate_rules(_documents(spark, data_dir)).store(path)
    ledger.ablations(quality.STANDARD).write.parquet(f"{path}.ablations")
    flagged = ledger.apply(quality.STANDARD).withColumn(
        "base_failed", ~ledger.passes(quality.BASE)
    )
    first_columns = [*ledger.rows.columns[:6], "base_failed", "kept"]
    return flagged.select(
        *first_columns, *(c for c in flagged.columns if c not in first_columns)
    )


BASE_QUALITY_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row_no, place,
           word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS run
    FROM placed WINDOW text AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM windows WHERE run IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n
    FROM repeated, range(3) AS steps(step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Two documents share an edge if their fingerprints have a Hamming distance of at most 2.
    """
    groups = near_duplicate_groups(_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def training_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents as shuffled shards of 2048-token sequences and return sequence metadata."""
    path = output_dir or new_output_path(spark, "training-order")
    vocabulary = Vocabulary.load(BYTE_VOCABULARY)
    docs = _documents(spark, data_dir)
    manifest = write_training_order(docs, path, vocabulary, BYTE_VOCABULARY_END_ID)
    return read_training_order(spark, path).selectExpr(
        "slot",
        "sequence_no",
        f"slot div {manifest.shard_sequences} AS shard",
        f"slot % {manifest.shard_sequences} * {manifest.stride} AS byte_offset",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
    )


def mixing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates and copy counts for a language-balanced mixture.

    Toxic text is given a small target weight.
    """
    classifier = domain_classifier(spark, data_dir)
    plan = fit_mixture(_documents(spark, data_dir), classifier, BALANCED_LANGUAGES).plan
    posteriors = F.map_from_arrays(
        F.lit([*classifier.domains]).cast("array<string>"), "posterior"
    )
    probabilities = (
        posteriors[name].alias(f"p_{name}") for name in BALANCED_LANGUAGES.weights
    )
    return plan.select("doc_id", "n_tokens", *probabilities, "rate", "n_copies")


def domain_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Fit a classifier on labelled documents, whose domain is ``toxic`` or else their language."""
    docs = _documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").join(docs, "doc_id")
    domain_expr = "CASE toxic WHEN 1 THEN 'toxic' WHEN 0 THEN lang END AS domain"
    return fit_domain_classifier(docs, labels.selectExpr("doc_id", domain_expr))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
