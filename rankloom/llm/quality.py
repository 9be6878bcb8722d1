"""Text quality rules, with results stored as a bitmask. Everything here runs in the JVM.

Metrics are computed and rules are evaluated once per text. The ledger stores the metrics and one
failure bit per rule, so applying another policy or measuring a rule's impact does not require
rescanning the texts.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.planning import with_pushdown_barrier
from rankloom.llm.text import WHITESPACE_CHARS, sanitize_text, split_words
from rankloom.sources.storage import escape_glob

MAX_RULES = 63
REPEAT_WINDOW = 3
START_BITS = 31

# Failure conditions as SQL predicates over the metrics. A rule's position is its bit index.
RULES = {
    "too_few_words": "n_words < 50",
    "mostly_repeats": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "mostly_repeated_lines": "2 * n_dup_lines > n_lines",
    "few_letters": "10 * n_letters < 7 * word_chars",
    "mostly_capitals": "2 * n_capitals > n_letters",
    "too_many_words": "n_words > 100000",
    "some_repeats": "100 * n_repeat_words > 20 * n_words",
    "some_repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}


@dataclass(frozen=True)
class Policy:
    """A set of rules that a text must all pass. Bump the version when changing a policy."""

    name: str
    version: int
    rules: tuple[str, ...]

    def __str__(self) -> str:
        return f"{self.name}@{self.version}"


BASE = Policy("base", 1, ("too_few_words", "mostly_repeats"))
STANDARD = Policy(
    "standard",
    1,
    (
        *BASE.rules,
        "short_words",
        "long_words",
        "many_symbols",
        "mostly_repeated_lines",
        "few_letters",
        "mostly_capitals",
    ),
)
STRICT = Policy(
    "strict",
    1,
    (*STANDARD.rules, "too_many_words", "some_repeats", "some_repeated_lines"),
)


@dataclass(frozen=True)
class Ledger:
    """Per-document metrics and a ``failures`` bitmask whose column metadata maps bits to rules."""

    rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Ledger":
        """Read a ledger from Parquet, including its rule metadata."""
        return cls(spark.read.parquet(escape_glob(path)))

    def store(self, path: str) -> "Ledger":
        """Write the ledger to a new Parquet table and return a ledger backed by that table."""
        self.rows.write.parquet(path)
        return self.read(self.rows.sparkSession, path)

    def bits(self, policy: Policy) -> dict[str, int]:
        """Map each of the policy's rules to its bitmask. Raises if a rule was never evaluated."""
        evaluated_rules = self.rows.schema["failures"].metadata["rules"]
        if missing := set(policy.rules) - set(evaluated_rules):
            raise ValueError(
                f"{policy} needs rules that the ledger lacks: {sorted(missing)}"
            )
        return {rule: 1 << evaluated_rules.index(rule) for rule in policy.rules}

    def violations(self, policy: Policy) -> Column:
        """Return the failure bitmask restricted to the policy's rules."""
        return F.col("failures").bitwiseAND(sum(self.bits(policy).values()))

    def passes(self, policy: Policy) -> Column:
        """Return whether the row passes every rule in the policy."""
        return self.violations(policy) == 0

    def apply(self, policy: Policy) -> DataFrame:
        """Return the rows with a ``kept`` flag and a ``policy`` column identifying the policy."""
        return self.rows.withColumns(
            {"kept": self.passes(policy), "policy": F.lit(str(policy))}
        )

    def ablations(self, policy: Policy) -> DataFrame:
        """Count the rows failing each rule, and the rows and words recovered by removing the rule.

        Rows are pre-aggregated by bitmask, so rules are checked only against distinct masks.
        """
        mask_counts = self.rows.groupBy(self.violations(policy).alias("bits")).agg(
            F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
        )

        def sum_if(column: str, condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

        rule_stats = [
            F.struct(
                F.lit(rule).alias("rule"),
                sum_if("n_docs", F.col("bits").bitwiseAND(bit) != 0).alias("n_failed"),
                sum_if("n_docs", F.col("bits") == bit).alias("n_regained"),
                sum_if("n_words", F.col("bits") == bit).alias("words_regained"),
            )
            for rule, bit in self.bits(policy).items()
        ]
        return mask_counts.agg(F.array(*rule_stats).alias("rules")).select(
            F.inline("rules")
        )

    def compare(self, old: Policy, new: Policy) -> DataFrame:
        """Count rows and words by pass/fail outcome under both policies to assess a change."""
        outcomes = self.passes(old).alias("kept_before"), self.passes(new).alias(
            "kept_after"
        )
        return self.rows.groupBy(*outcomes).agg(
            F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
        )


def evaluate_rules(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> Ledger:
    """Build a ledger with one row per input row, in a single pass without a shuffle.

    A word is a run of characters other than ASCII whitespace. The metrics are:

    - ``n_words`` and ``word_chars`` (total code points in those words);
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_letters`` (including marks) and ``n_capitals``;
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those duplicating an earlier line);
    - ``n_repeat_words`` (words covered by trigrams that occur more than once).

    All metrics are 0 for null or empty text. A rule that evaluates to null counts as passed.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces
    an empty ledger.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"a ledger holds at most {MAX_RULES} rules")
    bit_exprs = (
        f"IF({predicate}, {1 << i}L, 0L)" for i, predicate in enumerate(rules.values())
    )
    metadata = {"rules": list(rules), "conditions": list(rules.values())}
    failures = F.expr(" | ".join(["0L", *bit_exprs])).alias(
        "failures", metadata=metadata
    )
    metrics = _compute_metrics(
        docs.select(F.col(id_column).alias("id"), sanitize_text(text).alias("text"))
    )
    return Ledger(metrics.select("*", failures).withColumnRenamed("id", id_column))


def filter_by_policy(
    docs: DataFrame,
    policy: Policy = STANDARD,
    rules: Mapping[str, str] = RULES,
    *,
    text: str = "text",
) -> DataFrame:
    """Return the rows that pass the policy, preserving all columns and duplicate rows.

    Each row is carried through the ledger as a struct to avoid a join. Null text has zero words.
    """
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    ledger = evaluate_rules(packed, rules, id_column="row")
    flagged = ledger.rows.select(
        "row", with_pushdown_barrier(ledger.passes(policy)).alias("kept")
    )
    return flagged.filter("kept").select("row.*")


def _compute_metrics(texts: DataFrame) -> DataFrame:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count("unusual", F.lit(pattern))

    def count_newly_covered(start: Column, index: Column) -> Column:
        return F.least(start - F.get("repeated", index - 1), F.lit(REPEAT_WINDOW))

    parsed_columns = {
        "words": split_words("text"),
        "lines": F.filter(
            F.split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        ),
        # Strip a-z and spaces first so that the character counts scan a much shorter string.
        "unusual": F.regexp_replace("text", "[a-z ]+", ""),
    }
    parsed = _with_repeated_windows(texts.withColumns(parsed_columns))
    parsed = parsed.withColumn("word_chars", F.length(F.concat_ws("", "words")))
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.aggregate(
            F.transform("repeated", count_newly_covered),
            F.lit(0),
            lambda acc, x: acc + x,
        ),
        "n_lines": F.size("lines"),
        "n_letters": F.col("word_chars")
        - count_matches(rf"[^{WHITESPACE_CHARS}\p{{L}}\p{{M}}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
    }
    return parsed.select(
        "id", *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add ``repeated``, the sorted start offsets of n-grams that occur more than once in ``words``.

    N-grams are first sorted as packed integers, with a hash in the high bits and the offset in the
    low bits. Only those that share a hash are then sorted by their words. Each array gets its own
    projection so that lambdas can index into it without recomputing it.
    """
    offset_mask = (1 << START_BITS) - 1

    def pack_ngram(word: Column, start: Column) -> Column:
        next_words = (
            F.col("words")[start + offset] for offset in range(1, REPEAT_WINDOW)
        )
        return F.xxhash64(word, *next_words).bitwiseAND(~offset_mask) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(offset_mask).cast("int")
        ngram = F.slice("words", start + 1, REPEAT_WINDOW)
        return F.struct(ngram.alias("words"), start.alias("start"))

    def find_duplicates(sorted_column: str, key: Callable[[Column], Column]) -> Column:
        def is_duplicate(element: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_column, index + step)) for step in (-1, 1)
            )
            return (key(element) == prev_key) | (key(element) == next_key)

        return F.filter(sorted_column, is_duplicate)

    first_words = F.slice(
        "words", 1, F.greatest(F.size("words") - (REPEAT_WINDOW - 1), F.lit(0))
    )
    candidates = find_duplicates(
        "numbers", lambda packed: F.shiftright(packed, START_BITS)
    )
    repeated = find_duplicates("windows", lambda ngram: ngram["words"])
    return (
        df.withColumn("numbers", F.sort_array(F.transform(first_words, pack_ngram)))
        .withColumn("windows", F.sort_array(F.transform(candidates, unpack_ngram)))
        .withColumn("repeated", F.sort_array(repeated["start"]))
    )
