"""Filter URLs against rules and blocklists of any size. Everything here runs in the JVM.

Each blocklisted URL and each rule is normalized to a canonical key, and each input URL has a few
candidate lookup keys. A blocked Bloom filter rules out most URLs map-side. Only candidate matches
are shuffled to an exact hash join, which removes the false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.bloom import MAX_FILTER_BYTES, BlockedBloomFilter
from rankloom.llm.joins import skew_safe_left_join
from rankloom.llm.text import lower_ascii, row_digest, sanitize_text
from rankloom.session import will_be_broadcast
from rankloom.sources.storage import Scratch, materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# URL components that do not identify a page: credentials, www, a trailing dot and default ports in
# the host, and click-tracking parameters in the query.
HOST_STRIP_PATTERN = r"^(.*@)?(www\.)?|\.?(:80|:443)?\z"
TRACKING_PARAMETER = r"^(utm_\w+|fbclid|gclid)(=|\z)"


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    *,
    id_column: str = "page_id",
    url: str = "url",
    max_filter_bytes: int = MAX_FILTER_BYTES,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return the id, ``host``, ``path``, ``rule``, ``verdict`` and ``is_listed`` for each row.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path extends from there to the next ``?`` or ``#``. If the URL is null or has no
    ``://``, both are empty and the row is allowed. Duplicate rows and null ids are preserved, other
    columns are ignored, and any input may be empty.

    Args:
        rules: Rows of ``host``, ``path`` and ``verdict``. A rule matches its host and all
            subdomains if its path is a prefix of the URL's path; a null or empty path matches any.
            The longest match wins, with ties going to the longer host, then to ``block``. Rules
            without a host or verdict are ignored.
        blocklist: Rows with a ``url`` column. If no rule matches, a URL is blocked when it equals a
            blocklist entry, ignoring scheme, credentials, ``www.``, default port, trailing slashes,
            tracking parameters, parameter order and fragment.
    """
    with Scratch(pages.sparkSession) as local_scratch:
        lookup_table = local_scratch.keep(_build_lookup_table(rules, blocklist))
        bloom = BlockedBloomFilter.of(
            lookup_table.select("key"), lookup_table.count(), max_filter_bytes
        )
        # The number of shapes is bounded by the rules' distinct label counts times path lengths.
        shapes = (
            lookup_table.agg(F.sort_array(F.collect_set("shape")))
            .scalar()
            .alias("shapes")
        )
        parsed = pages.select(F.col(id_column).alias("id"), *_parse_url(url), shapes)
        keyed = parsed.select("id", "host", "path", _lookup_keys().alias("suspects"))
        probed = materialize(bloom.sift(keyed, "suspects"), scratch)
        join_key = row_digest(F.struct("suspects"))
        candidates = probed.filter(F.size("suspects") > 0).withColumn("case", join_key)
        lookup_results = materialize(
            _verify_candidates(candidates, lookup_table), scratch
        )
    unmatched = probed.filter(F.size("suspects") == 0)
    verified = skew_safe_left_join(candidates.drop("suspects"), lookup_results, "case")
    is_listed = F.coalesce("is_listed", F.lit(False))
    return verified.unionByName(unmatched, allowMissingColumns=True).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("best.key").alias("rule"),
        F.coalesce("best.verdict", F.when(is_listed, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        is_listed.alias("is_listed"),
    )


def _parse_url(url_column: str) -> list[Column]:
    host, path, query = (
        F.regexp_extract(sanitize_text(url_column), URL_PARTS, i) for i in (1, 2, 3)
    )
    return [lower_ascii(host).alias("host"), path.alias("path"), query.alias("query")]


def _canonical_url() -> Column:
    """Build the canonical URL from the columns returned by :func:`_parse_url`.

    It starts with ``//``, so it cannot collide with a rule key.
    """
    query_params = F.filter(
        F.split("query", "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    return F.concat(
        F.lit("//"),
        F.regexp_replace("host", HOST_STRIP_PATTERN, ""),
        F.rtrim("path", F.lit("/")),
        F.lit("?"),
        F.array_join(F.sort_array(query_params), "&"),
    )


def _build_lookup_table(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Combine rules and blocklist entries, deduplicated by canonical ``key``.

    Rule rows also have a ``verdict`` and a ``shape`` (host label count and path length).
    """
    host = lower_ascii(F.col("host"))
    path = F.regexp_replace(sanitize_text("path"), "^(?=[^/])", "/")
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict")).otherwise(
        F.raise_error(
            F.concat(F.lit("a rule's verdict must be allow or block, not "), "verdict")
        )
    )
    shape = F.struct(
        F.size(F.split(host, r"\.")).alias("labels"), F.length(path).alias("chars")
    )
    entries = rules.filter("host != '' AND verdict IS NOT NULL").select(
        F.concat(host, path).alias("key"),
        shape.alias("shape"),
        verdict.alias("verdict"),
    )
    if blocklist is not None:
        blocked_urls = blocklist.select(*_parse_url("url")).filter("host != ''")
        blocked_urls = blocked_urls.select(_canonical_url().alias("key"))
        entries = entries.unionByName(blocked_urls, allowMissingColumns=True)
    return entries.groupBy("key", "shape").agg(F.max("verdict").alias("verdict"))


def _lookup_keys() -> Column:
    """Return a URL's lookup keys: a host suffix and path prefix per shape, and its canonical form."""

    def build_rule_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        return F.concat(domain, F.left("path", shape["chars"]))

    applicable_shapes = F.filter(
        "shapes", lambda shape: shape["chars"] <= F.length("path")
    )
    return F.array_append(
        F.array_distinct(F.transform(applicable_shapes, build_rule_key)),
        _canonical_url(),
    )


def _verify_candidates(candidates: DataFrame, lookup: DataFrame) -> DataFrame:
    """Look up each distinct set of candidate keys (``case``) once, however many URLs share it."""
    build_side = (
        F.broadcast(lookup)
        if will_be_broadcast(lookup)
        else lookup.hint("shuffle_hash")
    )
    precedence = F.struct(F.length("key"), -F.col("shape.chars"), "key", "verdict")
    return (
        candidates.groupBy("case", "suspects")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("key", F.explode("suspects"))
        .join(build_side.withColumn("is_listed", F.isnull("verdict")), "key", "left")
        .groupBy("case", "n_rows")
        .agg(
            F.max(F.when(F.isnotnull("verdict"), precedence)).alias("best"),
            F.max("is_listed").alias("is_listed"),
        )
    )
