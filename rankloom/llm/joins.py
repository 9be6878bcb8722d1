"""Joining per-key results back to rows when the join key may be heavily skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of most frequent keys handled by the broadcast join. Any other key then accounts for at
# most 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000


def skew_safe_left_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join to a lookup table of one narrow row per key, avoiding skew from hot keys.

    The lookup's ``n_rows`` column holds each key's row count and is dropped from the result. Rows
    with the most frequent keys get their values from a broadcast of bounded size, and are then
    salted so that they spread across the shuffle join and match nothing in it. The lookup is read
    twice, so it should be materialized.
    """
    value_columns = [name for name in lookup.columns if name not in (key, "n_rows")]
    hot_lookup = lookup.orderBy(F.desc("n_rows"), key).limit(HOT_KEYS)
    hot_lookup = hot_lookup.select(key, F.struct(*value_columns).alias("_hot"))
    full_lookup = lookup.select(
        key, F.xxhash64(key).alias("_route"), F.struct(*value_columns).alias("_rest")
    )
    # The input partition id spreads even identical rows, and is stable across task retries.
    salt = F.xxhash64(F.spark_partition_id(), *df.columns)
    return (
        df.join(F.broadcast(hot_lookup), key, "left")
        .withColumn("_route", F.when(F.isnull("_hot"), F.xxhash64(key)).otherwise(salt))
        .join(full_lookup, [key, "_route"], "left")
        .select(
            *df.columns,
            *(F.coalesce("_hot", "_rest")[name].alias(name) for name in value_columns),
        )
    )
