"""K-core filtering of a ratings matrix, so every vector has enough observations to be fitted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.model import SIDES, select_side
from rankloom.operators.joins import HotKeys, lookup_join
from rankloom.operators.matrix import id_counts
from rankloom.sources.storage import Scratch, materialize


def filter_k_core(
    ratings: DataFrame, k: int, scratch: Scratch | None = None
) -> DataFrame:
    """Return the ratings in the largest subgraph where every id has at least ``k`` neighbors.

    Low-degree ids are removed iteratively, since dropping one lowers the degree of others. Each
    iteration shuffles only pre-aggregated counts and rewrites only the remaining distinct pairs.
    """
    hot = HotKeys(ratings)
    with Scratch(ratings.sparkSession) as local_scratch:
        store = local_scratch.part()
        pairs = store.keep(ratings.select("user_id", "item_id").distinct())
        while not (
            low_degree_ids := store.keep(id_counts(pairs).filter(F.col("n") < k))
        ).isEmpty():
            previous_store, store = store, local_scratch.part()
            pairs = store.keep(_filter_by_ids(pairs, low_degree_ids, "left_anti", hot))
            previous_store.free()
        core_ids = materialize(id_counts(pairs), scratch)
    return _filter_by_ids(ratings, core_ids, "left_semi", hot)


def _filter_by_ids(df: DataFrame, ids: DataFrame, how: str, hot: HotKeys) -> DataFrame:
    result = df
    for side in SIDES:
        key = f"{side}_id"
        result = lookup_join(
            result, select_side(ids, side).selectExpr(f"id AS {key}"), key, how, hot
        )
    return result.select(*df.columns)
