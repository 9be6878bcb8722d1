"""Dense indexes that map user and item ids to consecutive integers from 0, in ascending id order."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from rankloom.model import SIDES, select_side
from rankloom.operators.joins import HotKeys, lookup_join
from rankloom.operators.matrix import id_counts
from rankloom.operators.ordering import number_rows
from rankloom.sources.storage import Scratch


@dataclass(frozen=True)
class IdIndex:
    """A lookup table with ``side``, ``id``, rating count ``n`` and dense index ``idx``."""

    rows: DataFrame
    n_users: int
    n_items: int

    @cached_property
    def n_ratings(self) -> int:
        """Number of ratings the index was built from."""
        return self.rows.selectExpr("coalesce(sum(n) div 2, 0)").first()[0]


def build_id_index(ratings: DataFrame, scratch: Scratch | None = None) -> IdIndex:
    """Build separate dense indexes for the distinct users and items in the ratings."""
    index_df, sizes = number_rows(
        id_counts(ratings), "side = 'item'", ["id"], "idx", scratch
    )
    return IdIndex(index_df, n_users=sizes[0], n_items=sizes[1])


def encode_ids(df: DataFrame, index: DataFrame, n_rows: int = 0) -> DataFrame:
    """Add ``user_idx`` and ``item_idx``, dropping rows with an id missing from the index.

    Pass ``n_rows``, if known, to limit the size of the join tasks.
    """
    return _map_ids(df, index, "id", n_rows)


def decode_ids(df: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``user_id`` and ``item_id`` by looking up ``user_idx`` and ``item_idx``."""
    return _map_ids(df, index, "idx")


def _map_ids(
    df: DataFrame, index: DataFrame, key_suffix: str, n_rows: int = 0
) -> DataFrame:
    hot_keys = HotKeys(df)
    for side in SIDES:
        lookup_df = select_side(index, side).selectExpr(
            f"id AS {side}_id", f"idx AS {side}_idx"
        )
        df = lookup_join(
            df, lookup_df, f"{side}_{key_suffix}", hot=hot_keys, n_rows=n_rows
        )
    return df
