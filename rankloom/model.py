"""Matrix factorization model: the dot product of user and item factors predicts a rating."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

SIDES = ("user", "item")


@dataclass(frozen=True)
class Model:
    """User and item tables, each with a unique ``id`` and ``factors`` of ``rank`` finite values."""

    users: DataFrame
    items: DataFrame
    rank: int

    @classmethod
    def from_stacked(cls, factors: DataFrame, rank: int) -> Model:
        """Build a model by splitting a DataFrame on its ``side`` column."""
        return cls(select_side(factors, "user"), select_side(factors, "item"), rank)

    def stacked(self) -> DataFrame:
        """Return the union of the user and item factors, labeled by a ``side`` column."""
        return stack_sides(self.users, self.items)

    def side(self, side: str) -> DataFrame:
        """Return the ``"user"`` or ``"item"`` factors."""
        return {"user": self.users, "item": self.items}[side]


def stack_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union user and item DataFrames with the same columns, prepending a ``side`` column."""
    return users.selectExpr("'user' AS side", "*").unionByName(
        items.selectExpr("'item' AS side", "*")
    )


def select_side(stacked: DataFrame, side: str) -> DataFrame:
    """Filter a stacked DataFrame to one side and drop the ``side`` column."""
    return stacked.filter(f"side = '{side}'").drop("side")


def other_side(side: str) -> str:
    """Return ``"item"`` for ``"user"`` and vice versa."""
    return SIDES[1 - SIDES.index(side)]
