"""Partition the ratings matrix into blocks and strata for parallel gradient descent.

Users and items are each partitioned into ``B`` groups, splitting the matrix into ``B * B`` blocks.
Stratum ``s`` pairs user block ``b`` with item block ``(b + s) mod B``. Its blocks share no users
or items, so they can be trained in parallel (Gemulla et al., KDD 2011).
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankloom.model import SIDES
from rankloom.operators.indexing import IdIndex, encode_ids
from rankloom.operators.joins import HotKeys
from rankloom.operators.matrix import RATING_COLUMNS, with_copy_numbers
from rankloom.operators.ordering import number_rows
from rankloom.sources.storage import Scratch


def assign_blocks(ratings: DataFrame, index: IdIndex, num_blocks: int) -> DataFrame:
    """Label each rating with ``user_block``, ``item_block`` and ``stratum``.

    Users are assigned round-robin and items by range. Both use dense indexes, so gaps in the ids
    cannot cause empty blocks or dropped ratings. The index columns are kept in the output.
    """
    blocked = encode_ids(
        ratings.select(*RATING_COLUMNS), index.rows, index.n_ratings
    ).selectExpr(
        *RATING_COLUMNS,
        "user_idx",
        "item_idx",
        f"int(user_idx % {num_blocks}) AS user_block",
        f"int(item_idx * {num_blocks} div {max(index.n_items, 1)}) AS item_block",
    )
    return with_stratum(blocked, num_blocks)


def with_stratum(blocks: DataFrame, num_blocks: int | str) -> DataFrame:
    """Derive ``stratum`` from the user and item blocks. ``num_blocks`` may be a column name."""
    return blocks.selectExpr(
        "*", f"int(pmod(item_block - user_block, {num_blocks})) AS stratum"
    )


def select_stratum(blocked: DataFrame, subepoch: int, num_blocks: int) -> DataFrame:
    """Return the ratings trained in ``subepoch``, which is counted from 0 across all epochs."""
    return blocked.filter(F.col("stratum") == subepoch % num_blocks)


def stratum_offsets(blocked: DataFrame, num_blocks: int) -> DataFrame:
    """Return the size ``n`` and offset ``n_before`` of every stratum, including empty ones."""
    all_strata = blocked.sparkSession.range(num_blocks, numPartitions=1)
    sizes = (
        blocked.selectExpr("stratum", "1L AS n")
        .unionByName(all_strata.selectExpr("int(id) AS stratum", "0L AS n"))
        .groupBy("stratum")
        .agg(F.sum("n").alias("n"))
    )
    # The unpartitioned window is safe because there is only one row per stratum.
    return sizes.withColumn(
        "n_before", F.sum("n").over(Window.orderBy("stratum")) - F.col("n")
    )


def with_positions(
    blocked: DataFrame,
    num_blocks: int,
    order_by: Sequence[str],
    scratch: Scratch | None = None,
) -> tuple[DataFrame, list[int]]:
    """Add ``pos``, each rating's position within its block, and also return the stratum sizes."""
    block_no = f"stratum * {num_blocks} + user_block"
    numbered, block_sizes = number_rows(blocked, block_no, order_by, "pos", scratch)
    stratum_sizes = [0] * num_blocks
    for block, size in block_sizes.items():
        stratum_sizes[block // num_blocks] += size
    return numbered, stratum_sizes


def step_sizes(
    blocked: DataFrame,
    num_blocks: int,
    beta: float,
    epoch: int = 1,
    tau0: float = 100.0,
    hot: HotKeys | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add each rating's ``pos``, ``step_no`` and learning rate ``step_size`` for one epoch.

    The step number counts the ratings in earlier epochs, in earlier strata and earlier in the
    same block, so all blocks of a stratum follow the same learning rate schedule.
    """
    hot = hot or HotKeys(blocked)
    with_copy_no = with_copy_numbers(
        blocked, {side: hot.of(f"{side}_id") for side in SIDES}
    )
    numbered, sizes = with_positions(
        with_copy_no, num_blocks, (*RATING_COLUMNS, "copy_no"), scratch
    )
    offsets = [
        (epoch - 1) * sum(sizes) + sum(sizes[:stratum]) for stratum in range(num_blocks)
    ]
    step_no = F.get(F.lit(offsets), F.col("stratum")) + F.col("pos")
    step_columns = {"step_no": step_no, "step_size": F.pow(step_no + tau0, -beta)}
    return numbered.drop("copy_no").withColumns(step_columns)


def block_balance(
    ratings: DataFrame, index: IdIndex, candidates: Sequence[int]
) -> DataFrame:
    """Report the load balance for each candidate block count.

    A stratum takes as long as its largest block, so ``critical_path`` sums those block sizes, and
    ``speedup`` is relative to a single worker. The ratings are counted only once, on a grid
    sized to the least common multiple of the candidates.
    """
    grid_size = math.lcm(*candidates)
    counts = (
        assign_blocks(ratings, index, grid_size)
        .groupBy("user_block", "item_block")
        .count()
    )
    blocks = (
        counts.withColumn("num_blocks", F.explode(F.lit(sorted(set(candidates)))))
        .groupBy(
            "num_blocks",
            F.expr("user_block % num_blocks AS user_block"),
            F.expr(f"item_block div ({grid_size} div num_blocks) AS item_block"),
        )
        .agg(F.sum("count").alias("n"))
    )
    return (
        with_stratum(blocks, "num_blocks")
        .groupBy("num_blocks", "stratum")
        .agg(
            F.count("*").alias("filled"),
            F.max("n").alias("largest"),
            F.sum("n").alias("n"),
        )
        .groupBy("num_blocks")
        .agg(
            F.sum("filled").alias("n_filled"),
            F.max("largest").alias("largest_block"),
            F.sum("largest").alias("critical_path"),
            F.expr("sum(n) / sum(largest) AS speedup"),
        )
    )
