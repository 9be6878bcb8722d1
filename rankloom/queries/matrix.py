"""Queries on the ratings matrix: dimensions, id indexes and block partitioning."""

from pyspark.sql import DataFrame, SparkSession

from rankloom.operators import blocks, cores, indexing, matrix
from rankloom.operators.joins import HotKeys
from rankloom.operators.matrix import RATING_COLUMNS
from rankloom.queries.dataset import VALID_RATINGS_SQL, resolve_output_dir, ratings
from rankloom.sources.storage import Scratch
from rankloom.sources.tables import read_table, write_table

NUM_BLOCKS = 8
BLOCKED_COLUMNS = (*RATING_COLUMNS, "user_block", "item_block", "stratum")

INDEXED_SQL = f"""{VALID_RATINGS_SQL}, numbered AS (
    SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY id) - 1 AS idx,
           count(*) OVER (PARTITION BY side) AS n_ids
    FROM counts
), indexed AS (
    SELECT user_id, item_id, rating, u.idx AS user_idx, i.idx AS item_idx, i.n_ids AS n_items
    FROM used
    JOIN numbered u ON u.side = 'user' AND u.id = user_id
    JOIN numbered i ON i.side = 'item' AND i.id = item_id
), blocked AS (
    SELECT user_id, item_id, rating, (user_idx % 8)::INT AS user_block,
           (8 * item_idx // n_items)::INT AS item_block,
           (item_block - user_block + 8) % 8 AS stratum
    FROM indexed
)"""


def user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per user. Training divides the user's regularization term by this count."""
    return matrix.user_counts(ratings(spark, data_dir))


USER_COUNTS_SQL = (
    f"WITH {VALID_RATINGS_SQL} SELECT user_id, count(*) AS n FROM used GROUP BY ALL"
)


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per item. Training divides the item's regularization term by this count."""
    return matrix.item_counts(ratings(spark, data_dir))


ITEM_COUNTS_SQL = (
    f"WITH {VALID_RATINGS_SQL} SELECT item_id, count(*) AS n FROM used GROUP BY ALL"
)


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact matrix dimensions and the number of invalid rows in the ratings table."""
    return matrix.matrix_shape(read_table(spark, data_dir, "ratings"))


MATRIX_SHAPE_SQL = f"""WITH {VALID_RATINGS_SQL}
SELECT count(*) AS n_ratings, (SELECT count(*) FROM ratings) - count(*) AS n_skipped,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       max(user_id) AS max_user_id, max(item_id) AS max_item_id,
       count(DISTINCT (user_id, item_id)) AS n_cells, count(*) FILTER (rating = 0) AS n_zero,
       n_cells / nullif(n_users * n_items, 0) AS density
FROM used"""


def approx_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate the number of users, items and observed cells to size a training run."""
    return matrix.approx_matrix_shape(ratings(spark, data_dir))


def approx_heavy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters (ids with at least 0.4% of ratings) that skew training blocks."""
    return matrix.approx_heavy_hitters(
        ratings(spark, data_dir), share=0.004, error=0.0005
    )


def sum_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per observed user-item pair, summing duplicate ratings."""
    return matrix.sum_duplicates(ratings(spark, data_dir))


SUM_DUPLICATES_SQL = f"""WITH {VALID_RATINGS_SQL}
SELECT user_id, item_id, sum(rating) AS rating, count(*) AS n FROM used GROUP BY ALL"""


def build_id_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``id_index`` table, which maps user and item ids to contiguous indices."""
    with Scratch(spark) as scratch:
        index = indexing.build_id_index(ratings(spark, data_dir), scratch).rows.drop(
            "n"
        )
        return write_table(
            index, resolve_output_dir(spark, output_dir), "id_index", "side"
        )


ID_INDEX_SQL = f"WITH {INDEXED_SQL} SELECT side, id, idx FROM numbered"


def encode_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the index and ``encoded_ratings`` (without raw ids), and return the decoded ratings."""
    target_dir = resolve_output_dir(spark, output_dir)
    columns = ("user_idx", "item_idx", "rating")
    index = build_id_index(spark, data_dir, target_dir)
    encoded_df = indexing.encode_ids(ratings(spark, data_dir), index).select(*columns)
    saved_df = write_table(encoded_df, target_dir, "encoded_ratings")
    return indexing.decode_ids(saved_df, index).select(*columns, "user_id", "item_id")


ENCODED_RATINGS_SQL = f"""WITH {INDEXED_SQL}
SELECT user_idx, item_idx, rating, user_id, item_id FROM indexed"""


def assign_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``blocked_ratings`` partitioned by stratum, and return the union of an epoch's strata.

    Partition pruning lets each training sub-epoch read only its own stratum.
    """
    with Scratch(spark) as scratch:
        blocked_df = _load_blocked_ratings(spark, data_dir, scratch)
        saved_df = write_table(
            blocked_df,
            resolve_output_dir(spark, output_dir),
            "blocked_ratings",
            "stratum",
        )
    epoch_df = blocks.select_stratum(saved_df, 0, NUM_BLOCKS)
    for turn in range(1, NUM_BLOCKS):
        epoch_df = epoch_df.union(blocks.select_stratum(saved_df, turn, NUM_BLOCKS))
    return epoch_df


BLOCKED_RATINGS_SQL = f"WITH {INDEXED_SQL} SELECT * FROM blocked"


def select_stratum(spark: SparkSession, data_dir: str, turn: int = 11) -> DataFrame:
    """Return the independent blocks for sub-epoch ``turn``. The default is in the second epoch."""
    return blocks.select_stratum(
        _load_blocked_ratings(spark, data_dir), turn, NUM_BLOCKS
    )


SELECTED_STRATUM_SQL = f"WITH {INDEXED_SQL} SELECT * FROM blocked WHERE stratum = 3"


def stratum_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stratum's size and cumulative offset, which drive the learning rate schedule."""
    return blocks.stratum_offsets(_load_blocked_ratings(spark, data_dir), NUM_BLOCKS)


STRATUM_OFFSETS_SQL = f"""WITH {INDEXED_SQL}
SELECT s::INT AS stratum, (SELECT count(*) FROM blocked b WHERE b.stratum = s) AS n,
       (SELECT count(*) FROM blocked b WHERE b.stratum < s) AS n_before
FROM range(8) strata(s)"""


def trim_to_rating_core(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a k-core training set with at least ten rated cells per id, one per latent factor."""
    with Scratch(spark) as scratch:
        k_core_df = cores.filter_k_core(ratings(spark, data_dir), 10, scratch)
        saved_df = write_table(
            k_core_df, resolve_output_dir(spark, output_dir), "ratings"
        )
    return saved_df.select(*RATING_COLUMNS)


def step_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's position in the training order and its second-epoch learning rate."""
    hot_keys = HotKeys(ratings(spark, data_dir))
    steps = blocks.step_sizes(
        _load_blocked_ratings(spark, data_dir),
        NUM_BLOCKS,
        beta=0.6,
        epoch=2,
        hot=hot_keys,
    )
    return steps.select(
        "stratum", "user_block", "pos", *RATING_COLUMNS, "step_no", "step_size"
    )


STEP_SIZES_SQL = f"""WITH {INDEXED_SQL}, placed AS (
    SELECT *, rank() OVER (ORDER BY stratum) - 1 AS n_before, count(*) OVER () AS n_all,
           row_number() OVER (
               PARTITION BY stratum, user_block ORDER BY user_id, item_id, rating) - 1 AS pos
    FROM blocked
)
SELECT stratum, user_block, pos, user_id, item_id, rating, n_all + n_before + pos AS step_no,
       pow(100 + step_no, -0.6) AS step_size
FROM placed"""


def block_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the speedup with 4 to 64 blocks, to help choose a block count before training."""
    valid_df = ratings(spark, data_dir)
    return blocks.block_balance(
        valid_df, indexing.build_id_index(valid_df), (4, 8, 16, 32, 64)
    )


BLOCK_BALANCE_SQL = f"""WITH {INDEXED_SQL}, sizes AS (
    SELECT b, user_idx % b AS user_block, b * item_idx // n_items AS item_block, count(*) AS n
    FROM (SELECT *, unnest([4, 8, 16, 32, 64]) AS b FROM indexed) GROUP BY ALL
), strata AS (
    SELECT b, (item_block - user_block + b) % b, count(*) AS filled, max(n) AS most, sum(n) AS n
    FROM sizes GROUP BY ALL
)
SELECT b AS num_blocks, sum(filled)::BIGINT AS n_filled, max(most) AS largest_block,
       sum(most)::BIGINT AS critical_path, sum(n) / sum(most) AS speedup
FROM strata GROUP BY b"""


def _load_blocked_ratings(
    spark: SparkSession, data_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    valid_df = ratings(spark, data_dir)
    index = indexing.build_id_index(valid_df, scratch)
    return blocks.assign_blocks(valid_df, index, NUM_BLOCKS).select(*BLOCKED_COLUMNS)
