"""Training grids: how ratings are assigned to tasks and ordered for training.

The block count is a model parameter, since it changes the update order. To bound task size as the
data grows, each side of a block is further partitioned into *pages* of vectors. A *tile* holds the
ratings of one user page and one item page, and a *step* trains tiles that share no page. Steps
preserve the update order within a block, so the page count never affects the result.

A cluster may have far fewer cores than a step has tiles. Adjacent pages are then coalesced into
*lanes*, whose tiles are trained in *rounds*: the steps of a coarser grid, with the same result.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankloom.model import SIDES
from rankloom.operators.blocks import assign_blocks, with_stratum
from rankloom.operators.indexing import build_id_index
from rankloom.operators.matrix import RATING_COLUMNS, id_counts, with_copy_numbers
from rankloom.operators.relays import HotId
from rankloom.operators.updates import vector_record
from rankloom.session import parallelism
from rankloom.settings import Settings
from rankloom.sources.storage import Scratch

# Approximate maximum size of one side's vectors per page and per lane.
PAGE_BYTES = 64 << 20
LANE_BYTES = 256 << 20
# A step gets (ratings / TASK_UNIT) ** (1/3) tasks, unless tiles would fall below the minimum size.
TASK_UNIT = 900
MIN_TILE_RATINGS = 30_000
MAX_AUTOMATIC_BLOCKS = 512
# Routing a vector to the next step that needs it takes two shuffles, and a rating has two vectors.
POSTED_MOVES_PER_RATING = 4
# The hot id threshold is half of one block row's share of the ratings, clamped to this range.
HOT_SHARES = (1 / 1024, 1 / 16)
# A relay must process at least this fraction of the hot id threshold for an id that is still hot.
MIN_RELAY_YIELD = 1 / 16
MAX_RELAYS = 256


@dataclass(frozen=True)
class Geometry:
    """Grid dimensions. Pages are numbered across blocks: ``block * num_pages + page``.

    An epoch starts with ``relays`` extra steps for hot ids, numbered as negative strata.
    If ``wanted_lanes`` is unset, every slot is a lane and every step is a round.
    """

    num_blocks: int
    num_pages: int
    hashed: bool
    vectors_per_rating: float
    relays: int = 0
    wanted_lanes: int | None = None

    @property
    def slots(self) -> int:
        """Number of tasks per step, one for each user page."""
        return self.num_blocks * self.num_pages

    @property
    def stratum_steps(self) -> int:
        """Number of steps per stratum. An ordered block needs one per anti-diagonal of tiles."""
        return self.num_pages if self.hashed else 2 * self.num_pages - 1

    @property
    def epoch_steps(self) -> int:
        """Number of steps per epoch."""
        return self.first_step(self.num_blocks)

    @property
    def lanes(self) -> Geometry:
        """The coarser grid with one slot per lane. Lanes span part of a block or whole blocks."""
        target_lanes = min(self.wanted_lanes or self.slots, self.slots)
        blocks = math.ceil(self.num_blocks / math.ceil(self.num_blocks / target_lanes))
        pages = _pages_for(target_lanes, self.num_blocks, self.hashed)
        return replace(self, num_blocks=blocks, num_pages=pages, wanted_lanes=None)

    @property
    def epoch_rounds(self) -> int:
        """Number of rounds per epoch. A multi-block lane trains its own items first and last."""
        return self.lanes.epoch_steps + (self.lanes.num_blocks < self.num_blocks)

    @property
    def moves_per_rating(self) -> float:
        """Upper bound on vector transfers to tasks per rating in one epoch."""
        return min(self.epoch_rounds * self.vectors_per_rating, POSTED_MOVES_PER_RATING)

    @property
    def posts(self) -> bool:
        """Whether routing vectors to their next use is cheaper than moving them all every round."""
        return self.moves_per_rating == POSTED_MOVES_PER_RATING

    def first_step(self, stratum: int) -> int:
        """Return the first step of a stratum or relay."""
        return self.relays + stratum * (self.stratum_steps if stratum > 0 else 1)

    def stratum_of(self, step: int) -> int:
        """Return the stratum or relay that a step belongs to."""
        return (step - self.relays) // (self.stratum_steps if step > self.relays else 1)

    def tile_step(self) -> str:
        """Return SQL for the step that trains a rating's tile, given its stratum and pages."""
        pages = self.num_pages
        op = "^" if self.hashed else "+"
        step_offset = f"(user_page % {pages}) {op} (item_page % {pages})"
        return f"{self.relays} + stratum * {self.stratum_steps} + ({step_offset})"

    def slot_of_page(self, step: int) -> str:
        """Return SQL for the slot holding a page during a step, given ``side`` and ``page``."""
        stratum, step_offset = divmod(max(step - self.relays, 0), self.stratum_steps)
        block = f"pmod(page div {self.num_pages} - {stratum}, {self.num_blocks})"
        page = (
            f"pmod({step_offset} {'^' if self.hashed else '-'} page, {self.num_pages})"
        )
        return f"int(if(side = 'item', {block} * {self.num_pages} + {page}, page))"

    def item_page(self, step: int, slot: int) -> int:
        """Return the item page assigned to a slot during a step."""
        stratum, step_offset = divmod(max(step - self.relays, 0), self.stratum_steps)
        block, page = divmod(slot, self.num_pages)
        page = (
            step_offset ^ page if self.hashed else (step_offset - page) % self.num_pages
        )
        return (block + stratum) % self.num_blocks * self.num_pages + page

    def lane_of(self, page: int) -> int:
        """Return the lane (page of the coarser grid) that contains a user or item page."""
        lanes, (block, page) = self.lanes, divmod(page, self.num_pages)
        first_lane = block * lanes.num_blocks // self.num_blocks * lanes.num_pages
        return first_lane + page * lanes.num_pages // self.num_pages

    def round_of(self, step: int, slot: int) -> int:
        """Return the round that trains a tile. Rounds are non-decreasing over any page's tiles."""
        if step < self.relays:
            return step
        lanes, block = self.lanes, slot // self.num_pages
        start, end = (
            (block + offset) * lanes.num_blocks // self.num_blocks
            for offset in (0, self.stratum_of(step))
        )
        user, item = (
            self.lane_of(p) % lanes.num_pages
            for p in (slot, self.item_page(step, slot))
        )
        return lanes.first_step(end - start) + (
            user ^ item if self.hashed else user + item
        )

    def rounds_of(self, step: int) -> set[int]:
        """Return the rounds that train the tiles of a step."""
        offset = step - self.first_step(self.stratum_of(step))
        pages = self.num_pages
        active_slots = (
            s
            for s in range(self.slots)
            if self.hashed or 0 <= offset - s % pages < pages
        )
        return {self.round_of(step, slot) for slot in active_slots}


@dataclass(frozen=True)
class Grid:
    """Ratings and ids with their grid assignments.

    ``ids`` has ``side``, ``id``, ``n`` and ``page``. ``ratings`` has ``user_page``, ``item_page``,
    ``step``, ``slot``, ``stratum`` and ``block``. Each block is processed in ascending ``order``.
    In a relay, ``block`` is an index into ``hot_ids``. ``hashes`` holds the SQL expressions for
    columns that are cheaper to recompute than to shuffle.
    """

    geometry: Geometry
    n_ratings: int
    largest_count: int
    ids: DataFrame
    ratings: DataFrame
    order: tuple[str, ...]
    hot_ids: tuple[HotId, ...] = ()
    hashes: dict[str, str] = field(default_factory=dict)


def ordered_grid(
    ratings: DataFrame, settings: Settings, scratch: Scratch, runs: int = 1
) -> Grid:
    """Build a grid with :func:`assign_blocks`, ordering each block by user, item and rating.

    No randomness is involved. The drawback of the fixed order is that an id's updates run
    sequentially, however many there are.
    """
    index = build_id_index(ratings, scratch)
    geometry, n_ratings, max_count = _geometry_from_counts(index.rows, settings, runs)
    blocks = geometry.num_blocks
    pages = geometry.num_pages

    def user_page_sql(idx: str) -> str:
        return f"int({idx} % {blocks} * {pages} + {idx} * {pages} div {max(index.n_users, 1)})"

    def item_page_sql(idx: str) -> str:
        return f"int({idx} * {geometry.slots} div {max(index.n_items, 1)})"

    ids = index.rows.selectExpr(
        "side",
        "id",
        "n",
        f"if(side = 'user', {user_page_sql('idx')}, {item_page_sql('idx')}) AS page",
    )
    tiled = assign_blocks(ratings, index, blocks).selectExpr(
        *RATING_COLUMNS,
        "stratum",
        "user_block AS block",
        f"{user_page_sql('user_idx')} AS user_page",
        f"{item_page_sql('item_idx')} AS item_page",
    )
    scheduled = tiled.selectExpr(
        "*", f"{geometry.tile_step()} AS step", "user_page AS slot"
    )
    return Grid(geometry, n_ratings, max_count, ids, scheduled, RATING_COLUMNS)


def hashed_grid(
    ratings: DataFrame, settings: Settings, scratch: Scratch, runs: int = 1
) -> Grid:
    """Build a grid that partitions ids and orders ratings by a seeded hash, avoiding a join.

    An id's block is its hash modulo the block count, and its page is the hash's leading bits.
    Within a block, ratings are ordered by the XOR of their user and item hashes, whose leading
    bits give the step for any page count.

    An id with a large share of the ratings would cause a straggler in every stratum. Its ratings
    are therefore offloaded to :mod:`rankloom.operators.relays`: each partner's first rating goes
    to the first relay and so on, until the ratings left in its tiles no longer make it hot.
    """
    counts = scratch.keep(id_counts(ratings))
    geometry, n_ratings, max_count = _geometry_from_counts(counts, settings, runs)
    blocks = geometry.num_blocks
    pages = geometry.num_pages
    threshold = n_ratings * sorted([*HOT_SHARES, 1 / (2 * blocks)])[1]
    hot_rows = (
        counts.filter(F.col("n") > threshold).collect() if max_count > threshold else []
    )
    hot_ids = tuple(sorted(HotId(*row) for row in hot_rows))

    def hash_sql(side: str, key: str) -> str:
        return f"shiftrightunsigned(xxhash64({settings.seed}L, {side}, {key}), 1)"

    def page_sql(id_hash: str) -> str:
        leading_bits = f"shiftright({id_hash}, {64 - pages.bit_length()})"
        return f"int({id_hash} % {blocks} * {pages} + {leading_bits})"

    def hot_index_sql(side: str) -> str:
        pairs = [
            f"{hot.id}L, {index}"
            for index, hot in enumerate(hot_ids)
            if hot.side == side
        ]
        return f"map({', '.join(pairs)})[{side}_id]" if pairs else "int(NULL)"

    row_hash = f"xxhash64({settings.seed}L, {', '.join(RATING_COLUMNS)}, copy_no)"
    id_hashes = {side: hash_sql(repr(side), f"{side}_id") for side in SIDES}
    partner_hash = (
        f"if({hot_index_sql('user')} IS NULL, {id_hashes['user']}, {id_hashes['item']})"
    )
    relay_sort_key = (
        f"shiftleft({partner_hash} % {blocks}, 40) + shiftright({partner_hash}, 23)"
    )
    sort_key = (
        f"if(stratum < 0, {relay_sort_key}, {id_hashes['user']} ^ {id_hashes['item']})"
    )

    hot_by_side = {
        side: [hot.id for hot in hot_ids if hot.side == side] for side in SIDES
    }
    hashed_ratings = with_copy_numbers(
        ratings.select(*RATING_COLUMNS), hot_by_side
    ).selectExpr(
        *RATING_COLUMNS,
        "copy_no",
        f"{row_hash} AS draw",
        *(f"{id_hashes[side]} AS {side}_code" for side in SIDES),
        *(f"{hot_index_sql(side)} AS {side}_hot" for side in SIDES),
    )
    ranked, relays = _assign_relays(hashed_ratings, hot_ids, threshold)
    geometry = replace(geometry, relays=relays)
    tiled = ranked.selectExpr(
        "*",
        f"coalesce(turn < {relays}, false) AS relayed",
        *(f"int({side}_code % {blocks}) AS {side}_block" for side in SIDES),
        *(f"{page_sql(f'{side}_code')} AS {side}_page" for side in SIDES),
    )
    scheduled = (
        with_stratum(tiled, blocks)
        .selectExpr(
            *RATING_COLUMNS,
            "user_page",
            "item_page",
            f"if(relayed, turn - {relays}, stratum) AS stratum",
            "if(relayed, coalesce(user_hot, item_hot), user_block) AS block",
            f"if(relayed, turn, {geometry.tile_step()}) AS step",
            f"if(relayed, {page_sql(partner_hash)}, user_page) AS slot",
            "copy_no",
        )
        .selectExpr("*", f"{sort_key} AS place", f"{row_hash} AS draw")
    )
    ids = counts.selectExpr("*", f"{page_sql(hash_sql('side', 'id'))} AS page")
    order = ("place", "draw", *RATING_COLUMNS)
    hashes = {"place": sort_key, "draw": row_hash}
    return Grid(geometry, n_ratings, max_count, ids, scheduled, order, hot_ids, hashes)


def choose_geometry(
    n_ratings: int, n_users: int, n_items: int, settings: Settings
) -> Geometry:
    """Choose grid dimensions from the data and settings, independently of the cluster."""
    hashed = settings.grid == "hashed"
    vectors_per_page = PAGE_BYTES // vector_record(settings.rank).itemsize
    min_slots = max(n_users, n_items) / vectors_per_page
    if hashed:
        # Hashed tiles are balanced, and a task needs no more vectors than its tile has ratings.
        min_slots = min(min_slots, math.sqrt(n_ratings / vectors_per_page))
    target_slots = int(
        min(math.sqrt(n_ratings / MIN_TILE_RATINGS), math.cbrt(n_ratings / TASK_UNIT))
    )
    slots = max(target_slots, math.ceil(min_slots), 1)
    blocks = settings.num_blocks or min(max(slots, 2), MAX_AUTOMATIC_BLOCKS)
    pages = _pages_for(slots, blocks, hashed)
    return Geometry(blocks, pages, hashed, (n_users + n_items) / max(n_ratings, 1))


def fit_lanes(geometry: Geometry, n_vectors: int, rank: int, cores: int) -> Geometry:
    """Allocate one lane per core, or enough lanes to hold the larger side's ``n_vectors``.

    Each lane adds a round and each round transfers the item vectors, so more lanes only add cost.
    """
    # A lane within an ordered block adds two rounds per stratum, and is idle in half of them.
    lanes_per_block = cores // (geometry.num_blocks * (1 if geometry.hashed else 2))
    active_lanes = min(cores, geometry.num_blocks * max(lanes_per_block, 1))
    min_lanes = math.ceil(n_vectors * vector_record(rank).itemsize / LANE_BYTES)
    resized = replace(geometry, wanted_lanes=max(active_lanes, min_lanes))
    return geometry if resized.posts else resized


def _pages_for(slots: int, blocks: int, hashed: bool) -> int:
    pages = math.ceil(slots / blocks)
    return 1 << (pages - 1).bit_length() if hashed else pages


def _assign_relays(
    ratings: DataFrame, hot_ids: tuple[HotId, ...], threshold: float
) -> tuple[DataFrame, int]:
    """Return the ratings with a ``turn`` column, and the number of relays.

    ``turn`` is a rating's zero-based row number among its partner's ratings with hot ids. It is
    null for a rating between two hot ids, since neither vector stays fixed for the other.
    """
    unranked = ratings.selectExpr("*", "int(NULL) AS turn")
    if not hot_ids:
        return unranked, 0
    has_one_hot_id = F.expr("isnull(user_hot) != isnull(item_hot)")
    partner_key = F.isnull("user_hot"), F.expr("if(user_hot IS NULL, user_id, item_id)")
    row_idx = (
        F.row_number().over(
            Window.partitionBy(*partner_key).orderBy("draw", *RATING_COLUMNS)
        )
        - 1
    )
    ranked = ratings.filter(has_one_hot_id).withColumn("turn", row_idx)
    grouped = ranked.filter(f"turn < {MAX_RELAYS}").groupBy(
        "turn", F.coalesce("user_hot", "item_hot")
    )
    counts_by_relay = [Counter() for _ in range(MAX_RELAYS)]
    for relay, block, n in grouped.count().collect():
        counts_by_relay[relay][block] = n

    remaining, relays = Counter(dict(enumerate(hot.n for hot in hot_ids))), 0
    for relay_counts in counts_by_relay:
        hot_counts = (
            n for block, n in relay_counts.items() if remaining[block] > threshold
        )
        if max(hot_counts, default=0) < MIN_RELAY_YIELD * threshold:
            break
        remaining, relays = remaining - relay_counts, relays + 1
    return unranked.filter(~has_one_hot_id).union(ranked), relays


def _geometry_from_counts(
    counts: DataFrame, settings: Settings, runs: int
) -> tuple[Geometry, int, int]:
    """Return the grid geometry, the total rating count and the maximum count per id."""
    n_ratings, n_users, n_items, max_count = counts.selectExpr(
        "coalesce(sum(n) div 2, 0)",
        "count_if(side = 'user')",
        "count_if(side = 'item')",
        "coalesce(max(n), 0)",
    ).first()
    geometry = choose_geometry(n_ratings, n_users, n_items, settings)
    cores = math.ceil(parallelism(counts.sparkSession) / runs)
    return (
        fit_lanes(geometry, max(n_users, n_items), settings.rank, cores),
        n_ratings,
        max_count,
    )
