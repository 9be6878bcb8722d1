"""Single-machine reference implementations for testing Spark jobs that SQL cannot express."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from rankloom.sources.tables import table_path


def read_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def is_finite(value):
    return value is not None and math.isfinite(value)


def read_valid_ratings(data_dir):
    rows = read_rows(data_dir, "ratings")
    return [
        r
        for r in rows
        if None not in (r["user_id"], r["item_id"]) and is_finite(r["rating"])
    ]


def to_triples(rows):
    return [(row["user_id"], row["item_id"], row["rating"]) for row in rows]


def load_saved_vectors(data_dir):
    return {
        (side, row[f"{side}_id"]): np.array(row["factors"])
        for side in ("user", "item")
        for row in read_rows(data_dir, f"{side}_factors")
        if len(row["factors"] or []) == 8 and all(map(is_finite, row["factors"]))
    }


def select_side(vectors, side):
    return {
        key: vector
        for (vector_side, key), vector in vectors.items()
        if vector_side == side
    }


def known(ratings, vectors):
    return [
        (u, i, r)
        for u, i, r in ratings
        if ("user", u) in vectors and ("item", i) in vectors
    ]


def load_model_and_ratings(data_dir):
    vectors = load_saved_vectors(data_dir)
    return vectors, known(to_triples(read_valid_ratings(data_dir)), vectors)


def collect_factor_rows(df, column="factor_value"):
    """Collect a DataFrame with one row per factor into ``{(side, id): vector}``."""
    vectors = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.factor_no):
        vectors[row.side, row.id].append(row[column])
        assert len(vectors[row.side, row.id]) == row.factor_no
    return {key: np.array(vector) for key, vector in vectors.items()}


def compute_residuals(ratings, vectors):
    def predict(user, item):
        w = vectors.get(("user", user))
        h = vectors.get(("item", item))
        return 0.0 if w is None or h is None else w @ h

    return np.array([rating - predict(user, item) for user, item, rating in ratings])


def mse(ratings, vectors):
    return np.mean(compute_residuals(ratings, vectors) ** 2)


def count_ratings_by_id(ratings):
    return Counter(key for u, i, _ in ratings for key in (("user", u), ("item", i)))


class SequentialTrainer:
    """Runs stratified SGD on the ordered block grid, one rating at a time."""

    def __init__(self, ratings, start, num_blocks, beta, reg=0.1):
        self.vectors = dict(start)
        self.counts = count_ratings_by_id(ratings)
        self.beta, self.reg, self.clock = beta, reg, 0
        users, items = (sorted({rating[side] for rating in ratings}) for side in (0, 1))
        user_block = {user: idx % num_blocks for idx, user in enumerate(users)}
        item_block = {
            item: num_blocks * idx // len(items) for idx, item in enumerate(items)
        }
        self.strata = [defaultdict(list) for _ in range(num_blocks)]
        for user, item, rating in sorted(ratings):
            stratum = (item_block[item] - user_block[user]) % num_blocks
            self.strata[stratum][user_block[user]].append(
                (("user", user), ("item", item), rating)
            )

    def skip(self, stratum):
        self.clock += sum(map(len, self.strata[stratum].values()))

    def train(self, stratum):
        losses = defaultdict(float)
        for block in self.strata[stratum].values():
            for offset, (user, item, rating) in enumerate(block):
                w, h = self.vectors[user], self.vectors[item]
                error = rating - w @ h
                step_size = (100 + self.clock + offset) ** -self.beta
                for key, vector, other_vector in ((user, w, h), (item, h, w)):
                    neg_gradient = (
                        error * other_vector - self.reg * vector / self.counts[key]
                    )
                    self.vectors[key] = vector + 2 * step_size * neg_gradient
                    losses[key] += error**2 if rating else 0.0
        self.skip(stratum)
        return losses

    def epoch(self):
        """Run an epoch. Return its loss and each side's squared delta in the last non-empty stratum."""
        loss, deltas = 0.0, Counter()
        for stratum in (idx for idx, blocks in enumerate(self.strata) if blocks):
            previous_vectors = dict(self.vectors)
            deltas = Counter()
            for key, partial_loss in self.train(stratum).items():
                loss += partial_loss / 2
                deltas[key[0]] += np.sum(
                    (self.vectors[key] - previous_vectors[key]) ** 2
                )
        return loss, deltas["user"], deltas["item"]


def group_observations(ratings, vectors, side):
    """Group opposite-side vectors and ratings by each ID of ``side``, skipping missing vectors."""
    observations = defaultdict(list)
    for user, item, rating in ratings:
        group_key, other_key = (("user", user), ("item", item))[
            :: 1 if side == "user" else -1
        ]
        if other_key in vectors:
            observations[group_key].append((vectors[other_key], rating))
    return {
        key: tuple(map(np.array, zip(*pairs))) for key, pairs in observations.items()
    }


def solve_ridge(features, ratings, reg):
    rank = features.shape[1]
    augmented = np.vstack([features, math.sqrt(reg) * np.eye(rank)]), np.pad(
        ratings, (0, rank)
    )
    return np.linalg.lstsq(*augmented)[0]


def adapt_users(rows, vectors):
    """Apply one SGD step per row with items fixed. Return ``{("user", id): vector}`` and counts."""
    users, counts = {}, Counter()
    for row in sorted(
        rows, key=lambda row: (row["received_at"], row["item_id"], row["rating"])
    ):
        user = ("user", row["user_id"])
        h = vectors.get(("item", row["item_id"]))
        if h is not None:
            w = users.get(user, vectors.get(user, np.full(len(h), 0.5)))
            counts[user] += 1
            neg_gradient = (row["rating"] - w @ h) * h - 0.1 * w / counts[user]
            users[user] = w + 2 * (99 + counts[user]) ** -0.6 * neg_gradient
    return users, counts


def dot(left, right):
    return float(np.add.accumulate(left * right)[-1])


def cosine(left, right):
    return dot(left, right) / math.sqrt(dot(left, left) * dot(right, right))


def top_k(queries, targets, k, score=dot, excluded=frozenset()):
    """Score all pairs and return each query's top k as sorted (query, rank, target, score) rows."""
    rows = []
    for query, vector in sorted(queries.items()):
        candidates = (key for key in targets if (query, key) not in excluded)
        ranked = sorted((-score(vector, targets[key]), key) for key in candidates)[:k]
        rows += [
            (query, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(ranked, 1)
        ]
    return rows


def find_nearest_neighbors(vectors, k):
    vectors = {key: vector for key, vector in vectors.items() if vector.any()}
    return top_k(vectors, vectors, k, cosine, {(key, key) for key in vectors})
