"""Hyperparameters for a training run."""

import math
from dataclasses import dataclass

GRIDS = ("hashed", "ordered")


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for minimizing ``sum((rating - w.h)**2) + reg * (|W|**2 + |H|**2)``.

    Attributes:
        rank: Number of latent factors per vector.
        epochs: Maximum number of passes over the ratings.
        beta: Decay exponent of the learning rate, ``rate * (tau0 + update count) ** -beta``.
        reg: L2 regularization strength. Each vector's penalty is split evenly across its ratings.
        num_blocks: Number of blocks per matrix dimension; ``None`` derives it from the data size.
        grid: ``"hashed"`` shuffles the ratings and distributes hot keys across all tasks.
            ``"ordered"`` processes ids in ascending order. Each is equivalent to a sequential
            run in the same order.
        tol: Stop early once the factor delta decreases by no more than this per epoch;
            ``None`` runs all epochs.
        tau0: Offset of the learning rate schedule. Increase it if a high-rank model diverges
            in the first steps.
        rate: Base learning rate. With ``beta=0`` the learning rate is constant.
        seed: Random seed for factor initialization and the hashed grid.
    """

    rank: int = 10
    epochs: int = 5
    beta: float = 0.5
    reg: float = 0.1
    num_blocks: int | None = None
    grid: str = "hashed"
    tol: float | None = None
    tau0: float = 100.0
    rate: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        rules = {
            "rank": (_is_positive_int(self.rank), "a positive integer"),
            "epochs": (_is_positive_int(self.epochs), "a positive integer"),
            "beta": (0 <= self.beta < math.inf, "finite and not negative"),
            "reg": (0 <= self.reg < math.inf, "finite and not negative"),
            "num_blocks": (
                self.num_blocks is None or _is_positive_int(self.num_blocks),
                "a positive integer",
            ),
            "grid": (self.grid in GRIDS, f"one of {GRIDS}"),
            "tol": (self.tol is None or math.isfinite(self.tol), "finite"),
            "tau0": (0 < self.tau0 < math.inf, "finite and positive"),
            "rate": (0 < self.rate < math.inf, "finite and positive"),
            "seed": (
                isinstance(self.seed, int) and abs(self.seed) < 2**63,
                "a 64-bit integer",
            ),
        }
        for name, (is_valid, expected) in rules.items():
            if not is_valid:
                raise ValueError(
                    f"{name} must be {expected}, not {getattr(self, name)!r}"
                )


def _is_positive_int(value: object) -> bool:
    return isinstance(value, int) and value > 0
