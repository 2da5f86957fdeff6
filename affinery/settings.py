"""Settings and thresholds for the affinity job, grouped by pipeline stage."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass

# Key columns of the watch log.
VIEWER_COLUMN = "hash_watcher_id"
CATEGORY_COLUMN = "category_name"

# Placeholder values that player clients send instead of a category (trimmed and lowercased).
SENTINELS = (
    "true",
    "false",
    "null",
    "none",
    "nan",
    "undefined",
    "unknown",
    "n/a",
    "-",
    "",
)

SPLIT_METHODS = ("hash", "random")


def _require_fractions(settings: object, *field_names: str) -> None:
    for name in field_names:
        value = getattr(settings, name)
        if not 0 <= value <= 1:
            raise ValueError(f"{name} must lie between 0 and 1, got {value}")


@dataclass(frozen=True)
class Validation:
    """Criteria a normalized item must meet to be a valid category."""

    invalid_values: tuple[str, ...] = SENTINELS
    pattern: str = "^[a-z]"
    min_length: int = 3


@dataclass(frozen=True)
class Pruning:
    """Thresholds for the filters that turn distinct pairs into baskets for mining.

    The filters run in this order:

    1. Drop rare items that occur for fewer than `min_entities` entities.
    2. Drop entities whose item count exceeds the `outlier_quantile`, as they are likely bots.
       A positive `quantile_error` approximates the quantile with that relative rank error.
    3. Drop items in more than `max_share` of baskets, as they carry no preference signal.
    4. Drop baskets with fewer than `min_items` items.
    """

    min_entities: int = 50
    outlier_quantile: float = 0.99
    quantile_error: float = 0.0
    max_share: float = 0.70
    min_items: int = 2

    def __post_init__(self) -> None:
        _require_fractions(self, "outlier_quantile", "quantile_error", "max_share")


@dataclass(frozen=True)
class Split:
    """Train/test split settings for baskets; see `operators.splitting`."""

    train_fraction: float = 0.8
    seed: int = 42
    method: str = "hash"

    def __post_init__(self) -> None:
        _require_fractions(self, "train_fraction")
        if self.method not in SPLIT_METHODS:
            raise ValueError(
                f"method must be one of {SPLIT_METHODS}, got {self.method!r}"
            )


@dataclass(frozen=True)
class Thresholds:
    """Inclusive lower bounds on the support and confidence of a mined rule."""

    min_support: float = 0.001
    min_confidence: float = 0.10

    def __post_init__(self) -> None:
        _require_fractions(self, "min_support", "min_confidence")


@dataclass(frozen=True)
class Quality:
    """Inclusive lower bounds a mined rule must meet to pass the quality filter."""

    min_lift: float = 1.2
    min_support_count: int = 30


# Tried in order, from most to least strict, until mining produces at least one rule.
FALLBACK_THRESHOLDS = (
    Thresholds(0.001, 0.10),
    Thresholds(0.0005, 0.05),
    Thresholds(0.0001, 0.05),
)


@dataclass(frozen=True)
class JobSettings:
    """Configuration for an end-to-end run, from raw events to the report."""

    entity_col: str = VIEWER_COLUMN
    item_col: str = CATEGORY_COLUMN
    validation: Validation = Validation()
    pruning: Pruning = Pruning()
    split: Split = Split()
    ladder: tuple[Thresholds, ...] = FALLBACK_THRESHOLDS
    quality: Quality = Quality()
    top_k: int = 10

    def __post_init__(self) -> None:
        if not self.ladder:
            raise ValueError("ladder needs at least one pair of thresholds")

    @property
    def thresholds(self) -> Thresholds:
        """The first thresholds in `ladder`, used by jobs that have no fallback."""
        return self.ladder[0]

    @classmethod
    def from_toml(cls, text: str) -> JobSettings:
        """Parse settings from TOML with one table per stage. Omitted keys use their defaults."""
        config = tomllib.loads(text)
        stages = {
            "validation": Validation,
            "pruning": Pruning,
            "split": Split,
            "quality": Quality,
        }
        for name, stage in stages.items():
            fields = config.get(name, {}).items()
            config[name] = stage(
                **{k: tuple(v) if isinstance(v, list) else v for k, v in fields}
            )
        if "ladder" in config:
            config["ladder"] = tuple(Thresholds(**entry) for entry in config["ladder"])
        return cls(**config)
