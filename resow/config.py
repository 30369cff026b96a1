"""Business rule configuration, passed to every job as a single argument."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

# Sentinel for a missing territory or category in tables without nulls.
UNKNOWN = "0"
# Sentinel for "all values" in a territory column that a total rolls up.
WILDCARD = "*"


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters for the retention model."""

    trees: int = 50
    max_depth: int = 5
    learning_rate: float = 0.1
    max_bins: int = 32
    seed: int = 7
    # Split points are sampled per partition, so partitioning affects the model and must not depend
    # on the cluster. These set the minimum partition count and the row limit per partition.
    partitions: int = 4
    partition_rows: int = 500_000


@dataclass(frozen=True)
class Settings:
    """Analysis scope, season range and feature settings.

    A season starts on the first day of ``season_start_month`` and is named after the year it
    ends in.
    """

    first_season: int = 2013
    run_season: int = 2019
    season_start_month: int = 9
    focus_group: str = "Corn"
    # CRM parties with this ID prefix are customers; all others are retailers.
    customer_prefix: str = "NE"
    # Activity tokens tracked in the campaign report.
    campaigns: tuple[str, ...] = (
        "Farm_Visit",
        "Guided_Planting",
        "Free_Seed_Allocation",
        "Corn_Field_Day",
        "Corn_silage_sampling",
    )

    # Lookback window for lag features, in seasons.
    lags: int = 6
    # A product counts as near its peak above this share of its best season.
    peak_threshold: float = 0.65
    # Number of previous seasons a product must match to count as rising.
    phase_seasons: int = 2
    # Number of columns selected by correlation with the label, including the label itself.
    correlated_features: int = 50
    boosting: Boosting = field(default_factory=Boosting)
    # Number of hash buckets per live table. A batch touches only the buckets containing its keys.
    live_buckets: int = 8

    # The options below are off by default to preserve existing feature and report definitions.
    # Use the most purchased item as the favourite, instead of the one whose name sorts last.
    favourites_by_volume: bool = False
    # Use the most frequent region and area, instead of those whose names sort last.
    territory_by_frequency: bool = False
    # Assign quantities on a quartile boundary to the middle tier, instead of to no tier.
    inclusive_tiers: bool = False
    # Compute other product groups' volume as the quantity over the full history, for all entities.
    whole_other_volume: bool = False
    # End the presence streak at the previous season, and count lapses instead of arrivals.
    recent_streaks: bool = False
    # Take contacts from this many seasons before the label; use 1 to forecast ahead of the season.
    activity_lag: int = 0
    # Rank features by absolute correlation.
    rank_by_strength: bool = False
    # Target-encode categories with out-of-fold retention rates, instead of alphabetical indices.
    rate_categories: bool = False
    # Hash the contact flags into this many features, instead of using one feature per flag.
    flag_slots: int = 0
    # When scoring, compute product, retailer and company features from all customers' orders.
    score_in_full_context: bool = False
    # In campaign metrics, attribute all of a customer's sales and contacts to their latest territory.
    follow_customers: bool = False

    def __post_init__(self) -> None:
        if self.run_season < self.first_season:
            raise ValueError(
                f"run season {self.run_season} lies before the first season, {self.first_season}"
            )
        if not 1 <= self.season_start_month <= 12:
            raise ValueError(f"{self.season_start_month} is not a month")
        if not self.campaigns:
            raise ValueError("the report needs at least one campaign")
        if self.flag_slots < 0:
            raise ValueError("flag_slots must not be negative")
        if self.lags < 2:
            raise ValueError(
                "features compare two earlier seasons, so lags must be at least 2"
            )

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> "Settings":
        """Build settings from parsed TOML or JSON values, using defaults for missing keys."""
        try:
            boosting = Boosting(**values.get("boosting", {}))
            campaigns = tuple(values.get("campaigns", cls.campaigns))
            return cls(**{**values, "boosting": boosting, "campaigns": campaigns})
        except TypeError as error:
            raise ValueError(f"wrong settings: {error}") from error

    @classmethod
    def from_toml(cls, path: str, **overrides: Any) -> "Settings":
        """Load settings from a file's top-level keys and ``[boosting]`` table, applying overrides."""
        with open(path, "rb") as file:
            return cls.from_dict(tomllib.load(file) | overrides)

    @property
    def seasons(self) -> range:
        """All seasons from ``first_season`` to ``run_season``, inclusive."""
        return range(self.first_season, self.run_season + 1)

    @property
    def judged_seasons(self) -> range:
        """Seasons that have a previous season to compare against."""
        return self.seasons[1:]

    @property
    def next_season(self) -> int:
        return self.run_season + 1

    def as_of(self, run_season: int) -> "Settings":
        """Return a copy of these settings with a different run season."""
        return replace(self, run_season=run_season)

    def for_scoring(self, training_settings: "Settings") -> "Settings":
        """Return the training settings with scoring-only options taken from this instance."""
        return replace(
            training_settings, score_in_full_context=self.score_in_full_context
        )


DEFAULTS = Settings()
