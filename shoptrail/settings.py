"""Configuration for a single job run."""

from dataclasses import dataclass, field
from datetime import UTC, datetime

DROP_RATE_THRESHOLD = 0.05


@dataclass(frozen=True)
class Settings:
    """Settings for a job run.

    Attributes:
        clock: The run timestamp. It is captured once, so every stage uses the same cutoff for
            future-dated events and all rows in a batch get the same ``loaded_at``.
        drop_rate_threshold: Fraction of a batch that cleaning may drop without a warning.
        strict: Fail instead of warning when the threshold is exceeded.
        fill_missing_days: Fall back to the nearest available day when one is missing from the lake.
        time_pattern: Spark datetime pattern for the feed, if it differs from the default format.
    """

    clock: datetime = field(default_factory=lambda: datetime.now(UTC))
    drop_rate_threshold: float = DROP_RATE_THRESHOLD
    strict: bool = False
    fill_missing_days: bool = True
    time_pattern: str | None = None

    def __post_init__(self) -> None:
        if self.clock.tzinfo is None:
            raise ValueError("the clock needs a time zone")
        if not 0 <= self.drop_rate_threshold <= 1:
            raise ValueError("the drop rate threshold is a share between 0 and 1")
