"""Parameters of a scoring run."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta, timezone

# The number of rules in the catalogue when the low-risk combination list was created.
LISTED_COMBO_SLOTS = 16
MAX_TRAINING_ROWS = 500_000


@dataclass(frozen=True)
class Settings:
    """Configuration for a scoring run, including opt-in fixes for legacy scoring behaviour.

    Attributes:
        run_instant: The reference time for all lookback windows. It is a parameter rather than
            the system clock, so that runs are reproducible.
        window: The maximum age of a scored sign-up, relative to ``run_instant``.
        activity_days: Only users who were active within this many days are scored.
        app_token: The prefix of the app-specific part of a user agent.
        combo_slots: The number of leading rule signature slots to compare with the listed
            low-risk combinations; None compares them all. The list uses a 16-slot layout, so it
            only takes effect when this is 16.
        repair_bounce_flag: Set the bounce rule's flag when the rule fires. If false, the rule
            adds its weight to the score, but its flag stays 0.
        repair_weekly_counts: Compute each flag's weekly rate from its own count. If false, two
            flags use the count of an adjacent flag.
        train_fraction: The fraction of sign-ups used to train the classifiers.
        max_training_rows: The maximum number of training rows, sampled by row hash. It bounds
            training cost and model size.
        seed: The random seed for sampling the training rows and for training.
        base_dir: A directory for caching the joined base rows. Jobs that share this directory
            and have the same source files and windows compute the joins only once.
    """

    run_instant: datetime = datetime(2024, 1, 31, tzinfo=timezone.utc)
    window: timedelta = timedelta(days=90)
    activity_days: int = 365
    app_token: str = "MarketApp/"
    combo_slots: int | None = None
    repair_bounce_flag: bool = False
    repair_weekly_counts: bool = False
    train_fraction: float = 0.1
    max_training_rows: int = MAX_TRAINING_ROWS
    seed: int = 1
    base_dir: str | None = None

    def __post_init__(self) -> None:
        if self.run_instant.tzinfo is None:
            raise ValueError("run_instant needs a time zone")
        if self.window <= timedelta(0):
            raise ValueError("window must be positive")
        if not self.app_token:
            raise ValueError("app_token must not be empty")
        if self.combo_slots is not None and self.combo_slots < 1:
            raise ValueError("combo_slots must be at least 1")
        if not 0 <= self.train_fraction <= 1:
            raise ValueError("train_fraction must lie from 0 to 1")
        if self.max_training_rows < 1:
            raise ValueError("max_training_rows must be at least 1")

    @property
    def window_start(self) -> datetime:
        """The earliest sign-up time that is scored."""
        return self.run_instant.astimezone(timezone.utc) - self.window

    @property
    def active_since(self) -> date:
        """The earliest activity date for which a user counts as active."""
        run_date = self.run_instant.astimezone(timezone.utc).date()
        return run_date - timedelta(days=self.activity_days)

    def with_listed_combo_layout(self) -> Settings:
        """Return a copy with ``combo_slots`` defaulting to ``LISTED_COMBO_SLOTS`` if unset."""
        return replace(self, combo_slots=self.combo_slots or LISTED_COMBO_SLOTS)


DEFAULTS = Settings()
