"""The shop's business rules. Operators use these as defaults that callers can override."""

from __future__ import annotations

from dataclasses import dataclass

# The event types of the funnel, in funnel order. They are matched exactly.
VIEW, CART, PURCHASE = "view", "cart", "purchase"
FUNNEL_EVENTS = (VIEW, CART, PURCHASE)

# Placeholder for a missing brand or category.
UNKNOWN = "unknown"

# Purchase prediction horizon, in days.
HORIZON_DAYS = 14

# A row is late if it arrives more than this many days after its event date.
MAX_DELAY_DAYS = 3

# Maximum expected gap between events for an active shop, in days.
MAX_SILENCE_DAYS = 90


@dataclass(frozen=True)
class DayParts:
    """Times of day as ``(name, first hour, last hour)``; ``rest`` covers other and null hours."""

    spans: tuple[tuple[str, int, int], ...]
    rest: str

    @property
    def names(self) -> tuple[str, ...]:
        return (*(name for name, _, _ in self.spans), self.rest)


@dataclass(frozen=True)
class PriceBands:
    """Ascending bands as ``(name, exclusive upper bound)``; ``rest`` covers all higher prices."""

    limits: tuple[tuple[str, float], ...]
    rest: str

    @property
    def names(self) -> tuple[str, ...]:
        return (*(name for name, _ in self.limits), self.rest)


@dataclass(frozen=True)
class SegmentRule:
    """RFM thresholds for a segment. Thresholds are inclusive; ``None`` means no limit."""

    name: str
    max_recency: int
    min_frequency: int | None = None
    min_monetary: float | None = None


@dataclass(frozen=True)
class Segmentation:
    """Customer segments in order of precedence; ``rest`` takes the buyers who fit none."""

    segments: tuple[SegmentRule, ...]
    rest: str

    @property
    def names(self) -> tuple[str, ...]:
        return (*(segment.name for segment in self.segments), self.rest)

    @property
    def max_recency(self) -> int:
        """Days without a purchase after which every buyer falls back to ``rest``."""
        return max(segment.max_recency for segment in self.segments)


# Hour range for each time of day.
DAY_PARTS = DayParts(
    (("morning", 6, 11), ("afternoon", 12, 17), ("evening", 18, 22)), "night"
)

# Unit price bands, in dollars.
PRICE_BANDS = PriceBands((("budget", 50.0), ("mid-range", 200.0)), "premium")

# RFM thresholds per segment: days since the last purchase, purchase count and dollars spent.
SEGMENTATION = Segmentation(
    (
        SegmentRule("VIP", max_recency=7, min_frequency=3, min_monetary=500.0),
        SegmentRule("Loyal", max_recency=15, min_frequency=2),
        SegmentRule("Active", max_recency=30),
    ),
    "At-Risk",
)
