"""Thresholds and weights for the four risk rules."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any


@dataclass(frozen=True)
class RuleSet:
    """Configuration for the risk rules. The defaults are the production thresholds and weights."""

    # Geo anomaly: the transaction country is one of these and differs from the user's home country.
    risky_countries: tuple[str, ...] = ("NG", "RU", "BR", "KP")
    # High amount: the amount is strictly greater than this threshold.
    high_amount: float = 3000.0
    # Velocity: a user makes more than velocity_limit transactions within velocity_seconds.
    velocity_seconds: int = 600
    velocity_limit: int = 5
    # Merchant abuse: a user's running transaction count at one merchant exceeds merchant_limit
    # and the amount exceeds merchant_amount. The count is capped at merchant_rows.
    merchant_rows: int = 6
    merchant_limit: int = 3
    merchant_amount: float = 500.0
    # Weight of each rule, and the minimum total score that flags a transaction.
    geo_weight: int = 40
    amount_weight: int = 30
    velocity_weight: int = 20
    merchant_weight: int = 10
    flag_score: int = 40

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> "RuleSet":
        """Build a rule set from parsed JSON or a table row. Unknown keys raise ``TypeError``."""
        configured_countries = settings.get("risky_countries", cls.risky_countries)
        countries = tuple(
            dict.fromkeys(code for code in configured_countries if code is not None)
        )
        return cls(**{**settings, "risky_countries": countries})

    @property
    def weights(self) -> dict[str, int]:
        """Rule weights keyed by flag column name."""
        return {
            "flag_geo_anomaly": self.geo_weight,
            "flag_high_amount": self.amount_weight,
            "flag_velocity": self.velocity_weight,
            "flag_merchant_abuse": self.merchant_weight,
        }


STANDARD_RULES = RuleSet()
FLAG_COLUMNS = list(STANDARD_RULES.weights)
