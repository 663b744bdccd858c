"""Business rules of the property-market jobs, gathered as one parameter object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class MarketRules:
    """Filters, bounds and thresholds shared by every job.

    The defaults describe Paris apartment sales: postal codes 75001-75020
    (district = code - 75000), built area 9 to 500 m² inclusive, price strictly
    above 10,000 euros, a validity gate of 0.1 percent and alerts beyond a
    2 percent month-over-month change.
    """

    property_type: str = "Appartement"
    sale_nature: str = "Vente"
    postal_prefix: str = "75"
    postal_min: int = 75001
    postal_max: int = 75020
    district_base: int = 75000
    area_min: float = 9.0
    area_max: float = 500.0
    price_floor: float = 10000.0
    gate_threshold_pct: float = 0.1
    alert_threshold_pct: float = 2.0
    ranking_size: int = 20
    fixed_year: int = 2023
    fixed_month: int = 1


DEFAULT_RULES = MarketRules()
