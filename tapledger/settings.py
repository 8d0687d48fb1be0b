"""Business settings for clients, sales regions and cohort sizes."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

from tapledger.errors import check_choice

COHORT_RULES = ("amount", "rival_and_loyal", "panel")


@dataclass(frozen=True)
class Settings:
    # The manufacturer or distributor whose products count as the client's own in each service.
    area_maker: str = "Velmora"
    trend_distributor: str = "Quorrin"
    matrix_distributor: str = "Halvek"
    feed_distributor: str = "Quorrin"

    # A province that is not divided into cities.
    cityless_province: str = "누리특별자치시"

    # Provinces covered by the two regional brand reports.
    soju_report_provinces: tuple[str, ...] = ("라온광역시",)
    beer_report_provinces: tuple[str, ...] = ("가온특별시", "나래도", "다솜광역시")

    # Masking threshold: aggregates over fewer companies would disclose an individual company's transactions.
    min_companies: int = 3

    # Selection rule for the electronic feed's retailer cohort. Must be one of COHORT_RULES.
    cohort_rule: str = "amount"
    cohort_size: int = 200_000
    paper_cohort_size: int = 40_000
    rival_size: int = 39_000
    loyal_size: int = 1_000
    panel_size: int = 40_000

    # New item keys that reach this sales amount or contain this keyword always require manual review.
    urgent_amount: int = 500_000
    watched_word: str = "라이트"

    def __post_init__(self) -> None:
        check_choice("cohort_rule", self.cohort_rule, COHORT_RULES)

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load settings from a JSON file, using defaults for omitted fields."""
        overrides = json.loads(Path(path).read_text(encoding="utf-8"))
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in overrides.items()
            }
        )


DEFAULT_SETTINGS = Settings()
