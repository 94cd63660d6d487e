"""Business rules of the market analytics, in one frozen settings object.

Every job takes its thresholds from :class:`MarketSettings`; dates such as the
run date are always explicit arguments, never read from the clock.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The market segment: every report row is one value of these six columns.
# NULL is a valid value of each and equals NULL when segments are matched.
SEGMENT_KEY: tuple[str, ...] = (
    "manufacturer",
    "model",
    "model_year",
    "fuel",
    "gearbox",
    "mileage_band",
)

#: Mileages entered instead of an unknown one.
PLACEHOLDER_MILEAGES = (-1, 9_999_999)

# Mileage bands in km: (exclusive upper bound, band name), lowest first.
# Values at or above the last bound are "over_300k"; a missing value is "unknown".
MILEAGE_BANDS: tuple[tuple[int, str], ...] = (
    (10_000, "to_10k"),
    (50_000, "10k_50k"),
    (100_000, "50k_100k"),
    (150_000, "100k_150k"),
    (200_000, "150k_200k"),
    (300_000, "200k_300k"),
)
MILEAGE_TOP_BAND = "over_300k"
MILEAGE_UNKNOWN_BAND = "unknown"

# Stock phrases removed from the equipment text of a title, in this order.
# Each is a Java regex; all but "koupeno v čr" must stand as whole words.
EQUIPMENT_STOP_TERMS: tuple[str, ...] = (
    r"\bČR\b",
    r"\b1\.?maj\b",
    r"\bmajitel\b",
    r"koupeno v čr",
    r"\bAC\b",
    r"\bklima\b",
    r"\bserv\.?kniha\b",
    r"\belectric\b",
    r"\bautomat\b",
    r"\broadster\b",
    r"\bcabrio\b",
    r"\bavangarde\b",
    r"\btourer\b",
)

# Engine displacement patterns tried in order; group 1 is the number.
ENGINE_SIZE_PATTERNS: tuple[str, ...] = (
    r"(\d{1,2}[.,]\d{1,2})",
    r"\b(\d{1,2}[.,]\d{1,2})\b",
    r"\b(\d{3})\s?(?:CDI|d|i)\b",
    r"\b(\d{1,2})\s?V\b",
)
ENGINE_SIZE_MAX = 10.0

# Power units tried in order; the first unit present anywhere in the title wins.
POWER_UNITS: tuple[str, ...] = ("kW", "hp", "PS", "kV")

# Snapshot tables are named listings_DDMMYYYY.
SNAPSHOT_NAME_PATTERN = r"^listings_([0-9]{8})$"
SNAPSHOT_NAME_PREFIX = "listings_"
SNAPSHOT_DATE_FORMAT = "ddMMyyyy"

# The JSON attributes of a listing: output column -> (source column, key).
JSON_ATTRIBUTES: tuple[tuple[str, str, str], ...] = (
    ("category", "category_data", "name"),
    ("body", "category_data", "seo_name"),
    ("fuel", "fuel_data", "name"),
    ("gearbox", "gearbox_data", "name"),
    ("locality", "locality_data", "region"),
    ("manufacturer", "manufacturer_data", "name"),
    ("model", "model_data", "name"),
    ("seller", "premise_data", "name"),
)

JSON_COLUMNS: tuple[str, ...] = (
    "category_data",
    "fuel_data",
    "gearbox_data",
    "locality_data",
    "manufacturer_data",
    "model_data",
    "premise_data",
)

# Payload columns of a raw snapshot row, in their stored order.
PAYLOAD_COLUMNS: tuple[str, ...] = (
    "name",
    "price",
    "additional_model_name",
    "custom_id",
    "deal_type",
    "manufacturing_date",
    "is_cebia_smart_code_url_verified",
    "tachometer",
    "category_data",
    "fuel_data",
    "gearbox_data",
    "locality_data",
    "manufacturer_data",
    "model_data",
    "premise_data",
    "user_data",
)


@dataclass(frozen=True)
class MarketSettings:
    """Thresholds of the market rules (prices in whole CZK)."""

    price_min: int = 30_000
    price_max: int = 5_000_000
    year_min: int = 2015
    year_max: int = 2024
    recommendation_factor: float = 0.9
    recommendation_deduction: float = 13_000.0
    min_sales: int = 5
    liquidity_days: int = 30
    min_price_change: int = 1_000
    buy_factor: float = 0.9
    max_plausible_price: int = 50_000_000
    max_fuel_values: int = 20
    recent_activity_days: int = 7
    relist_window_days: int = 14
    segment_key: tuple[str, ...] = field(default=SEGMENT_KEY)


DEFAULT_SETTINGS = MarketSettings()


def as_of_date(run_date: dt.date) -> dt.date:
    """The report shows what was known the day before the run."""
    return run_date - dt.timedelta(days=1)
