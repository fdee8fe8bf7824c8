"""Configurable business parameters."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta, timezone

# Jobs never read the system clock, so reruns are deterministic. The CLI passes in the current time.
DEFAULT_NOW = datetime(2026, 7, 16, 12, tzinfo=UTC)
# A fixed offset is safe because Moscow does not observe daylight saving time.
_MARKET_OFFSET = timezone(timedelta(hours=3))


def _setting_field(default, description: str):
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class Settings:
    """Parameters for the models and checks. Each field is also exposed as a CLI option."""

    now: datetime = _setting_field(
        DEFAULT_NOW, "the instant that freshness and grace periods are measured from"
    )
    pickup_storage_days: int = _setting_field(7, "days a pickup point keeps a parcel")
    lookback_days: int = _setting_field(
        30, "days of status changes that an incremental run restates"
    )
    lead_days: int = _setting_field(
        60, "days from ordering a batch to having it on the shelf"
    )
    horizon_days: int = _setting_field(
        120, "days a batch has to last once it has arrived"
    )
    half_life_days: int = _setting_field(
        60, "in-stock days after which a sale counts half"
    )
    velocity_prior_units: float = _setting_field(
        3.0, "units of own sales that the velocity prior is worth"
    )
    season_prior_units: float = _setting_field(
        10.0, "units that today's rate is worth against last year's season"
    )
    index_prior_units: float = _setting_field(
        10.0, "units that pull size ratios and season curves to neutral"
    )
    kept_prior_units: float = _setting_field(
        10.0, "resolved units that the type's kept share is worth"
    )
    own_evidence_units: int = _setting_field(
        10, "units from which an estimate is labelled as the SKU's own"
    )
    season_index_min: float = _setting_field(0.5, "lowest season index applied")
    season_index_max: float = _setting_field(1.5, "highest season index applied")
    season_min_coverage: float = _setting_field(
        0.5, "share of recent days a type needs for a season index"
    )
    max_stock_age_days: int = _setting_field(
        2, "age of the newest stock day that raises a warning"
    )
    max_order_lag_days: int = _setting_field(
        3, "days that orders may lag the stock report without a warning"
    )

    @property
    def today(self) -> date:
        """Return the date of `now` in the marketplace's time zone."""
        return self.now.astimezone(_MARKET_OFFSET).date()
