"""Fleet-specific business settings."""

from dataclasses import dataclass
from datetime import datetime
from zoneinfo import ZoneInfo


@dataclass(frozen=True)
class Settings:
    """Business parameters, with defaults for a fleet operating in Türkiye.

    Attributes:
        time_zone: Time zone of all stored naive timestamps.
        passenger_group: Vehicle group whose pump sales count against limits.
        default_limit_liters: Monthly limit for buckets with no stored limit.
        alert_thresholds: Usage percentages that trigger an alert.
        cycle_hours: Hours of the day at which a load cycle is scheduled.
        lookback_days: Number of days a regular sync reloads for a source that has data this month.
        filling_zones: Names of the telematics geofences around the fleet's own pumps, in priority order.
        report_shift_hours: Number of hours by which telematics report timestamps are behind local time.
    """

    time_zone: str = "Europe/Istanbul"
    passenger_group: str = "#TSM_BINEK_ARAC"
    default_limit_liters: int = 300
    alert_thresholds: tuple[int, ...] = (80, 90, 100)
    cycle_hours: tuple[int, ...] = (7, 18)
    lookback_days: int = 2
    filling_zones: tuple[str, ...] = ("Yakıt istasyon / АЗС",)
    report_shift_hours: int = 3

    def now(self) -> datetime:
        """Return the fleet's naive local time. Only entry points call this; jobs receive the time as ``as_of``."""
        return datetime.now(ZoneInfo(self.time_zone)).replace(
            tzinfo=None, microsecond=0
        )


DEFAULTS = Settings()
