"""Forecast horizons: the offsets before market close at which prices are stored and scored."""

from typing import NamedTuple


class Horizon(NamedTuple):
    """A forecast horizon: its label, minutes before close and the bar period used to price it."""

    name: str
    minutes_before: int
    period: int


# Bar periods in minutes.
MINUTE_BARS = 1
HOUR_BARS = 60
DAY_BARS = 1440
PERIODS = (MINUTE_BARS, HOUR_BARS, DAY_BARS)

# Minutes of history fetched before the close, by bar period: 2.5 hours, 5 days and 30 days.
LOOKBACK_MINUTES = {MINUTE_BARS: 150, HOUR_BARS: 5 * 1440, DAY_BARS: 30 * 1440}

# Horizons used in the accuracy report, shortest first.
HORIZONS = (
    Horizon("15m", 15, MINUTE_BARS),
    Horizon("30m", 30, MINUTE_BARS),
    Horizon("1h", 60, MINUTE_BARS),
    Horizon("2h", 120, MINUTE_BARS),
    Horizon("4h", 240, HOUR_BARS),
    Horizon("12h", 720, HOUR_BARS),
    Horizon("24h", 1440, HOUR_BARS),
    Horizon("2d", 2880, HOUR_BARS),
    Horizon("4d", 5760, HOUR_BARS),
    Horizon("1w", 10080, DAY_BARS),
    Horizon("2w", 20160, DAY_BARS),
)
HORIZON_MINUTES = tuple(horizon.minutes_before for horizon in HORIZONS)
DAY_AHEAD = next(horizon for horizon in HORIZONS if horizon.name == "24h")
