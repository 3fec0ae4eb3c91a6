"""Weather features derived from a single reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.conditions import first_match

# Compass points, clockwise from north.
COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
_SECTOR_DEGREES = 45

# Temperature categories: below 0 °C, four ten-degree bands, and above 40 °C.
TEMP_CATEGORIES = ("Freezing", "Cold", "Cool", "Warm", "Hot", "Extreme")
_BAND_DEGREES = 10

# Comfort levels in order of precedence.
COMFORT_LEVELS = ("Comfortable", "Extreme Heat", "Freezing", "Very Humid", "Moderate")


def _band_label(value: Column, width: int, labels: tuple[str, ...]) -> Column:
    """Bin a value into labelled bands [0, w], (w, 2w], ...; all other values get the last label."""
    band_index = F.greatest(F.ceil(value / width), F.lit(1)).cast("int")
    is_in_range = value.between(0, width * (len(labels) - 1))
    return F.when(is_in_range, F.element_at(F.lit(list(labels)), band_index)).otherwise(
        labels[-1]
    )


def heat_index(temperature: Column, humidity: Column) -> Column:
    """Return the apparent temperature at or above 27 °C and 40% humidity, otherwise the air temperature.

    The formula uses relative humidity where the standard one uses vapour pressure, so the result
    is 3.67 to 3.87 °C below the air temperature. Existing reports rely on these values.
    """
    is_hot_and_humid = (temperature >= 27) & (humidity >= 40)
    return F.when(is_hot_and_humid, temperature + 0.33 * humidity / 100 - 4).otherwise(
        temperature
    )


def wind_direction_label(bearing: Column) -> Column:
    """Return the compass point at the start of the bearing's sector: N is [0, 45], NE (45, 90] and so on.

    Bearings outside [0, 315] map to NW. See `compass_sector` for sectors centred on their points.
    """
    return _band_label(bearing, _SECTOR_DEGREES, COMPASS_POINTS)


def compass_sector(bearing: Column) -> Column:
    """Return the nearest compass point, or null if the bearing is outside [0, 360]."""
    sector_index = F.floor(bearing / _SECTOR_DEGREES + 0.5) % len(COMPASS_POINTS)
    return F.when(
        bearing.between(0, 360),
        F.get(F.lit(list(COMPASS_POINTS)), sector_index.cast("int")),
    )


def is_daytime(time: Column, sunrise: Column, sunset: Column) -> Column:
    """Return whether ``time`` is between sunrise and sunset inclusive; null if null inputs leave it unknown."""
    return (sunrise <= time) & (time <= sunset)


def comfort_level(temperature: Column, humidity: Column, wind_speed: Column) -> Column:
    """Classify a reading as one of `COMFORT_LEVELS`."""
    conditions = (
        temperature.between(18, 26) & humidity.between(30, 60) & (wind_speed < 5),
        temperature > 35,
        temperature < 0,
        humidity > 80,
        F.lit(True),
    )
    return first_match(dict(zip(COMFORT_LEVELS, conditions, strict=True)))


def temp_category(temperature: Column) -> Column:
    """Bin a temperature into one of `TEMP_CATEGORIES`; the ten-degree bands include their upper bound."""
    non_freezing_label = _band_label(temperature, _BAND_DEGREES, TEMP_CATEGORIES[1:])
    return F.when(temperature < 0, TEMP_CATEGORIES[0]).otherwise(non_freezing_label)
