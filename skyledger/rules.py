"""Thresholds for reading validation and anomaly detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Validation limits, rolling baseline window size and anomaly thresholds."""

    # Physically possible ranges (bounds are inclusive).
    temperature_range: tuple[float, float] = (-90, 60)
    humidity_range: tuple[int, int] = (0, 100)
    pressure_range: tuple[int, int] = (870, 1084)

    # Number of preceding rows in the rolling baseline: one day at one poll per minute.
    baseline_rows: int = 1440

    # Readings that exceed any of these thresholds are flagged as anomalies.
    max_z_score: float = 2.5
    max_wind_speed_mps: float = 20.0
    max_rain_1h_mm: float = 50.0

    @classmethod
    def from_json(cls, config: dict) -> Rules:
        """Build rules from parsed JSON, converting range lists to tuples."""
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in config.items()
            }
        )

    def __post_init__(self) -> None:
        if self.baseline_rows < 1:
            raise ValueError("A baseline needs at least one preceding row.")
        if max(map(abs, self.temperature_range)) >= 100:
            raise ValueError(
                "The exact rolling sums hold only temperatures between -100 and 100 °C."
            )


DEFAULT_RULES = Rules()
