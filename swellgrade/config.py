"""Fixed vocabulary of the forecast service: variables, payload keys, presets.

These values define the meaning of the data (payload key names, units and the
range presets shown in the check form), so they are stated here once, in the
order the service uses them.
"""

from __future__ import annotations

# The seven graded measures, in display order.
VARIABLES: tuple[str, ...] = (
    "wave_height_m",
    "wave_period_s",
    "wind_speed_kmh",
    "wind_gust_kmh",
    "precipitation_mm",
    "temperature_c",
    "cloud_cover_pct",
)

# Payload series keys per variable, highest priority first. The first key
# present in the payload wins, even when its array is empty.
SERIES_ALIASES: dict[str, tuple[str, ...]] = {
    "wave_height_m": ("HTSGW",),
    "wave_period_s": ("PERPW",),
    "wind_speed_kmh": ("WINDSPD",),
    "wind_gust_kmh": ("GUST",),
    "precipitation_mm": ("APCP", "PRECIP", "RAIN", "PCPT", "APCP1"),
    "temperature_c": ("TMP", "TMPE"),
    "cloud_cover_pct": ("TCDC",),
}

# Variables whose payload unit is knots; they are stored in km/h.
KNOT_VARIABLES: tuple[str, ...] = ("wind_speed_kmh", "wind_gust_kmh")
KMH_PER_KNOT = 1.852

# Top-level payload keys that may carry the model name, in priority order.
MODEL_NAME_KEYS: tuple[str, ...] = ("model_name", "model_name_short", "name", "model")
# Top-level payload keys that may carry the spot name, in priority order.
SPOT_NAME_KEYS: tuple[str, ...] = ("spot_name", "spot", "location", "name", "spot_name_long")

# Cell texts that mean "no value" (exact, case-sensitive).
MISSING_MARKERS: tuple[str, ...] = ("-", "", "null")

# Range preset of the check form (inclusive lo, hi).
APP_PRESET: dict[str, tuple[float, float]] = {
    "wave_height_m": (0.0, 1.6),
    "wave_period_s": (0.0, 12.0),
    "wind_speed_kmh": (0.0, 20.0),
    "wind_gust_kmh": (0.0, 25.0),
    "precipitation_mm": (0.0, 2.0),
    "temperature_c": (12.0, 35.0),
    "cloud_cover_pct": (0.0, 100.0),
}

# Range preset of the raw-row filter when called without ranges.
LIBRARY_PRESET: dict[str, tuple[float, float]] = {
    "wave_height_m": (0.0, 1.6),
    "wave_period_s": (0.0, 12.0),
    "wind_speed_kmh": (0.0, 20.0),
    "wind_gust_kmh": (0.0, 25.0),
    "precipitation_mm": (0.0, 5.0),
    "temperature_c": (10.0, 35.0),
    "cloud_cover_pct": (0.0, 100.0),
}

# Input limits of the check form per variable (min, max).
FORM_LIMITS: dict[str, tuple[float, float]] = {
    "wave_height_m": (0.0, 10.0),
    "wave_period_s": (0.0, 30.0),
    "wind_speed_kmh": (0.0, 100.0),
    "wind_gust_kmh": (0.0, 100.0),
    "precipitation_mm": (0.0, 50.0),
    "temperature_c": (-10.0, 50.0),
    "cloud_cover_pct": (0.0, 100.0),
}

# Default model request order of one fetch.
DEFAULT_MODEL_IDS: tuple[int, ...] = (3, 37, 907, 64, 21, 43, 46, 598, 84, 38)

# Request URL of one (model, spot) forecast.
REQUEST_URL_PREFIX = "https://api.swellgrid.example/forecast?id_model="
REQUEST_URL_SPOT = "&id_spot="

DEFAULT_ZONE = "Europe/Lisbon"
DEFAULT_TOLERANCE = 0.20
WEEK_DAYS = 7
DEFAULT_AS_OF = "2026-04-12 12:00:00"

# Response outcomes.
ACCEPTED, HTTP_ERROR, ERROR, NO_DATA = "accepted", "http_error", "error", "no_data"
GREEN, YELLOW, RED = "green", "yellow", "red"
