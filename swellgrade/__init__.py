"""swellgrade: multi-model marine forecast grading on Spark.

Landed forecast responses are flattened into a typed forecast table, each
model is interpolated onto an hourly grid, the models are averaged, every
hour is graded green / yellow / red against a user range profile, and equal
hours are merged into spans. Every step is a DataFrame transformation built
from Spark built-in functions, keyed by spot and fetch, so one job grades any
number of spots, watches and profiles.
"""

from swellgrade.config import APP_PRESET, LIBRARY_PRESET, VARIABLES

__all__ = ["APP_PRESET", "LIBRARY_PRESET", "VARIABLES"]
