"""DataFrame -> DataFrame operators of the forecast pipeline.

ingest: landed responses to typed forecast rows; registry: spots, names,
profiles; asof: bucketed latest-before lookup; windows: weeks, clamps and
grids; resample: interpolation and the ensemble mean; scoring: ranges,
deviation, grades, spans and the raw-row filter.
"""
