"""tripwise: vehicle-telemetry analytics on Spark.

Dash-camera fleets send one telemetry row per device-second, raw sensor
messages, GPS sentences and firmware download chunks.  This package turns
them into trip tables, driving scores, geofence dwell and alerts, filled-in
positions (sensor fusion, reckoning, Kalman filters, track simplification),
road snapping, firmware job state, driver classifiers with evaluation tables
and news-exposure counts.

Every job is a plain function from DataFrames (or a table folder) to a
DataFrame, planned by Catalyst.  Per-trip sequential logic is written as
window functions or folds over one trip; Python runs in executors only where
an algorithm is genuinely recursive over a whole trip (track simplification,
EM smoothing, online filter state).
"""

__version__ = "0.1.0"
