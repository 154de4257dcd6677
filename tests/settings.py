"""Spark session configuration shared across tests."""

from odograph.operators.joins import MAX_BROADCAST_SETTING
from odograph.operators.skew import MIN_SLICE_ROWS_SETTING

# Force the large-data code paths (time series slicing and shuffle joins) on small inputs.
LARGE_DATA_SETTINGS = {
    MIN_SLICE_ROWS_SETTING: 5,
    MAX_BROADCAST_SETTING: 500,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
