"""Names and types shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 measures of one measurement set, in instrument column order.
MEASURES = (
    "vo2", "vco2", "rer", "fio2", "feo2", "fico2", "feco2", "flow",
    "activity", "ee_kcal_min", "ee_kj_min", "pressure", "temperature", "humidity",
)

# Measures compared between the two redundant sets (activity and the ambient
# readings are excluded because the sets are not expected to agree on them).
COMPARED_MEASURES = (
    "vo2", "vco2", "rer", "fio2", "feo2", "fico2", "feco2", "flow", "ee_kcal_min", "ee_kj_min",
)

# Protocol codes and their display labels.
PROTOCOL_LABELS = {0: "normal", 1: "sleep", 2: "eat", 3: "active", 4: "ree"}

# Series key of every per-room time series.
SERIES_KEY = ("session_id", "room")

MEASURE_SET = T.StructType([T.StructField(m, T.DoubleType()) for m in MEASURES])

COMBINED_COLUMNS = (
    "session_id", "room", "line_no", "subject_code", "ts", "relative_time_min",
    *MEASURES, "protocol",
)
