"""Column names and table schemas of the yacht instrument log and its side tables.

The lists below fix which columns each job reads; they follow the logger's
column layout so that every job agrees on names, order and types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Key and bookkeeping columns of a reading.
BOAT = "boat_id"
SEQ = "seq"
TIME = "date_time"
RECEIVED = "received_at"
SOURCE_FILE = "source_file"
LABEL = "tacking"

# The 26 measured columns of a reading, in logger order.
SENSORS = [
    "current_speed", "current_dir", "tws", "twa", "aws", "awa", "roll", "pitch",
    "heading_mag", "hog", "heading_true", "air_temp", "longitude", "latitude",
    "sog", "sos", "avg_sos", "vmg", "rudder_ang", "leeway", "twd", "wsog",
    "voltage_drawn", "mode_pilote", "yaw", "tacking",
]

# Every column of sensor_log, in file order.
READING_COLUMNS = [BOAT, SEQ, TIME, RECEIVED, SOURCE_FILE] + SENSORS

# The 21 numeric sensors the minute table averages (position and rudder left out).
NUMERIC = [
    "current_speed", "current_dir", "tws", "twa", "aws", "awa", "roll", "pitch",
    "heading_mag", "hog", "heading_true", "air_temp", "sog", "sos", "avg_sos",
    "vmg", "leeway", "twd", "wsog", "voltage_drawn", "yaw",
]

# Categorical columns aggregated by their most frequent value.
CATEGORICAL = ["mode_pilote", "tacking"]

# Direction angles in [0, 360), encoded as sine and cosine for models.
TRIG = ["current_dir", "twd", "hog", "heading_mag", "heading_true"]

# Signed angles in (-180, 180], mapped to their principal value.
PRINCIPAL = ["twa", "awa", "pitch", "roll", "yaw", "leeway"]

# Sensors that can stay null for a stretch (yaw and tacking are derived or labelled).
DROPOUT_SENSORS = SENSORS[: SENSORS.index("mode_pilote") + 1]

# Columns that only some feature sets use; the minute table leaves them out.
EXTRA_MINUTE = ["longitude", "latitude", "rudder_ang"]

MINUTE = "minute"
POS = "pos"

_TYPES = {BOAT: LongType(), SEQ: LongType(), TIME: TimestampNTZType(),
          RECEIVED: TimestampType(), SOURCE_FILE: StringType()}

SENSOR_LOG_SCHEMA = StructType(
    [StructField(c, _TYPES.get(c, DoubleType())) for c in READING_COLUMNS]
)

ALERTS_SCHEMA = StructType([
    StructField("alert_id", LongType()),
    StructField("boat_id", LongType()),
    StructField("minute_ts", TimestampNTZType()),
    StructField("issued_at", TimestampNTZType()),
    StructField("model_version", StringType()),
    StructField("score", DoubleType()),
    StructField("alert", DoubleType()),
])

BOATS_SCHEMA = StructType([
    StructField("boat_id", LongType()),
    StructField("boat_name", StringType()),
    StructField("sail_number", StringType()),
    StructField("boat_class", StringType()),
    StructField("length_m", DoubleType()),
    StructField("home_port", StringType()),
    StructField("logger_hz", IntegerType()),
    StructField("registered_at", TimestampNTZType()),
    StructField("declination_deg", DoubleType()),
])

DICTIONARY_SCHEMA = StructType([
    StructField("source_code", StringType()),
    StructField("column_name", StringType()),
    StructField("units", StringType()),
    StructField("value_range", StringType()),
    StructField("description", StringType()),
])

FEATURE_ROLES_SCHEMA = StructType([
    StructField("feature_set", StringType()),
    StructField("column_name", StringType()),
    StructField("role", StringType()),
])

RUN_GRID_SCHEMA = StructType([
    StructField("run_id", LongType()),
    StructField("model", StringType()),
    StructField("n_lags", IntegerType()),
    StructField("train_window", IntegerType()),
    StructField("valid_window", IntegerType()),
    StructField("feature_set", StringType()),
    StructField("reg_c", DoubleType()),
    StructField("pos_weight", DoubleType()),
    StructField("bucket_seconds", IntegerType()),
    StructField("horizon", IntegerType()),
])

SCHEMAS = {
    "sensor_log": SENSOR_LOG_SCHEMA,
    "passage_log": SENSOR_LOG_SCHEMA,
    "alerts": ALERTS_SCHEMA,
    "boats": BOATS_SCHEMA,
    "sensor_dictionary": DICTIONARY_SCHEMA,
    "feature_roles": FEATURE_ROLES_SCHEMA,
    "run_grid": RUN_GRID_SCHEMA,
}
