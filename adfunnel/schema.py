"""Stage codes, age bands, table schemas and output column orders of the funnel warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# Funnel stage codes as logged in release_status, in funnel order.
NON_TARGET = "00"
TARGET_CUSTOMER = "01"
BID = "02"
EXPOSURE = "03"
CLICK = "04"
ARRIVAL = "05"
REGISTRATION = "06"
STAGE_CODES = ("00", "01", "02", "03", "04", "05", "06")

# Age bands: code, lowest age, highest age (inclusive).  Anything else is the empty band ''.
AGE_BANDS = (
    ("1", 1, 17),
    ("2", 18, 25),
    ("3", 26, 35),
    ("4", 36, 45),
    ("5", 46, 100),
)
NO_AGE_BAND = ""

# Profile keys carried in the JSON payload of target-customer rows and in the session payload table.
PROFILE_KEYS = (
    "idcard",
    "area_code",
    "longitude",
    "latitude",
    "matter_id",
    "model_code",
    "model_version",
    "aid",
)
# Payload key of registration rows that holds the registered account id.
REGISTER_KEY = "user_register"

SESSION_LOG = T.StructType(
    [
        T.StructField("release_session", T.StringType()),
        T.StructField("release_status", T.StringType()),
        T.StructField("device_num", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("sources", T.StringType()),
        T.StructField("channels", T.StringType()),
        T.StructField("exts", T.StringType()),
        T.StructField("ct", T.LongType()),
        T.StructField("bdp_day", T.StringType()),
    ]
)

SESSION_PAYLOAD = T.StructType(
    [
        T.StructField("release_session", T.StringType()),
        T.StructField("exts", T.StringType()),
    ]
)

SOURCE_CHANNEL_MAP = T.StructType(
    [
        T.StructField("sources", T.StringType()),
        T.StructField("channels", T.StringType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("updated_day", T.StringType()),
    ]
)

LOG_COLUMNS = tuple(f.name for f in SESSION_LOG.fields)
BASE = ("release_session", "release_status", "device_num", "device_type", "sources", "channels")
G3 = ("sources", "channels", "device_type")
G6 = G3 + ("age_range", "gender", "area_code")

# Output column orders of the detail tables.
PROFILE_DETAIL_COLUMNS = BASE + (
    "idcard",
    "age",
    "gender",
    "area_code",
    "longitude",
    "latitude",
    "matter_id",
    "model_code",
    "model_version",
    "aid",
    "ct",
    "bdp_day",
)
EXPOSURE_DETAIL_COLUMNS = BASE + ("ct", "bdp_day")
REGISTRATION_DETAIL_COLUMNS = ("user_id",) + BASE + ("ct", "bdp_day")
