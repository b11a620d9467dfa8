"""Fixed schemas of the activity table and its inputs.

Every table is read with one of these schemas instead of an inferred one, so
a scan reads exactly the declared columns with the declared types.
"""

from pyspark.sql import types as T

MEASURE = T.DecimalType(38, 9)

# The seven fields a sync copies from the API, in table order.
ACTIVITY_FIELDS = (
    "id",
    "start_date",
    "distance",
    "elapsed_time",
    "moving_time",
    "total_elevation_gain",
    "activity_type",
)
# The four decimal measures among them.
MEASURE_FIELDS = ("distance", "elapsed_time", "moving_time", "total_elevation_gain")
# The activity table adds the owning athlete.
ACTIVITY_COLUMNS = ACTIVITY_FIELDS + ("athlete_id",)

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("start_date", T.TimestampType()),
        T.StructField("distance", MEASURE),
        T.StructField("elapsed_time", MEASURE),
        T.StructField("moving_time", MEASURE),
        T.StructField("total_elevation_gain", MEASURE),
        T.StructField("activity_type", T.StringType()),
        T.StructField("athlete_id", T.LongType(), nullable=False),
    ]
)

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), nullable=False),
        T.StructField("staged_at", T.TimestampType(), nullable=False),
    ]
    + list(ACTIVITY_SCHEMA.fields)
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SYNC_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("start_arg", T.StringType()),
        T.StructField("end_arg", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)

ATHLETE_SCHEMA = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("goal_km", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "activities": ACTIVITY_SCHEMA,
    "staged_activities": STAGED_SCHEMA,
    "activity_pages": PAGE_SCHEMA,
    "sync_runs": SYNC_RUN_SCHEMA,
    "athletes": ATHLETE_SCHEMA,
}
