"""Landed API pages: parsing bodies into records.

A page body is the API's response text. Only a status-200 page whose whole
body is a JSON array holds records; every JSON object element of the array
is one record, and `position` is its 0-based index in the array.

Field values are kept as text: a JSON string's content, or a number's text as
written. The JSON parser would write numbers back in its own notation, so the
values of the number fields are put in quotes once the body is known to be
valid. Typing happens later, at staging, so that a bad value can be reported
instead of silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.schema import ACTIVITY_FIELDS

# Top-level fields read from each record; `type` becomes activity_type.
RECORD_FIELDS = ("id", "start_date", "distance", "elapsed_time", "moving_time", "total_elevation_gain", "type", "name")
_RECORD_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in RECORD_FIELDS] + [T.StructField("athlete", T.StringType())]
)
_ELEMENTS = T.ArrayType(T.StringType())
# A number field with its bare value; inside a JSON string its quotes would be escaped.
_BARE_NUMBER = r'("(?:id|distance|elapsed_time|moving_time|total_elevation_gain)"\s*:\s*)(-?[0-9][0-9.eE+-]*)'
_JSON_SPACE = " \t\n\r"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# An array element or field value that is a text beginning with a brace.
_OBJECT_LIKE_TEXT = r'[\[,]\s*"\{'


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Landed pages with identical copies counted once.

    Rows equal in run_id, page_no and fetched_at are copies of one fetch, so
    deduplicating on those keys removes exact repeats without shuffling the
    comparison of whole bodies.
    """
    return pages.dropDuplicates(["run_id", "page_no", "fetched_at"])


def page_summary(pages: DataFrame) -> DataFrame:
    """One row per (run_id, page_no): `copies` distinct landings and one landed body.

    A page number landed more than once with different content is a
    conflict; identical copies count once. The feed walk needs only one body
    per page number, so deduplicating and counting happen in one
    aggregation (a partial aggregate before the shuffle drops the copies).
    """
    one = F.first(F.struct("http_status", "body")).alias("_p")
    copies = F.count_distinct("fetched_at", "http_status", F.xxhash64("body")).alias("copies")
    return pages.groupBy("run_id", "page_no").agg(copies, one).select(
        "run_id", "page_no", "copies", F.col("_p.http_status").alias("http_status"), F.col("_p.body").alias("body")
    )


def array_elements(body: Column) -> Column:
    """The element texts of a body that is one valid JSON array as a whole, else null.

    Spark's parser stops after the first value it is asked for, so a body is
    parsed inside brackets of its own. Inside an object, nothing but a further
    field may follow its first value; inside an array, nothing but a further
    element. A body that passes both holds one value and nothing else.
    """
    field = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), "_corrupt_record string", _STRICT)
    quoted = F.regexp_replace(body, _BARE_NUMBER, '$1"$2"')
    around = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), T.ArrayType(_ELEMENTS), _STRICT)
    elements = F.when(field["_corrupt_record"].isNull() & (F.size(around) == 1), around[0])
    # a text that looks like an object must not be taken for one; only bodies that may hold such a text are parsed again
    kinds = F.from_json(body, T.ArrayType(T.VariantType()), _STRICT)
    objects = F.zip_with(elements, kinds, lambda text, kind: F.when(F.schema_of_variant(kind) != "STRING", text).otherwise(F.lit("")))
    return F.when(body.rlike(_OBJECT_LIKE_TEXT), F.coalesce(objects, elements)).otherwise(elements)


def parse_bodies(pages: DataFrame) -> DataFrame:
    """Pages plus `elements` (array of element texts, null unless a status-200 JSON array)."""
    looks_right = F.btrim(F.col("body"), F.lit(_JSON_SPACE)).startswith("[")
    return pages.withColumn("elements", F.when((F.col("http_status") == 200) & looks_right, array_elements(F.col("body"))))


def records(parsed: DataFrame, keep: tuple[str, ...] = ("run_id", "page_no")) -> DataFrame:
    """One row per JSON object element: keep columns, position, raw field texts, athlete_ref."""
    exploded = parsed.where(F.col("elements").isNotNull()).select(
        *keep, F.posexplode("elements").alias("position", "_element")
    )
    objects = exploded.where(F.col("_element").startswith("{"))
    fields = F.from_json(F.col("_element"), _RECORD_SCHEMA)
    return objects.select(*keep, F.col("position").cast("int"), fields.alias("_r")).select(
        *keep,
        "position",
        *[F.col(f"_r.{f}").alias(f) for f in RECORD_FIELDS],
        F.get_json_object(F.col("_r.athlete"), "$.id").alias("athlete_ref"),
    )


def activity_fields(recs: DataFrame, keep: tuple[str, ...] = ("run_id", "page_no", "position")) -> DataFrame:
    """The seven activity fields of parsed records, `type` renamed to activity_type."""
    cols = [F.col(f if f != "activity_type" else "type").alias(f) for f in ACTIVITY_FIELDS]
    return recs.select(*keep, *cols)
