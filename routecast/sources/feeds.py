"""The four landed feeds: raw envelope, fixed payload schemas, decoding and validation.

Each feed table holds one row per landed log record: ``key``, ``value`` (UTF-8
JSON payload), ``event_ts``, ``partition``, ``offset`` and ``headers``. A record
is identified by ``(partition, offset)``; a landed batch written twice gives
exact copies, which count once.

Payloads are read with a fixed schema whose fields are VARIANT, so the decoder
can tell a JSON string from a number or an object without a second parse, and
reject what the typed tables cannot hold. A record is a dead letter when the
first of these applies: ``null_value``, ``not_object`` (not UTF-8 JSON or not an
object), ``unknown_field`` (names are case-sensitive), ``bad_time``,
``wrong_type`` (a text field holding another JSON type) and ``missing_field``
(a required field absent or null). Valid records decode to typed rows whose
strings keep their exact bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routecast.functions.times import variant_to_ts

REQUEST_FEED = "request_feed"
TRAIN_FEED = "train_feed"
PLANE_FEED = "plane_feed"
DEPARTURE_FEED = "departure_feed"
FEEDS = (REQUEST_FEED, TRAIN_FEED, PLANE_FEED, DEPARTURE_FEED)

# Requests of signed-in customers, with their customer_id, and alerts sent earlier.
CUSTOMER_REQUEST_FEED = "customer_request_feed"
ALERT_FEED = "alert_feed"

# Order of the feeds among records with the same event_ts: a request sees the
# updates of the same instant, and a departure comes after everything else.
FEED_RANK = {TRAIN_FEED: 0, PLANE_FEED: 1, REQUEST_FEED: 2, DEPARTURE_FEED: 3}

HEADERS_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)

RAW_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("headers", HEADERS_TYPE),
])

ENVELOPE = ["event_ts", "partition", "offset", "headers"]


@dataclass(frozen=True)
class Field:
    json_name: str
    column: str
    is_time: bool = False


@dataclass(frozen=True)
class FeedSpec:
    """Payload layout of one feed: its fields in wire order and which are required."""

    name: str
    fields: tuple[Field, ...]
    required: tuple[str, ...]
    travel_type: str | None = None
    all_present: bool = False  # even null fields have to be written

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]

    @property
    def payload_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.json_name, T.VariantType()) for f in self.fields])


_UPDATE_FIELDS = (
    Field("updateId", "update_id"),
    Field("travelId", "travel_id"),
    Field("departureLocation", "departure_location"),
    Field("arrivalLocation", "arrival_location"),
    Field("departureTime", "departure_time", True),
    Field("arrivalTime", "arrival_time", True),
)

SPECS = {
    REQUEST_FEED: FeedSpec(
        REQUEST_FEED,
        (Field("id", "id"), Field("departureLocation", "departure_location"),
         Field("arrivalLocation", "arrival_location")),
        ("id", "departureLocation", "arrivalLocation"),
    ),
    TRAIN_FEED: FeedSpec(
        TRAIN_FEED, _UPDATE_FIELDS,
        ("travelId", "arrivalTime", "departureLocation", "arrivalLocation"), "TRAIN",
    ),
    PLANE_FEED: FeedSpec(
        PLANE_FEED, _UPDATE_FIELDS,
        ("travelId", "arrivalTime", "departureLocation", "arrivalLocation"), "PLANE",
    ),
    DEPARTURE_FEED: FeedSpec(
        DEPARTURE_FEED,
        (Field("id", "id"), Field("travelId", "travel_id"),
         Field("departureLocation", "departure_location"),
         Field("arrivalLocation", "arrival_location"),
         Field("effectiveDepartureTime", "effective_departure_time", True),
         Field("expectedArrivalTime", "expected_arrival_time", True)),
        ("travelId", "departureLocation", "arrivalLocation"),
    ),
    ALERT_FEED: FeedSpec(
        ALERT_FEED,
        (Field("id", "id"), Field("travelId", "travel_id"), Field("lastTravelId", "last_travel_id"),
         Field("updateId", "update_id"), Field("travelType", "travel_type"),
         Field("departureLocation", "departure_location"), Field("arrivalLocation", "arrival_location"),
         Field("departureTime", "departure_time", True), Field("arrivalTime", "arrival_time", True),
         Field("reason", "reason")),
        ("id", "travelId", "departureLocation", "arrivalLocation"), all_present=True,
    ),
}


def feed_path(base: str, feed: str, prefix: str = "") -> str:
    """Location of a landed feed table under ``base``; ``prefix`` is the topic prefix."""
    return f"{base.rstrip('/')}/{prefix}{feed}.parquet"


def read_raw(spark: SparkSession, base: str, feed: str, prefix: str = "") -> DataFrame:
    """One landed feed with the fixed envelope schema (no inference)."""
    return spark.read.schema(RAW_SCHEMA).parquet(feed_path(base, feed, prefix))


def read_all_raw(spark: SparkSession, base: str, prefix: str = "") -> dict[str, DataFrame]:
    return {feed: read_raw(spark, base, feed, prefix) for feed in FEEDS}


def distinct_records(raw: DataFrame) -> DataFrame:
    """Collapse landed copies: one row per (partition, offset).

    Copies are equal in every column, so any representative will do. They
    collapse in partial aggregates before the shuffle, even when one record
    was landed a very large number of times.
    """
    return raw.dropDuplicates(["partition", "offset"])


# Text without escapes or control characters, and epoch seconds with nine decimals in the range of timestamps.
PLAIN_TEXT = r'"[ !#-\[\]-~]*"'
PLAIN_TIME = r"(?:0|[1-9][0-9]{0,10})[.][0-9]{9}"


def plain_pattern(spec: FeedSpec) -> str:
    """Pattern of the payloads that hold every field of ``spec`` in wire order, as plain text and epoch seconds."""
    members = [f'"{f.json_name}":{PLAIN_TIME if f.is_time else PLAIN_TEXT}' for f in spec.fields]
    return r"^\{" + ",".join(members) + r"\}\z"


def _plain_values(spec: FeedSpec, pieces: Column) -> dict[str, Column]:
    """The typed fields of a plain payload that was split at its quotation marks."""
    values, name = {}, 1
    for f in spec.fields:
        if f.is_time:  # a colon, the seconds with nine decimals, and a comma or brace; six decimals are kept
            piece = F.get(pieces, F.lit(name + 1))
            micros = F.replace(F.substring(piece, F.lit(2), F.length(piece) - 5), F.lit("."), F.lit(""))
            values[f.column] = F.timestamp_micros(micros.try_cast("bigint"))
        else:
            values[f.column] = F.get(pieces, F.lit(name + 2))
        name += 2 if f.is_time else 4
    return values


def classify(raw: DataFrame, feed: str, ignored: Sequence[str] = ()) -> DataFrame:
    """Raw rows with the typed payload fields and an ``error`` column (null when valid).

    Fields named in ``ignored`` may hold anything, and count as absent. The work is staged so that each
    derived value (the parse, the type of each field, each time) is computed once per row.

    The parser stops after the first JSON value, so text behind it would pass. A payload is therefore
    read as the one member of an object, and must also parse as the one element of an array.

    Most payloads are plain (:func:`plain_pattern`) and therefore valid. Their fields are cut out of the
    text, which takes a small part of the time of parsing; only the others are parsed.
    """
    spec = SPECS[feed]
    allowed = F.array(*[F.lit(name) for name in [f.json_name for f in spec.fields] + list(ignored)])
    whole = F.col("value").cast("string")
    told = raw.select("*", F.when(whole.rlike(plain_pattern(spec)), F.split(whole, '"')).alias("__pieces"))
    text = F.when(F.col("__pieces").isNull(), whole)
    parsed = told.select(
        "*",
        F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).alias("__v"),
        (F.is_valid_utf8(text) & F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()).alias("__json"),
        F.json_object_keys(text).alias("__keys"),
    )
    members = parsed.select(*raw.columns, "__pieces", (F.col("__json") & F.col("__v").isNotNull()).alias("__json"), "__keys", *[
        F.try_variant_get("__v", f"$.v.{f.json_name}", "variant").alias(f"__p_{f.column}") for f in spec.fields])
    kinds = members.select("*", *[F.schema_of_variant(f"__p_{c}").alias(f"__k_{c}") for c in spec.columns])
    is_plain = F.col("__pieces").isNotNull()
    plain = _plain_values(spec, F.col("__pieces"))
    values = []
    for f in spec.fields:
        v, k = F.col(f"__p_{f.column}"), F.col(f"__k_{f.column}")
        parsed_value = variant_to_ts(v, k) if f.is_time else F.when(k == "STRING", F.try_variant_get(v, "$", "string"))
        values.append(F.when(is_plain, plain[f.column]).otherwise(parsed_value).alias(f.column))
    typed = kinds.select(*raw.columns, is_plain.alias("__plain"), "__keys", "__json",
                         *[f"__k_{c}" for c in spec.columns], *values)

    def kind(f: Field) -> Column:
        return F.col(f"__k_{f.column}")

    def any_of(conds: list[Column]) -> Column:
        return reduce(lambda a, b: a | b, conds, F.lit(False))

    by_name = {f.json_name: f for f in spec.fields}
    unknown = F.exists("__keys", lambda k: ~F.array_contains(allowed, k))
    bad_time = any_of([kind(f).isNotNull() & (kind(f) != "VOID") & F.col(f.column).isNull()
                       for f in spec.fields if f.is_time])
    wrong_type = any_of([kind(f).isNotNull() & ~kind(f).isin("STRING", "VOID")
                         for f in spec.fields if not f.is_time])
    missing = any_of([F.col(by_name[name].column).isNull() for name in spec.required])
    if spec.all_present:
        missing |= any_of([~F.array_contains("__keys", name) for name in by_name])
    error = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("__plain"), F.lit(None))
        .when(~F.col("__json") | F.col("__keys").isNull(), F.lit("not_object"))
        .when(unknown, F.lit("unknown_field"))
        .when(bad_time, F.lit("bad_time"))
        .when(wrong_type, F.lit("wrong_type"))
        .when(missing, F.lit("missing_field"))
    )
    return typed.select(*raw.columns, error.alias("error"), *spec.columns)


def _only(classified: DataFrame, kept: Column) -> DataFrame:
    """The classified rows for which ``kept`` holds.

    A plain filter would be moved below the decoding and decode every payload a second time, for the
    filter alone. One generated element per kept row stays above it.
    """
    return classified.select("*", F.explode(F.when(kept, F.array(F.lit(True)))).alias("__kept")).drop("__kept")


def valid_rows(classified: DataFrame, feed: str, *, envelope: bool = True) -> DataFrame:
    """Typed rows of the valid records of a classified feed (see :func:`decode`)."""
    spec = SPECS[feed]
    cols = [F.col(c) for c in spec.columns]
    if spec.travel_type is not None:
        cols.append(F.lit(spec.travel_type).alias("travel_type"))
    tail = ENVELOPE if envelope else ["event_ts", "partition", "offset"]
    return _only(classified, F.col("error").isNull()).select(*cols, *tail)


def invalid_rows(classified: DataFrame, feed: str) -> DataFrame:
    """Dead letters of a classified feed: the record unchanged, its feed and reason."""
    rows = _only(classified, F.col("error").isNotNull())
    return rows.select(F.lit(feed).alias("feed"), "key", "value", *ENVELOPE, "error")


def decode(raw: DataFrame, feed: str, *, envelope: bool = True) -> DataFrame:
    """Typed rows of the valid distinct records of one feed.

    Columns are the payload fields in snake_case, ``travel_type`` for the two
    timetable feeds, then the envelope (``event_ts``, ``partition``,
    ``offset``, ``headers``).
    """
    return valid_rows(classify(distinct_records(raw), feed), feed, envelope=envelope)


def dead_letters(raw: DataFrame, feed: str) -> DataFrame:
    """Distinct records of one feed that the rules cannot use, with their reason."""
    return invalid_rows(classify(distinct_records(raw), feed), feed)


def classify_for_both(raw: DataFrame, feed: str) -> DataFrame:
    """Classified distinct records, keeping the raw key and value only where they are needed.

    Jobs that write both typed rows and dead letters materialize this once, so
    each record is decoded once; valid rows drop their payload bytes.
    """
    bad = F.col("error").isNotNull()
    rows = classify(distinct_records(raw), feed)
    return rows.withColumn("value", F.when(bad, F.col("value"))).withColumn(
        "key", F.when(bad, F.col("key")))


def quarantine(raws: dict[str, DataFrame]) -> DataFrame:
    """Dead letters of all four feeds, one row per distinct bad record."""
    return reduce(DataFrame.unionByName, [dead_letters(raws[f], f) for f in FEEDS])


LANDED_COLUMNS = [
    "feed", "event_ts", "partition", "offset", "id", "update_id", "travel_id", "travel_type",
    "departure_location", "arrival_location", "departure_time", "arrival_time",
    "effective_departure_time", "expected_arrival_time",
]

_LANDED_TYPES = {
    "feed": "string", "event_ts": "timestamp", "partition": "int", "offset": "bigint",
    "departure_time": "timestamp", "arrival_time": "timestamp",
    "effective_departure_time": "timestamp", "expected_arrival_time": "timestamp",
}


def to_landed_shape(typed: DataFrame, feed: str, others: tuple[str, ...] = ()) -> DataFrame:
    """A decoded feed in the shared shape of all four typed tables (absent fields null), and the columns ``others``."""
    have = set(typed.columns)
    cols = []
    for c in LANDED_COLUMNS:
        if c == "feed":
            cols.append(F.lit(feed).alias("feed"))
        elif c in have:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast(_LANDED_TYPES.get(c, "string")).alias(c))
    return typed.select(*cols, *others)


# Reference SQL (DuckDB) of ``decode`` for each feed, over the raw tables registered as views
# under their names. Built from the same feed specs: allowed names, JSON types, required fields,
# and times read as epoch-second numbers or ISO-8601 text, truncated to microseconds.
_ISO_PATTERN = (r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?"
                r"(Z|[+-]\d{2}:\d{2})(\[[^\]]*\])?$")


def _iso_sql(text: str) -> str:
    """DuckDB expression: ISO-8601 text to a UTC timestamp, NULL when unreadable."""

    def g(i: int) -> str:
        return f"regexp_extract({text}, '{_ISO_PATTERN}', {i})"

    offset = (f"CASE WHEN {g(8)} = 'Z' THEN 0 ELSE (CASE WHEN left({g(8)}, 1) = '-' THEN -1 ELSE 1 END)"
              f" * (substr({g(8)}, 2, 2)::INT * 60 + substr({g(8)}, 5, 2)::INT) END")
    micros = f"coalesce(nullif(left(rpad({g(7)}, 6, '0'), 6), ''), '0')::BIGINT"
    seconds = f"coalesce(nullif({g(6)}, ''), '0')::INT"
    local = (f"try(make_timestamp({g(1)}::BIGINT, {g(2)}::BIGINT, {g(3)}::BIGINT, {g(4)}::BIGINT,"
             f" {g(5)}::BIGINT, {seconds}::DOUBLE))")
    return (f"CASE WHEN regexp_matches({text}, '{_ISO_PATTERN}') AND {seconds} < 60 THEN {local}"
            f" + to_microseconds({micros}) - to_minutes(({offset})::BIGINT) END")


def _time_sql(name: str) -> str:
    kind = f"json_type(o, '$.{name}')"
    number = f"make_timestamp(floor(try_cast(json_extract(o, '$.{name}')::VARCHAR AS DECIMAL(38, 9)) * 1000000)::BIGINT)"
    text = f"json_extract_string(o, '$.{name}')"
    return (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {number}"
            f" WHEN {kind} = 'VARCHAR' THEN {_iso_sql(text)} END")


def decode_sql(feed: str, *, envelope: bool = True) -> str:
    """Reference SQL (DuckDB) of :func:`decode` for one feed."""
    spec = SPECS[feed]
    names = ", ".join(f"'{f.json_name}'" for f in spec.fields)
    cols, checks = [], [f"list_has_all([{names}], json_keys(o))"]
    for f in spec.fields:
        kind = f"coalesce(json_type(o, '$.{f.json_name}'), 'NULL')"
        if f.is_time:
            cols.append(f"{f.column}")
            checks.append(f"({kind} = 'NULL' OR {f.column} IS NOT NULL)")
            if f.json_name in spec.required:
                checks.append(f"{f.column} IS NOT NULL")
        else:
            cols.append(f"json_extract_string(o, '$.{f.json_name}') AS {f.column}")
            wanted = "('VARCHAR')" if f.json_name in spec.required else "('VARCHAR', 'NULL')"
            checks.append(f"{kind} IN {wanted}")
    if spec.travel_type is not None:
        cols.append(f"'{spec.travel_type}' AS travel_type")
    cols += ["event_ts", '"partition"', '"offset"'] + (["headers"] if envelope else [])
    times = "".join(f", {_time_sql(f.json_name)} AS {f.column}" for f in spec.fields if f.is_time)
    return f"""
WITH records AS (
  SELECT DISTINCT ON ("partition", "offset") *, try(decode(value)) AS s FROM {feed}
),
objects AS (
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS o
  FROM records
),
parsed AS (SELECT *{times} FROM objects WHERE o IS NOT NULL)
SELECT {", ".join(cols)}
FROM parsed
WHERE {" AND ".join(checks)}
"""


DECODE_REQUEST_FEED_SQL = decode_sql(REQUEST_FEED)
DECODE_TRAIN_FEED_SQL = decode_sql(TRAIN_FEED)
DECODE_PLANE_FEED_SQL = decode_sql(PLANE_FEED)
DECODE_DEPARTURE_FEED_SQL = decode_sql(DEPARTURE_FEED)


def dead_letters_sql(feed: str) -> str:
    """Reference SQL (DuckDB) of :func:`dead_letters` for one feed: the first reason that applies."""
    spec = SPECS[feed]
    names = ", ".join(f"'{f.json_name}'" for f in spec.fields)

    def kind(f: Field) -> str:
        return f"coalesce(json_type(o, '$.{f.json_name}'), 'NULL')"

    bad_time = " OR ".join(f"({kind(f)} <> 'NULL' AND {f.column} IS NULL)"
                           for f in spec.fields if f.is_time) or "FALSE"
    wrong = " OR ".join(f"{kind(f)} NOT IN ('VARCHAR', 'NULL')" for f in spec.fields if not f.is_time)
    by_name = {f.json_name: f for f in spec.fields}
    missing = " OR ".join(
        f"{by_name[n].column} IS NULL" if by_name[n].is_time else f"{kind(by_name[n])} = 'NULL'"
        for n in spec.required)
    times = "".join(f", {_time_sql(f.json_name)} AS {f.column}" for f in spec.fields if f.is_time)
    return f"""
WITH records AS (
  SELECT DISTINCT ON ("partition", "offset") *, try(decode(value)) AS s FROM {feed}
),
objects AS (
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS o
  FROM records
),
parsed AS (SELECT *{times} FROM objects),
classified AS (
  SELECT *, CASE
    WHEN value IS NULL THEN 'null_value'
    WHEN o IS NULL THEN 'not_object'
    WHEN NOT list_has_all([{names}], json_keys(o)) THEN 'unknown_field'
    WHEN {bad_time} THEN 'bad_time'
    WHEN {wrong} THEN 'wrong_type'
    WHEN {missing} THEN 'missing_field'
  END AS error
  FROM parsed
)
SELECT '{feed}' AS feed, key, value, event_ts, "partition", "offset", headers, error
FROM classified WHERE error IS NOT NULL
"""


QUARANTINE_DEAD_LETTERS_SQL = " UNION ALL ".join(f"({dead_letters_sql(f)})" for f in FEEDS)

DEAD_LETTER_COUNTS_SQL = (
    "SELECT feed, error, CAST(event_ts AS DATE) AS day, count(*) AS records FROM ("
    + QUARANTINE_DEAD_LETTERS_SQL + ") GROUP BY feed, error, CAST(event_ts AS DATE)")


def _landed_sql(feed: str) -> str:
    have = {f.column for f in SPECS[feed].fields} | ({"travel_type"} if SPECS[feed].travel_type else set())
    types = {c: "TIMESTAMP" if c.endswith("_time") else "VARCHAR" for c in LANDED_COLUMNS}
    cols = []
    for c in LANDED_COLUMNS:
        if c == "feed":
            cols.append(f"'{feed}' AS feed")
        elif c in ("event_ts", "partition", "offset"):
            cols.append(f'"{c}"')
        elif c in have:
            cols.append(c)
        else:
            cols.append(f"CAST(NULL AS {types[c]}) AS {c}")
    return f"SELECT {', '.join(cols)} FROM ({decode_sql(feed, envelope=False)})"


LAND_TYPED_FEEDS_SQL = " UNION ALL ".join(_landed_sql(f) for f in FEEDS)
