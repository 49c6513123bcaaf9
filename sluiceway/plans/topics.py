"""Jobs over ``topic_records``, a dump of a four-topic message log.

Records replayed with the same (topic, partition, offset) are one record; every
job reads each record once.  Topics: ``persons`` (``name,gender,age`` text),
``located_orders`` and ``signups`` (JSON) and ``words`` (free text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.json import STRICT, is_json_object, json_field_text, json_integer, json_string_array
from sluiceway.functions.numbers import parse_long
from sluiceway.functions.strings import (
    WS_CLASS,
    register_sql_functions,
    split_drop_trailing,
    strip_ws,
    utf16_length,
    whitespace_tokens,
)
from sluiceway.operators.geo import locate
from sluiceway.session import scratch_path
from sluiceway.sinks.files import write_split
from sluiceway.sources.tables import read_table

RECORD_KEY = ["topic", "partition", "offset"]
LOCATED_ORDER_SCHEMA = "oid string, cid int, money double, longitude double, latitude double, ts bigint"


def records(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """Each distinct (topic, partition, offset) once; replays are dropped."""
    df = read_table(spark, folder, "topic_records")
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df.dropDuplicates(RECORD_KEY)


def _dedup(topic: str) -> str:
    return f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS __rn
               FROM topic_records WHERE topic = '{topic}') WHERE __rn = 1)"""


_ALL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS __rn
           FROM topic_records) WHERE __rn = 1)"""


def topic_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every topic once, with its position in the log."""
    return records(spark, folder).select("topic", "partition", "offset", "key", "value", "timestamp")


TOPIC_DECODE_SQL = f'SELECT topic, "partition", "offset", key, value, "timestamp" FROM {_ALL}'


# --- persons --------------------------------------------------------------------

def parse_persons(df: DataFrame) -> DataFrame:
    """Parse ``name,gender,age`` lines and tell valid ones.

    Trailing empty pieces are dropped (so a trailing comma is ignored), pieces
    are trimmed; a valid line has three pieces and an integer age from 0 to 100.
    Adds name, gender, age and valid.
    """
    # Pieces are computed once; later expressions refer to the column.
    split = df.select("*", F.transform(split_drop_trailing("value", ","), lambda p: strip_ws(p)).alias("__p"))
    age_col = split.select("*", parse_long(F.try_element_at("__p", F.lit(3))).alias("__age"))
    valid = F.coalesce((F.col("value") != "") & (F.size("__p") == 3) & F.col("__age").between(0, 100), F.lit(False))
    return age_col.select(*df.columns, F.try_element_at("__p", F.lit(1)).alias("name"), F.try_element_at("__p", F.lit(2)).alias("gender"),
                          F.when(valid, F.col("__age")).cast("int").alias("age"), valid.alias("valid"))


def route_persons(df: DataFrame) -> DataFrame:
    """Route the valid person lines of ``df`` to adults and minors; adds route, name, gender, age and raw."""
    return parse_persons(df).where("valid").select(
        "partition", "offset", F.when(F.col("age") >= 18, F.lit("adult")).otherwise(F.lit("minor")).alias("route"),
        "name", "gender", "age", F.col("value").alias("raw"))


def person_route(spark: SparkSession, folder: str) -> DataFrame:
    """Valid person records: adults go out parsed, minors' raw lines to another topic."""
    routed = route_persons(records(spark, folder, "persons"))
    path = scratch_path(spark, "person_route")
    write_split(routed, path, "route")
    adults = spark.read.parquet(path).where(F.col("route") == "adult")
    minors = spark.read.parquet(path).where(F.col("route") == "minor")
    # Minors are published as keyless records of the output topic (file-backed here).
    minors.select(F.lit("minor_persons").alias("topic"), F.lit(None).cast("string").alias("key"),
                  F.col("raw").alias("value")).write.parquet(f"{path}_published")
    return adults.unionByName(minors).select("partition", "offset", "route", "name", "gender", "age", "raw")


PERSON_ROUTE_SQL = f"""
WITH r AS (SELECT "partition", "offset", value,
  list_transform(CASE WHEN strpos(value, ',') = 0 THEN [value]
                      WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                      ELSE string_split(regexp_replace(value, ',+$', ''), ',') END,
                 lambda x: regexp_replace(x, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) AS pc
  FROM {_dedup('persons')}),
v AS (SELECT *, CASE WHEN len(pc) = 3 AND regexp_matches(pc[3], '^[+-]?[0-9]+$') THEN TRY_CAST(pc[3] AS BIGINT) END AS age
      FROM r WHERE value <> '')
SELECT "partition", "offset", CASE WHEN age >= 18 THEN 'adult' ELSE 'minor' END AS route, pc[1] AS name, pc[2] AS gender,
       CAST(age AS INTEGER) AS age, value AS raw
FROM v WHERE age BETWEEN 0 AND 100
"""


# --- JSON topics ---------------------------------------------------------------------

def classify_signups(df: DataFrame) -> DataFrame:
    """Parse signup JSON and add ``reason``: ok, missing_field, bad_number or other.

    Fields are checked in the order id, name, age and the first failure decides;
    name is text and never fails.  Adds parsed ``id``, ``name`` and ``age``.
    """
    obj = is_json_object(F.col("value"))
    id_text, age_text = json_field_text(F.col("value"), "id"), json_field_text(F.col("value"), "age")
    reason = (F.when(~obj, F.lit("other"))
              .when(id_text.isNull(), F.lit("missing_field"))
              .when(json_integer(id_text).isNull(), F.lit("bad_number"))
              .when(age_text.isNull(), F.lit("missing_field"))
              .when(json_integer(age_text).isNull(), F.lit("bad_number"))
              .otherwise(F.lit("ok")))
    return df.select("*", reason.alias("reason"), json_integer(id_text).alias("id"),
                     json_field_text(F.col("value"), "name").alias("name"), json_integer(age_text).alias("age"))


def signup_parse_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Signup records per parse outcome; the parsed ok records are written alongside."""
    classified = classify_signups(records(spark, folder, "signups"))
    path = scratch_path(spark, "signup_parse_errors")
    classified.select("partition", "offset", "reason", "id", "name", "age").write \
        .partitionBy("reason").parquet(path)
    written = spark.read.parquet(path)
    return written.groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


_JSON_INT = """(json_type(value, '$.{f}') IN ('BIGINT', 'UBIGINT')
  OR (json_type(value, '$.{f}') = 'VARCHAR' AND regexp_matches(json_extract_string(value, '$.{f}'), '^[+-]?[0-9]+$')))
  AND TRY_CAST(json_extract_string(value, '$.{f}') AS BIGINT) IS NOT NULL"""

SIGNUP_PARSE_ERRORS_SQL = f"""
WITH r0 AS (SELECT CASE WHEN json_valid(value) THEN value END AS v FROM {_dedup('signups')}),
r AS (SELECT CASE WHEN json_type(v) = 'OBJECT' THEN v END AS value FROM r0),
c AS (SELECT CASE
    WHEN value IS NULL THEN 'other'
    WHEN json_type(value, '$.id') IS NULL OR json_type(value, '$.id') = 'NULL' THEN 'missing_field'
    WHEN NOT ({_JSON_INT.format(f='id')}) THEN 'bad_number'
    WHEN json_type(value, '$.age') IS NULL OR json_type(value, '$.age') = 'NULL' THEN 'missing_field'
    WHEN NOT ({_JSON_INT.format(f='age')}) THEN 'bad_number'
    ELSE 'ok' END AS reason FROM r)
SELECT reason, count(*) AS records FROM c GROUP BY reason
"""


def parse_located_orders(df: DataFrame) -> DataFrame:
    """Parse located-order JSON by the declared schema; mark records that are not one object.

    A field whose JSON value has another type (a number written as text) is null.
    """
    obj = is_json_object(F.col("value"))
    parsed = F.from_json("value", LOCATED_ORDER_SCHEMA, STRICT)
    # The reader turns any value into text, so the order id's type is checked on the JSON itself.
    oid_type = F.expr("schema_of_variant(try_variant_get(try_parse_json(value), '$.oid', 'variant'))")
    is_text = F.coalesce(oid_type == "STRING", F.lit(True))
    fields = [F.when(obj, parsed[f]).alias(f) for f in ("cid", "money", "longitude", "latitude", "ts")]
    return df.select("*", (~obj).alias("corrupt"), F.when(obj & is_text, parsed["oid"]).alias("oid"), *fields)


def located_order_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every located-order record parsed, with a corrupt flag; corrupt raw values are written aside."""
    parsed = parse_located_orders(records(spark, folder, "located_orders"))
    path = scratch_path(spark, "located_order_parse")
    parsed.select("partition", "offset", "corrupt", "value", "oid", "cid", "money", "longitude", "latitude", "ts") \
        .write.partitionBy("corrupt").parquet(path)
    out = spark.read.parquet(path).withColumn("corrupt", F.col("corrupt").cast("boolean"))
    return out.select("partition", "offset", "corrupt", "oid", "cid", "money", "longitude", "latitude", "ts")


_LOCATED = f"""
WITH r0 AS (SELECT "partition", "offset", CASE WHEN json_valid(value) THEN value END AS v FROM {_dedup('located_orders')}),
r AS (SELECT "partition", "offset", coalesce(json_type(v) = 'OBJECT', false) AS ok,
             CASE WHEN json_type(v) = 'OBJECT' THEN v END AS value FROM r0),
p AS (SELECT "partition", "offset", NOT ok AS corrupt,
  CASE WHEN ok AND json_type(value, '$.oid') = 'VARCHAR' THEN json_extract_string(value, '$.oid') END AS oid,
  CASE WHEN ok AND json_type(value, '$.cid') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.cid') AS INTEGER) END AS cid,
  CASE WHEN ok AND json_type(value, '$.money') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(value, '$.money') AS DOUBLE) END AS money,
  CASE WHEN ok AND json_type(value, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(value, '$.longitude') AS DOUBLE) END AS longitude,
  CASE WHEN ok AND json_type(value, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(value, '$.latitude') AS DOUBLE) END AS latitude,
  CASE WHEN ok AND json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) END AS ts
  FROM r)
"""

LOCATED_ORDER_PARSE_SQL = _LOCATED + 'SELECT "partition", "offset", corrupt, oid, cid, money, longitude, latitude, ts FROM p'

# Grid cell size, in degrees, for the region box lookup.
REGION_CELL_DEGREES = 0.5


def _geo(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parse_located_orders(records(spark, folder, "located_orders")).where(~F.col("corrupt"))
    regions = read_table(spark, folder, "regions")
    return locate(parsed, "longitude", "latitude", regions, REGION_CELL_DEGREES)


def located_order_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed located orders with the province and city of the region box holding them."""
    return _geo(spark, folder).select("partition", "offset", "oid", "cid", "money", "province", "city")


_GEO = _LOCATED + """
, g AS (SELECT p.*, (SELECT {'province': b.province, 'city': b.city} FROM regions b
          WHERE b.lon_min <= p.longitude AND p.longitude < b.lon_max AND b.lat_min <= p.latitude AND p.latitude < b.lat_max
          ORDER BY b.region_id LIMIT 1) AS hit FROM p WHERE NOT corrupt)
"""

LOCATED_ORDER_GEO_SQL = _GEO + """
SELECT "partition", "offset", oid, cid, money, hit.province AS province, hit.city AS city FROM g
"""


def province_order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Located orders and money per (province, city), including the unlocated (null, null)."""
    return (_geo(spark, folder).groupBy("province", "city")
            .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("money"), F.lit(0.0)).alias("money")))


PROVINCE_ORDER_REVENUE_SQL = _GEO + """
SELECT hit.province AS province, hit.city AS city, count(*) AS orders, coalesce(sum(money), 0.0) AS money FROM g GROUP BY 1, 2
"""


def stamp_event_time_headers(df: DataFrame, field: str = "ts", header: str = "event_time") -> DataFrame:
    """Set header ``header`` to the JSON body's integer ``field`` as text, replacing any old value.

    The header is present with a null value when the body is not one JSON object
    or the field is absent or not an integer.  Other headers and the body stay.
    """
    ts = F.when(is_json_object(F.col("value")), F.from_json("value", f"{field} bigint")[field])
    kept = F.map_filter(F.coalesce(F.col("headers"), F.create_map().cast("map<string,string>")),
                        lambda k, v: k != header)
    stamped = F.map_concat(kept, F.create_map(F.lit(header), ts.cast("string")))
    return df.withColumn("headers", stamped)


def stamp_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Located-order records with the body's event time copied into their headers."""
    return stamp_event_time_headers(records(spark, folder, "located_orders")).select(
        "partition", "offset", "value", "headers")


STAMP_EVENT_TIME_SQL = f"""
WITH r0 AS (SELECT "partition", "offset", value, headers, CASE WHEN json_valid(value) THEN value END AS v
            FROM {_dedup('located_orders')}),
r AS (SELECT "partition", "offset", value, headers,
  CASE WHEN json_type(v) = 'OBJECT' AND json_type(v, '$.ts') IN ('BIGINT', 'UBIGINT')
       THEN CAST(TRY_CAST(json_extract_string(v, '$.ts') AS BIGINT) AS VARCHAR) END AS ts
  FROM r0)
SELECT "partition", "offset", value,
  map_from_entries(list_append(
    list_filter(map_entries(coalesce(headers, MAP {{}}::MAP(VARCHAR, VARCHAR))), lambda e: e.key <> 'event_time'),
    {{'key': 'event_time', 'value': ts}})) AS headers
FROM r
"""


def signup_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The tags array of every signup record as strings (null when absent or malformed)."""
    return records(spark, folder, "signups").select(
        "partition", "offset", json_string_array(F.col("value"), "tags").alias("tags"))


SIGNUP_TAGS_SQL = f"""
WITH r AS (SELECT "partition", "offset", CASE WHEN json_valid(value) THEN value END AS v FROM {_dedup('signups')})
SELECT "partition", "offset",
  CASE WHEN json_type(v) = 'OBJECT' AND json_type(v, '$.tags') = 'ARRAY'
       THEN list_transform(json_extract(v, '$.tags[*]'),
                           lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$')
                                          WHEN json_type(e) = 'NULL' THEN NULL ELSE CAST(e AS VARCHAR) END)
  END AS tags
FROM r
"""


def value_length_utf16(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's value length in UTF-16 code units, through the registered SQL function."""
    register_sql_functions(spark)
    return records(spark, folder).select("topic", "partition", "offset",
                                         F.expr("utf16_length(value)").alias("length"))


VALUE_LENGTH_UTF16_SQL = f"""
SELECT topic, "partition", "offset",
  CAST(coalesce(length(value) + length(regexp_replace(value, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')), 0) AS INTEGER) AS length
FROM {_ALL}
"""


# --- words topic ---------------------------------------------------------------------

def _words(spark: SparkSession, folder: str) -> DataFrame:
    return records(spark, folder, "words").select("partition", "offset", "value")


def word_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Frequencies of white-space separated tokens (exact, case-sensitive)."""
    return (lines.select(F.explode(whitespace_tokens(col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies over all lines of the words topic."""
    return word_counts(_words(spark, folder))


_TOKENS = f"""
WITH t AS (SELECT "partition", "offset", unnest(list_filter(regexp_split_to_array(value, '[ \\t\\n\\x0B\\f\\r]+'),
                                                        lambda x: x <> '')) AS word
           FROM {_dedup('words')})
"""

WORD_COUNT_SQL = _TOKENS + "SELECT word, count(*) AS count FROM t GROUP BY word"


def top_words(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words (count descending, then word by code point)."""
    from pyspark.sql import Window
    top = word_count(spark, folder).orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    # The ranking window only sees the n rows that survived the top-k.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc())))
    return ranked.select(F.col("rank").cast("int"), "word", "count")


TOP_WORDS_SQL = _TOKENS + """
SELECT CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT word, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, word ASC) AS rank FROM t GROUP BY word)
WHERE rank <= 100
"""


def numeric_even_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Even 64-bit integer tokens of the words topic, with their position in the line."""
    tokens = _words(spark, folder).select("partition", "offset",
                                          F.posexplode(whitespace_tokens("value")).alias("position", "token"))
    value = parse_long(F.col("token"))
    return (tokens.withColumn("value", value).where(F.col("value").isNotNull() & (F.col("value") % 2 == 0))
            .select("partition", "offset", F.col("position").cast("int"), "value"))


NUMERIC_EVEN_TOKENS_SQL = f"""
WITH t AS (SELECT "partition", "offset", list_filter(regexp_split_to_array(value, '[ \\t\\n\\x0B\\f\\r]+'), lambda x: x <> '') AS toks
           FROM {_dedup('words')}),
u AS (SELECT "partition", "offset", CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS token FROM t),
v AS (SELECT *, CASE WHEN regexp_matches(token, '^[+-]?[0-9]+$') THEN TRY_CAST(token AS BIGINT) END AS value FROM u)
SELECT "partition", "offset", position, value FROM v WHERE value IS NOT NULL AND value % 2 = 0
"""


def short_token_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with at least 8 tokens, none over 6 UTF-16 units, the first not starting with 'h'."""
    tokens = split_drop_trailing("value", f"{WS_CLASS}+")
    keep = ((F.size(tokens) >= 8)
            & F.forall(tokens, lambda t: utf16_length(t) <= 6)
            & ~F.try_element_at(tokens, F.lit(1)).startswith("h"))
    return _words(spark, folder).where(keep).select("partition", "offset", "value")


SHORT_TOKEN_LINES_SQL = f"""
WITH t AS (SELECT "partition", "offset", value,
  CASE WHEN NOT regexp_matches(value, '[ \\t\\n\\x0B\\f\\r]') THEN [value]
       WHEN regexp_replace(value, '[ \\t\\n\\x0B\\f\\r]+$', '') = '' THEN []::VARCHAR[]
       ELSE regexp_split_to_array(regexp_replace(value, '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]+') END AS toks
  FROM {_dedup('words')})
SELECT "partition", "offset", value FROM t
WHERE len(toks) >= 8
  AND len(list_filter(toks, lambda x: length(x) + length(regexp_replace(x, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) > 6)) = 0
  AND NOT starts_with(toks[1], 'h')
"""


def word_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per lower-cased token (split on white space and commas)."""
    tokens = F.filter(F.split(F.col("value"), f"(?:{WS_CLASS}|,)+", -1), lambda t: t != "")
    return (_words(spark, folder)
            .select("partition", "offset", F.posexplode(tokens).alias("position", "token"))
            .select("partition", "offset", F.col("position").cast("int"), F.lower("token").alias("token")))


WORD_TOKEN_ROWS_SQL = f"""
WITH t AS (SELECT "partition", "offset",
  list_filter(regexp_split_to_array(value, '[ \\t\\n\\x0B\\f\\r,]+'), lambda x: x <> '') AS toks FROM {_dedup('words')})
SELECT "partition", "offset", CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, lower(unnest(toks)) AS token
FROM t
"""
