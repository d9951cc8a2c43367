"""DuckDB statements that state independently what the jobs return.

They run over the feed's tables registered as views under their names
(``train_messages``, ``stations``, ``cause_codes``, ``events``, ...). Stop
events are rebuilt relationally: each declared field is taken from the JSON
only when its JSON type matches the declared type (as the Spark parser does),
text fields take the JSON text of any other value, and a message without stops
keeps one row. Times come out as UTC wall-clock timestamps.
"""

from __future__ import annotations

from trackside.feeds import TRAINS
from pyspark.sql import types as T


def _field(src: str, name: str, dtype) -> str:
    path = f"'$.{name}'"
    kind = f"json_type({src}, {path})"
    if isinstance(dtype, T.LongType):
        return f"CASE WHEN {kind} IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract({src}, {path}) AS BIGINT) END"
    if isinstance(dtype, T.BooleanType):
        return f"CASE WHEN {kind} = 'BOOLEAN' THEN CAST(json_extract({src}, {path}) AS BOOLEAN) END"
    return (f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string({src}, {path}) "
            f"WHEN {kind} = 'NULL' THEN NULL ELSE CAST(json_extract({src}, {path}) AS VARCHAR) END")


def _flat_fields(schema: T.StructType, src: str, renames: dict) -> str:
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType)):
            continue
        cols.append(f"{_field(src, f.name, f.dataType)} AS \"{renames.get(f.name, f.name)}\"")
    return ",\n       ".join(cols)


_TRAIN = T.StructType([f for f in TRAINS.document.fields if f.name != TRAINS.array_field])


def _struct(src: str, schema: T.StructType) -> str:
    return "struct_pack(" + ", ".join(f'"{f.name}" := {_field(src, f.name, f.dataType)}' for f in schema.fields) + ")"


_STOP = "stops[pos + 1]"
_CAUSE_TYPE = TRAINS.element["causes"].dataType.elementType
_READY_TYPE = TRAINS.element["trainReady"].dataType
# The nested stop fields: causes as a list of typed structs, trainReady as a typed struct.
_NESTED = (f"CASE WHEN json_type({_STOP}, '$.causes') = 'ARRAY' THEN list_transform("
           f"CAST(json_extract({_STOP}, '$.causes') AS JSON[]), lambda c: CASE WHEN json_type(c) = 'OBJECT' "
           f"THEN {_struct('c', _CAUSE_TYPE)} END) END AS causes, "
           f"CASE WHEN json_type({_STOP}, '$.trainReady') = 'OBJECT' "
           f"THEN {_struct(f'json_extract({_STOP}, ' + chr(39) + '$.trainReady' + chr(39) + ')', _READY_TYPE)} END "
           f"AS trainReady")

# Stop events with their topic position and a row id per stored message; causes stay JSON, trainReady is left out.
_STOP_EVENTS_TEMPLATE = f"""
WITH msg AS (
  SELECT row_number() OVER () AS mid, "partition" AS part, "offset" AS off,
         timezone('UTC', "timestamp") AS kafkaMessageTimestamp, try(decode(value)) AS txt
  FROM train_messages {{where}}
), doc AS (
  SELECT mid, part, off, kafkaMessageTimestamp,
         CASE WHEN json_valid(txt) THEN CASE WHEN json_type(CAST(txt AS JSON)) = 'OBJECT'
              THEN CAST(txt AS JSON) END END AS d
  FROM msg
), train AS (
  SELECT mid, part, off, kafkaMessageTimestamp,
       {_flat_fields(_TRAIN, 'd', TRAINS.renames)},
       CASE WHEN json_type(d, '$.{TRAINS.array_field}') = 'ARRAY'
            THEN CAST(json_extract(d, '$.{TRAINS.array_field}') AS JSON[]) END AS stops
  FROM doc
), exploded AS (
  SELECT *, unnest(CASE WHEN len(stops) > 0 THEN range(len(stops)) ELSE [NULL] END) AS pos
  FROM train
), events AS (
  SELECT mid, part, off, pos, kafkaMessageTimestamp,
       {", ".join(f'"{TRAINS.renames.get(f.name, f.name)}"' for f in _TRAIN.fields)},
       {_flat_fields(TRAINS.element, 'stops[pos + 1]', {})},
       CASE WHEN json_type(stops[pos + 1], '$.causes') = 'ARRAY'
            THEN CAST(json_extract(stops[pos + 1], '$.causes') AS JSON[]) END AS causes_json,
       {_NESTED}
  FROM exploded
)"""

STOP_EVENTS_CTE = _STOP_EVENTS_TEMPLATE.replace("{where}", "")

_STRICT_DATE = "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
_STRICT_TIME = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}Z') "
                "THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%gZ') END")
_TIME_OK = ("(regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}(Z|[+-]\\d{{2}}(\\d{{2}})?)') "
            "AND try_strptime(substr({c}, 1, 23), '%Y-%m-%dT%H:%M:%S.%g') IS NOT NULL)")


def strict_date(c: str) -> str:
    return _STRICT_DATE.format(c=c)


def strict_time(c: str) -> str:
    return _STRICT_TIME.format(c=c)


def date_error(c: str) -> str:
    return f"({c} IS NOT NULL AND {strict_date(c)} IS NULL)"


def time_error(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT {_TIME_OK.format(c=c)})"


_KEY = "sha1(concat_ws('_', CAST(trainNumber AS VARCHAR), stationShortCode, scheduledTime, type))"

# Stop events with trainTravelId, the latest per key, and the typed standard rows.
_CONVERT = f"""* REPLACE ({strict_date('departureDate')} AS departureDate,
                    {strict_time('scheduledTime')} AS scheduledTime,
                    {strict_time('actualTime')} AS actualTime,
                    {strict_time('liveEstimateTime')} AS liveEstimateTime)"""
_LATEST_ORDER = "ORDER BY kafkaMessageTimestamp DESC, part DESC, off DESC, pos DESC NULLS LAST"
_STANDARD_TAIL = f""", keyed AS (
  SELECT *, {_KEY} AS trainTravelId FROM events
), latest AS (
  SELECT * FROM keyed
  QUALIFY row_number() OVER (PARTITION BY trainTravelId {_LATEST_ORDER}) = 1
), std AS (
  SELECT {_CONVERT} FROM latest
), passed AS (
  SELECT * FROM std WHERE actualTime IS NOT NULL AND differenceInMinutes IS NOT NULL
)"""
STANDARD_CTE = STOP_EVENTS_CTE + _STANDARD_TAIL


def standard_cte(where: str) -> str:
    """The standard-rows CTE over the messages selected by a ``WHERE`` clause."""
    return _STOP_EVENTS_TEMPLATE.replace("{where}", where) + _STANDARD_TAIL


# Run order inside a (trainNumber, departureDate) run: scheduled time (unknown last),
# arrivals before departures, then trainTravelId.
_TYPE_RANK = "CASE WHEN type = 'ARRIVAL' THEN 0 WHEN type = 'DEPARTURE' THEN 1 ELSE 2 END"
_RUN_ORDER = f"scheduledTime ASC NULLS LAST, {_TYPE_RANK}, trainTravelId"
_RUN_KEY = f"{{'t': coalesce(epoch_us(scheduledTime), 9223372036854775807), 'k': {_TYPE_RANK}, 'id': trainTravelId}}"
_RUNS = "trainNumber IS NOT NULL AND departureDate IS NOT NULL"


def _sql(text: str) -> str:
    return " ".join(text.split())


ROW_COUNT_SQL = _sql(STOP_EVENTS_CTE + "\nSELECT CAST(count(*) AS BIGINT) AS total_train_travel_records FROM events")

MISSING_COUNTS_SQL = _sql(STOP_EVENTS_CTE + "\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS missing FROM events"
    for c in TRAINS.required))

DUPLICATE_KEYS_SQL = _sql(STOP_EVENTS_CTE + """
SELECT CAST(count(*) AS BIGINT) AS duplicate_records FROM (
  SELECT 1 FROM events GROUP BY trainNumber, stationShortCode, scheduledTime, type HAVING count(*) > 1)""")

SCHEDULED_TIME_ERRORS_SQL = _sql(STOP_EVENTS_CTE + f"""
SELECT CAST(count(*) FILTER (WHERE {time_error('scheduledTime')}) AS BIGINT) AS errors FROM events""")

DEPARTURE_DATE_ERRORS_SQL = _sql(STOP_EVENTS_CTE + f"""
SELECT CAST(count(*) FILTER (WHERE {date_error('departureDate')}) AS BIGINT) AS errors FROM events""")

_COUNTERS = f"""count(*) AS n,
  count(*) FILTER (WHERE trainNumber IS NULL) AS m1, count(*) FILTER (WHERE departureDate IS NULL) AS m2,
  count(*) FILTER (WHERE scheduledTime IS NULL) AS m3, count(*) FILTER (WHERE stationShortCode IS NULL) AS m4,
  count(*) FILTER (WHERE type IS NULL) AS m5,
  count(*) FILTER (WHERE {date_error('departureDate')}) AS de, count(*) FILTER (WHERE {time_error('scheduledTime')}) AS te"""
_TOTALS = """CAST(coalesce(sum(n), 0) AS BIGINT) AS total_train_travel_records,
  CAST(coalesce(sum(m1), 0) AS BIGINT) AS missing_trainNumber, CAST(coalesce(sum(m2), 0) AS BIGINT) AS missing_departureDate,
  CAST(coalesce(sum(m3), 0) AS BIGINT) AS missing_scheduledTime, CAST(coalesce(sum(m4), 0) AS BIGINT) AS missing_stationShortCode,
  CAST(coalesce(sum(m5), 0) AS BIGINT) AS missing_type, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_records,
  CAST(coalesce(sum(de), 0) AS BIGINT) AS departureTime_format_errors,
  CAST(coalesce(sum(te), 0) AS BIGINT) AS arrivalTime_format_errors"""

QUALITY_REPORT_SQL = _sql(STOP_EVENTS_CTE + f"""
SELECT {_TOTALS}, TIMESTAMP '2026-03-17 00:00:00' AS data_quality_generation_time
FROM (SELECT {_COUNTERS} FROM events GROUP BY trainNumber, stationShortCode, scheduledTime, type)""")

HOURLY_QUALITY_SQL = _sql(STOP_EVENTS_CTE + f"""
SELECT window_start, {_TOTALS}
FROM (SELECT date_trunc('hour', kafkaMessageTimestamp) AS window_start, {_COUNTERS}
      FROM events GROUP BY 1, trainNumber, stationShortCode, scheduledTime, type)
GROUP BY window_start""")

DEPARTURE_DATES_SQL = _sql(STOP_EVENTS_CTE + f"""
SELECT departureDate, {strict_date('departureDate')} AS parsed, CAST(count(*) AS BIGINT) AS stop_events
FROM events GROUP BY departureDate""")

STOP_TIMES_SQL = _sql(STOP_EVENTS_CTE + "\nSELECT column_name, raw, " + strict_time("raw") + """ AS parsed,
  CAST(count(*) AS BIGINT) AS stop_events FROM (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS raw FROM events WHERE \"{c}\" IS NOT NULL"
    for c in TRAINS.time_columns) + ") GROUP BY column_name, raw")

TRAVEL_IDS_SQL = _sql(STOP_EVENTS_CTE + f"""
SELECT CAST(part AS INTEGER) AS "partition", off AS "offset", CAST(pos AS INTEGER) AS position,
  concat_ws('_', CAST(trainNumber AS VARCHAR), stationShortCode, scheduledTime, type) AS key_text,
  {_KEY} AS trainTravelId FROM events""")

DELAY_BY_STATION_SQL = _sql(STANDARD_CTE + """
SELECT stationShortCode, type, CAST(count(*) AS BIGINT) AS stops, avg(differenceInMinutes) AS avg_delay_minutes,
  max(differenceInMinutes) AS max_delay_minutes
FROM passed WHERE stationShortCode IS NOT NULL AND type IS NOT NULL GROUP BY stationShortCode, type""")

PUNCTUALITY_SQL = _sql(STANDARD_CTE + """
SELECT operatorShortCode, departureDate, CAST(count(*) AS BIGINT) AS arrivals,
  CAST(count(*) FILTER (WHERE differenceInMinutes <= 3) AS BIGINT) AS on_time,
  count(*) FILTER (WHERE differenceInMinutes <= 3) / count(*) AS on_time_share
FROM passed WHERE type = 'ARRIVAL' AND operatorShortCode IS NOT NULL AND departureDate IS NOT NULL
GROUP BY operatorShortCode, departureDate""")

CANCELLATIONS_SQL = _sql(STANDARD_CTE + f"""
SELECT departureDate, trainCategory, CAST(count(*) AS BIGINT) AS runs,
  CAST(count(*) FILTER (WHERE run_cancelled) AS BIGINT) AS cancelled_runs,
  CAST(sum(r) AS BIGINT) AS "rows", CAST(sum(c) AS BIGINT) AS cancelled_rows
FROM (SELECT departureDate, trainCategory, trainNumber, count(*) AS r, count(*) FILTER (WHERE cancelled) AS c,
             bool_or(coalesce(trainCancelled, false)) AS run_cancelled
      FROM std WHERE {_RUNS} GROUP BY departureDate, trainCategory, trainNumber)
GROUP BY departureDate, trainCategory""")

STATION_HOURLY_SQL = _sql(STANDARD_CTE + """
SELECT stationShortCode, date_trunc('hour', scheduledTime) AS hour,
  CAST(count(*) FILTER (WHERE type = 'ARRIVAL') AS BIGINT) AS arrivals,
  CAST(count(*) FILTER (WHERE type = 'DEPARTURE') AS BIGINT) AS departures,
  CAST(count(*) FILTER (WHERE cancelled) AS BIGINT) AS cancelled
FROM std WHERE stationShortCode IS NOT NULL AND scheduledTime IS NOT NULL GROUP BY 1, 2""")

RUN_SUMMARY_SQL = _sql(STANDARD_CTE + f"""
SELECT trainNumber, departureDate, CAST(count(*) AS BIGINT) AS "rows", min(scheduledTime) AS first_scheduled,
  max(scheduledTime) AS last_scheduled,
  CAST(count(*) FILTER (WHERE actualTime IS NOT NULL AND differenceInMinutes IS NOT NULL) AS BIGINT) AS passed,
  max(differenceInMinutes) FILTER (WHERE actualTime IS NOT NULL AND differenceInMinutes IS NOT NULL) AS max_delay,
  arg_max(differenceInMinutes, {_RUN_KEY}) FILTER (WHERE actualTime IS NOT NULL AND differenceInMinutes IS NOT NULL)
    AS final_delay
FROM std WHERE {_RUNS} GROUP BY trainNumber, departureDate""")

DELAY_PROPAGATION_SQL = _sql(STANDARD_CTE + f"""
SELECT trainTravelId, trainNumber, departureDate, stationShortCode, type, scheduledTime, differenceInMinutes,
  differenceInMinutes - lag(differenceInMinutes) OVER (PARTITION BY trainNumber, departureDate ORDER BY {_RUN_ORDER})
    AS delay_change
FROM passed WHERE {_RUNS}""")

TOP_DELAYED_SQL = _sql(STANDARD_CTE + f"""
SELECT departureDate, CAST(rank AS INTEGER) AS rank, trainNumber, max_delay FROM (
  SELECT departureDate, trainNumber, max_delay,
         row_number() OVER (PARTITION BY departureDate ORDER BY max_delay DESC, trainNumber ASC) AS rank
  FROM (SELECT departureDate, trainNumber, max(differenceInMinutes) AS max_delay FROM passed WHERE {_RUNS}
        GROUP BY departureDate, trainNumber))
WHERE rank <= 10""")

TRAIN_POSITIONS_SQL = _sql(STANDARD_CTE + f"""
SELECT trainNumber, departureDate, last.stationShortCode AS stationShortCode, last.type AS type,
  last.actualTime AS actualTime, last.differenceInMinutes AS differenceInMinutes, last.o = run_end AS finished
FROM (SELECT trainNumber, departureDate,
        arg_max({{'o': {_RUN_KEY}, 'stationShortCode': stationShortCode, 'type': type, 'actualTime': actualTime,
                 'differenceInMinutes': differenceInMinutes}}, {_RUN_KEY})
          FILTER (WHERE actualTime IS NOT NULL AND differenceInMinutes IS NOT NULL) AS last,
        max({_RUN_KEY}) AS run_end
      FROM std WHERE {_RUNS} GROUP BY trainNumber, departureDate)
WHERE last IS NOT NULL""")

DWELL_TIMES_SQL = _sql(STANDARD_CTE + f"""
SELECT trainNumber, departureDate, stationShortCode, scheduledTime AS scheduled_arrival,
  CAST(floor(epoch(dep.s) - epoch(scheduledTime)) AS BIGINT) AS scheduled_dwell_seconds,
  CASE WHEN actualTime IS NOT NULL AND dep.a IS NOT NULL
       THEN CAST(floor(epoch(dep.a) - epoch(actualTime)) AS BIGINT) END AS actual_dwell_seconds
FROM (SELECT *, first_value(CASE WHEN type = 'DEPARTURE' THEN {{'s': scheduledTime, 'a': actualTime}} END IGNORE NULLS)
        OVER (PARTITION BY trainNumber, departureDate, stationShortCode ORDER BY {_RUN_ORDER}
              ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS dep
      FROM std WHERE {_RUNS} AND stationShortCode IS NOT NULL AND scheduledTime IS NOT NULL
        AND type IN ('ARRIVAL', 'DEPARTURE'))
WHERE type = 'ARRIVAL' AND dep IS NOT NULL""")

SEGMENT_TIMES_SQL = _sql(STANDARD_CTE + f"""
SELECT stationShortCode AS from_station, nxt.st AS to_station, CAST(count(*) AS BIGINT) AS segments,
  avg((epoch(nxt.s) - epoch(scheduledTime)) / 60.0) AS avg_scheduled_minutes,
  avg(CASE WHEN actualTime IS NOT NULL AND nxt.a IS NOT NULL THEN (epoch(nxt.a) - epoch(actualTime)) / 60.0 END)
    AS avg_actual_minutes
FROM (SELECT *, lead({{'t': type, 'st': stationShortCode, 's': scheduledTime, 'a': actualTime}})
        OVER (PARTITION BY trainNumber, departureDate ORDER BY {_RUN_ORDER}) AS nxt
      FROM std WHERE {_RUNS})
WHERE type = 'DEPARTURE' AND nxt.t = 'ARRIVAL' AND stationShortCode IS NOT NULL AND scheduledTime IS NOT NULL
  AND nxt.st IS NOT NULL AND nxt.s IS NOT NULL
GROUP BY 1, 2""")

DELAY_CONSISTENCY_SQL = _sql(STANDARD_CTE + f"""
SELECT DISTINCT trainTravelId, reason FROM (
  SELECT trainTravelId, 'difference_mismatch' AS reason FROM passed
  WHERE scheduledTime IS NOT NULL AND abs(differenceInMinutes - (epoch(actualTime) - epoch(scheduledTime)) / 60.0) > 1
  UNION ALL
  SELECT trainTravelId, 'time_goes_back' AS reason FROM (
    SELECT trainTravelId, actualTime,
           lag(actualTime) OVER (PARTITION BY trainNumber, departureDate ORDER BY {_RUN_ORDER}) AS prev
    FROM passed WHERE {_RUNS})
  WHERE actualTime < prev)""")

ANOMALOUS_DELAYS_SQL = _sql(STANDARD_CTE + """
SELECT trainTravelId, stationShortCode, differenceInMinutes, station_mean, station_std,
  (differenceInMinutes - station_mean) / station_std AS z
FROM passed JOIN (SELECT stationShortCode AS s, avg(differenceInMinutes) AS station_mean,
                         stddev_pop(differenceInMinutes) AS station_std, count(*) AS n
                  FROM passed WHERE stationShortCode IS NOT NULL GROUP BY 1) ON stationShortCode = s
WHERE n >= 30 AND station_std > 0 AND (differenceInMinutes - station_mean) / station_std > 3""")

STATION_DETAILS_SQL = _sql(STANDARD_CTE + """
SELECT trainTravelId, stationShortCode, stationUICCode, station_name, latitude, longitude,
  CASE WHEN station_uic_code IS NOT NULL AND stationShortCode IS NOT NULL
       THEN stationShortCode = station_short_code END AS code_matches
FROM std LEFT JOIN stations ON stationUICCode = station_uic_code""")

UNKNOWN_STATIONS_SQL = _sql(STOP_EVENTS_CTE + """
SELECT stationShortCode, CAST(count(*) AS BIGINT) AS stop_events, CAST(count(DISTINCT trainNumber) AS BIGINT) AS trains
FROM events WHERE stationShortCode IS NOT NULL
  AND stationShortCode NOT IN (SELECT station_short_code FROM stations WHERE station_short_code IS NOT NULL)
GROUP BY stationShortCode""")

KEY_COLLISIONS_SQL = _sql(STANDARD_CTE + """
SELECT trainTravelId, CAST(count(*) AS BIGINT) AS tuples, CAST(sum(n) AS BIGINT) AS stop_events FROM (
  SELECT trainTravelId, count(*) AS n FROM keyed
  GROUP BY trainTravelId, trainNumber, departureDate, stationShortCode, scheduledTime, type)
GROUP BY trainTravelId HAVING count(*) > 1""")

RESCHEDULED_SQL = _sql(STANDARD_CTE + """
, runs AS (
  SELECT * FROM keyed WHERE trainNumber IS NOT NULL AND departureDate IS NOT NULL
), last_msg AS (
  SELECT DISTINCT trainNumber, departureDate, first_value(part) OVER w AS lp, first_value(off) OVER w AS lo
  FROM runs WINDOW w AS (PARTITION BY trainNumber, departureDate ORDER BY kafkaMessageTimestamp DESC, part DESC, off DESC)
), in_last AS (
  SELECT DISTINCT r.trainNumber, r.departureDate, r.trainTravelId FROM runs r
  JOIN last_msg l ON r.trainNumber = l.trainNumber AND r.departureDate = l.departureDate AND r.part = l.lp AND r.off = l.lo
)
SELECT k.trainNumber, k.departureDate, k.trainTravelId, min(stationShortCode) AS stationShortCode, min(type) AS type,
  min(scheduledTime) AS scheduledTime
FROM runs k
WHERE stationShortCode IS NOT NULL AND scheduledTime IS NOT NULL AND type IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM in_last i WHERE i.trainNumber = k.trainNumber AND i.departureDate = k.departureDate
                  AND i.trainTravelId = k.trainTravelId)
GROUP BY 1, 2, 3""")

VERSION_REGRESSIONS_SQL = _sql(STOP_EVENTS_CTE + """
SELECT CAST(part AS INTEGER) AS "partition", off AS "offset", kafkaMessageTimestamp, trainNumber, departureDate, version,
  max_prior_version
FROM (SELECT *, max(version) OVER (PARTITION BY trainNumber, departureDate ORDER BY kafkaMessageTimestamp, part, off
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_version
      FROM (SELECT DISTINCT part, off, kafkaMessageTimestamp, trainNumber, departureDate, version FROM events
            WHERE trainNumber IS NOT NULL AND departureDate IS NOT NULL))
WHERE version IS NOT NULL AND version < max_prior_version""")

OFFSET_GAPS_SQL = _sql("""
SELECT "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM (SELECT "partition", "offset", lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT "partition", "offset" FROM train_messages))
WHERE "offset" > prev + 1""")

LATE_MESSAGES_SQL = _sql("""
SELECT "partition", "offset", timezone('UTC', ts) AS "timestamp",
  CAST(floor((epoch_us(prior) - epoch_us(ts)) / 1000000) AS BIGINT) AS lateness_seconds
FROM (SELECT "partition", "offset", ts, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM (SELECT "partition", "offset", max("timestamp") AS ts FROM train_messages GROUP BY 1, 2))
WHERE epoch_us(prior) - epoch_us(ts) > 600000000""")

DUPLICATE_MESSAGES_SQL = _sql("""
SELECT sha1(value) AS value_sha1, CAST(count(*) AS BIGINT) AS "rows",
  CAST(count(DISTINCT ("partition", "offset")) AS BIGINT) AS positions,
  timezone('UTC', min("timestamp")) AS first_time, timezone('UTC', max("timestamp")) AS last_time
FROM train_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1""")

TOPIC_SCAN_SQL = _sql("""
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM train_messages WHERE topic = 'live-trains'""")

DECODE_TOPIC_SQL = _sql("""
SELECT decode(value) AS jsonValue, timezone('UTC', "timestamp") AS kafkaMessageTimestamp FROM train_messages""")

COMPACTED_LANDING_SQL = _sql("""
SELECT DISTINCT decode(value) AS jsonValue, timezone('UTC', "timestamp") AS kafkaMessageTimestamp FROM train_messages""")

ROUND_TRIP_SQL = _sql("""SELECT key, value, timezone('UTC', "timestamp") AS "timestamp" FROM train_messages""")

QUARANTINE_SQL = _sql("""
SELECT CAST("partition" AS INTEGER) AS "partition", "offset", timezone('UTC', "timestamp") AS kafkaMessageTimestamp,
  decode(value) AS raw_value,
  CASE WHEN value IS NULL THEN 'null' WHEN octet_length(value) = 0 THEN 'empty'
       WHEN NOT json_valid(decode(value)) THEN 'invalid_json' ELSE 'not_object' END AS reason
FROM train_messages
WHERE value IS NULL OR octet_length(value) = 0 OR NOT json_valid(decode(value))
   OR json_type(CASE WHEN json_valid(decode(value)) THEN CAST(decode(value) AS JSON) END) <> 'OBJECT'""")

SAMPLE_DOCUMENT_SQL = _sql("""
SELECT CAST("partition" AS INTEGER) AS "partition", "offset", decode(value) AS document
FROM (SELECT DISTINCT "partition", "offset", value FROM train_messages
      WHERE value IS NOT NULL AND json_valid(decode(value))
        AND json_type(CASE WHEN json_valid(decode(value)) THEN CAST(decode(value) AS JSON) END) = 'OBJECT')
ORDER BY "partition", "offset" LIMIT 1""")

LATEST_EVENTS_SQL = _sql("""
SELECT user_id, event_type, event_id, ts,
  CASE WHEN json_valid(props) AND json_type(CAST(props AS JSON), '$.k') IN ('UBIGINT', 'BIGINT')
       THEN CAST(json_extract(CAST(props AS JSON), '$.k') AS BIGINT) END AS k
FROM events
QUALIFY row_number() OVER (PARTITION BY user_id, event_type ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST) = 1""")

_CAUSE_FIELDS = ", ".join(_field("c", f.name, f.dataType) + f' AS "{f.name}"' for f in TRAINS.element["causes"]
                          .dataType.elementType.fields)
_CAUSES = f"causes AS (SELECT std.*, {_CAUSE_FIELDS} FROM std, unnest(causes_json) AS u(c))"

DELAY_CAUSES_SQL = _sql(STANDARD_CTE + f""", {_CAUSES}
SELECT categoryCode, detailedCategoryCode, detailedCategoryCodeId, any_value(detailed_category_name) AS detailed_category_name,
  CAST(count(*) AS BIGINT) AS occurrences, CAST(coalesce(sum(differenceInMinutes), 0) AS BIGINT) AS delay_minutes
FROM causes LEFT JOIN cause_codes ON detailedCategoryCodeId = detailed_category_code_id
GROUP BY categoryCode, detailedCategoryCode, detailedCategoryCodeId""")

CAUSE_TREND_SQL = _sql(STANDARD_CTE + f""", {_CAUSES}, daily AS (
  SELECT categoryCode, departureDate, CAST(count(*) AS BIGINT) AS n FROM causes GROUP BY 1, 2
)
SELECT d.categoryCode, d.departureDate, d.n AS occurrences,
  CASE WHEN d.departureDate IS NOT NULL THEN coalesce(p.n, 0) END AS previous_day_occurrences
FROM daily d LEFT JOIN daily p ON d.categoryCode IS NOT DISTINCT FROM p.categoryCode AND p.departureDate = d.departureDate - 1""")

INVALID_CAUSES_SQL = _sql(STANDARD_CTE + f""", {_CAUSES}
SELECT reason, categoryCode, detailedCategoryCode, detailedCategoryCodeId, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT categoryCode, detailedCategoryCode, detailedCategoryCodeId,
        CASE WHEN detailedCategoryCodeId IS NULL THEN 'no_detail'
             WHEN detailed_category_code_id IS NULL THEN 'unknown'
             WHEN categoryCode IS DISTINCT FROM category_code
               OR detailedCategoryCode IS DISTINCT FROM detailed_category_code THEN 'code_mismatch'
             WHEN departureDate IS NOT NULL AND (departureDate < valid_from
               OR (valid_to IS NOT NULL AND departureDate > valid_to)) THEN 'not_valid_on_date' END AS reason
      FROM causes LEFT JOIN cause_codes ON detailedCategoryCodeId = detailed_category_code_id)
WHERE reason IS NOT NULL GROUP BY 1, 2, 3, 4""")

_TRACKED = ["trainCancelled", "cancelled", "commercialTrack", "liveEstimateTime", "estimateSource", "actualTime",
            "differenceInMinutes"]
_STATE = "{" + ", ".join(f"'{c}': \"{c}\"" for c in _TRACKED) + "}"

CHANGE_HISTORY_SQL = _sql(STANDARD_CTE + f"""
SELECT trainTravelId, kafkaMessageTimestamp AS valid_from,
  lead(kafkaMessageTimestamp) OVER (PARTITION BY trainTravelId ORDER BY kafkaMessageTimestamp, part, off, pos NULLS FIRST)
    AS valid_to,
  lead(kafkaMessageTimestamp) OVER (PARTITION BY trainTravelId ORDER BY kafkaMessageTimestamp, part, off, pos NULLS FIRST)
    IS NULL AS is_current,
  {", ".join(f'"{c}"' for c in _TRACKED)}
FROM (SELECT *, lag({_STATE}) OVER (PARTITION BY trainTravelId
                                    ORDER BY kafkaMessageTimestamp, part, off, pos NULLS FIRST) AS prev
      FROM keyed)
WHERE prev IS NULL OR prev IS DISTINCT FROM {_STATE}""")

ESTIMATE_ACCURACY_SQL = _sql(STANDARD_CTE + f"""
SELECT estimateSource,
  CASE WHEN lead_s / 60.0 < 15 THEN '0-15' WHEN lead_s / 60.0 < 30 THEN '15-30' WHEN lead_s / 60.0 < 60 THEN '30-60'
       ELSE '60+' END AS lead_bucket,
  CAST(count(*) AS BIGINT) AS estimates, avg(abs(err_s)) AS mean_abs_error_seconds, avg(err_s) AS mean_error_seconds
FROM (SELECT e.estimateSource, (epoch_us(e.est) - epoch_us(s.actualTime)) / 1e6 AS err_s,
             (epoch_us(s.actualTime) - epoch_us(e.kafkaMessageTimestamp)) / 1e6 AS lead_s
      FROM (SELECT DISTINCT ON (part, off, pos) trainTravelId, estimateSource, kafkaMessageTimestamp,
                   {strict_time('liveEstimateTime')} AS est FROM keyed) e
      JOIN std s ON e.trainTravelId = s.trainTravelId
      WHERE e.est IS NOT NULL AND s.actualTime IS NOT NULL)
GROUP BY 1, 2""")

REPORTING_LATENCY_SQL = _sql(STANDARD_CTE + f"""
SELECT operatorShortCode, CAST(count(*) AS BIGINT) AS reports, avg(lat) AS avg_latency_seconds,
  CAST(floor(max(lat)) AS BIGINT) AS max_latency_seconds
FROM (SELECT l.operatorShortCode,
             (epoch_us(f.first_seen) - epoch_us({strict_time('l.actualTime')})) / 1e6 AS lat
      FROM latest l LEFT JOIN (SELECT trainTravelId, actualTime, min(kafkaMessageTimestamp) AS first_seen
                               FROM keyed WHERE actualTime IS NOT NULL GROUP BY 1, 2) f
        ON l.trainTravelId = f.trainTravelId AND l.actualTime = f.actualTime
      WHERE l.actualTime IS NOT NULL)
GROUP BY operatorShortCode""")

_CLEAN_BODY = "regexp_replace(regexp_replace(body, '^\ufeff', ''), '^\\s+|\\s+$', '', 'g')"

FETCH_HEALTH_SQL = _sql(f"""
WITH s AS (SELECT DISTINCT ON (snapshot_id) * FROM api_snapshots),
c AS (SELECT CASE WHEN request_path = '/api/v2/live-trains' THEN 'all'
                  WHEN starts_with(request_path, '/api/v2/live-trains/station/') THEN 'station' ELSE 'other' END
               AS endpoint,
             CAST(timezone('UTC', requested_at) AS DATE) AS day, http_status = 200 AS ok, {_CLEAN_BODY} AS b
      FROM s),
d AS (SELECT endpoint, day, ok,
             CASE WHEN json_valid(b) AND ends_with(b, ']') AND json_type(CASE WHEN json_valid(b) THEN CAST(b AS JSON) END) = 'ARRAY'
                  THEN json_array_length(CASE WHEN json_valid(b) THEN CAST(b AS JSON) END) END AS n
      FROM c)
SELECT endpoint, day, CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failed,
  CAST(count(*) FILTER (WHERE ok AND n = 0) AS BIGINT) AS empty,
  CAST(count(*) FILTER (WHERE ok AND n IS NULL) AS BIGINT) AS broken,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS documents
FROM d GROUP BY endpoint, day""")

ERROR_SAMPLES_SQL = _sql(STOP_EVENTS_CTE + f"""
SELECT column_name, raw, occurrences,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY occurrences DESC, raw ASC) AS INTEGER) AS rank
FROM (SELECT column_name, raw, CAST(count(*) AS BIGINT) AS occurrences FROM (
        SELECT 'departureDate' AS column_name, departureDate AS raw FROM events WHERE {date_error('departureDate')}
        UNION ALL SELECT 'scheduledTime', scheduledTime FROM events WHERE {time_error('scheduledTime')}
        UNION ALL SELECT 'actualTime', actualTime FROM events WHERE {time_error('actualTime')}
        UNION ALL SELECT 'liveEstimateTime', liveEstimateTime FROM events WHERE {time_error('liveEstimateTime')})
      GROUP BY 1, 2)""")

_GRAPH = STOP_EVENTS_CTE + """, codes AS (
  SELECT mid, pos, stationShortCode AS code, lead(stationShortCode) OVER (PARTITION BY mid ORDER BY pos) AS nxt
  FROM events WHERE pos IS NOT NULL
), nodes AS (SELECT DISTINCT code AS node FROM codes WHERE code IS NOT NULL
), edges AS (
  SELECT DISTINCT least(code, nxt) AS a, greatest(code, nxt) AS b FROM codes
  WHERE code IS NOT NULL AND nxt IS NOT NULL AND code <> nxt
), links AS (SELECT a AS src, b AS dst FROM edges UNION ALL SELECT b, a FROM edges)"""

COMPONENTS_SQL = _sql("WITH RECURSIVE " + _GRAPH.strip()[len("WITH "):] + """, reach(node, comp) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT l.dst, r.comp FROM reach r JOIN links l ON l.src = r.node
)
SELECT node AS stationShortCode, min(comp) AS component FROM reach GROUP BY node""")

HOP_DISTANCE_SQL = _sql("WITH RECURSIVE " + _GRAPH.strip()[len("WITH "):] + """, origin AS (
  SELECT stationShortCode AS node FROM events WHERE stationShortCode IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1
), bfs(node, hops) AS (
  SELECT node, 0 FROM origin
  UNION
  SELECT l.dst, b.hops + 1 FROM bfs b JOIN links l ON l.src = b.node
  WHERE b.hops < (SELECT count(*) FROM nodes)
)
SELECT node AS stationShortCode, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY node""")

REPLAY_SIZES_SQL = _sql(STANDARD_CTE + """
SELECT 'landing' AS zone, CAST(2 * (SELECT count(*) FROM train_messages) AS BIGINT) AS "rows"
UNION ALL SELECT 'quality', CAST(2 AS BIGINT)
UNION ALL SELECT 'standard', CAST(count(DISTINCT trainTravelId) AS BIGINT) FROM keyed""")

_DECLARED_TRAIN = ", ".join(f"'{f.name}'" for f in TRAINS.document.fields)
_DECLARED_STOP = ", ".join(f"'{f.name}'" for f in TRAINS.element.fields)

UNDECLARED_FIELDS_SQL = _sql(STOP_EVENTS_CTE + f""", objs AS (
  SELECT DISTINCT part, off, d FROM doc WHERE d IS NOT NULL
), found AS (
  SELECT part, off, 'train' AS level, unnest(json_keys(d)) AS field_name FROM objs
  UNION ALL
  SELECT part, off, 'stop' AS level, unnest(json_keys(s)) AS field_name FROM (
    SELECT part, off, unnest(CAST(json_extract(d, '$.{TRAINS.array_field}') AS JSON[])) AS s FROM objs
    WHERE json_type(d, '$.{TRAINS.array_field}') = 'ARRAY')
  WHERE json_type(s) = 'OBJECT'
)
SELECT level, field_name, CAST(count(DISTINCT (part, off)) AS BIGINT) AS messages FROM found
WHERE (level = 'train' AND field_name NOT IN ({_DECLARED_TRAIN}))
   OR (level = 'stop' AND field_name NOT IN ({_DECLARED_STOP}))
GROUP BY level, field_name""")

DELAY_WINDOWS_SQL = _sql(STANDARD_CTE + """
SELECT stationShortCode, make_timestamp(CAST(floor(epoch_us(actualTime) / 900000000) * 900000000 AS BIGINT))
    AS window_start,
  CAST(count(*) AS BIGINT) AS passed, avg(differenceInMinutes) AS avg_delay_minutes
FROM passed WHERE stationShortCode IS NOT NULL GROUP BY 1, 2""")

DELAY_ALERTS_SQL = _sql(STOP_EVENTS_CTE + """, last_passed AS (
  SELECT * FROM events
  WHERE trainNumber IS NOT NULL AND departureDate IS NOT NULL AND actualTime IS NOT NULL AND differenceInMinutes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mid ORDER BY pos DESC) = 1
)
SELECT trainNumber, departureDate, kafkaMessageTimestamp AS raised_at, stationShortCode, differenceInMinutes AS delay_minutes
FROM last_passed WHERE differenceInMinutes >= 15
QUALIFY row_number() OVER (PARTITION BY trainNumber, departureDate ORDER BY kafkaMessageTimestamp, part, off) = 1""")

SESSIONS_SQL = _sql(STOP_EVENTS_CTE + """, m AS (
  SELECT DISTINCT part, off, kafkaMessageTimestamp AS ts, trainNumber FROM train WHERE trainNumber IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END
              AS new_session
  FROM m WINDOW w AS (PARTITION BY trainNumber ORDER BY ts)
)
SELECT trainNumber, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS messages
FROM (SELECT *, sum(new_session) OVER (PARTITION BY trainNumber ORDER BY ts, part, off
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM flagged)
GROUP BY trainNumber, sid""")

RUN_SIZES_SQL = _sql(STANDARD_CTE + """
SELECT m.trainNumber, m.departureDate, m.stop_events, CAST(coalesce(s.distinct_stops, 0) AS BIGINT) AS distinct_stops,
  m.revisions
FROM (SELECT trainNumber, departureDate, CAST(count(DISTINCT (part, off)) AS BIGINT) AS revisions,
             CAST(count(*) AS BIGINT) AS stop_events
      FROM keyed WHERE trainNumber IS NOT NULL AND departureDate IS NOT NULL GROUP BY 1, 2) m
LEFT JOIN (SELECT trainNumber, departureDate, count(DISTINCT trainTravelId) AS distinct_stops FROM keyed
           WHERE trainNumber IS NOT NULL AND departureDate IS NOT NULL AND stationShortCode IS NOT NULL
           GROUP BY 1, 2) s
  ON m.trainNumber = s.trainNumber AND m.departureDate = s.departureDate""")

OPERATOR_DELAY_SQL = _sql(STANDARD_CTE + """
SELECT operatorShortCode, departureDate, CAST(count(*) AS BIGINT) AS passed_stops,
  CAST(sum(greatest(differenceInMinutes, 0)) AS BIGINT) AS delay_minutes,
  CAST(count(*) FILTER (WHERE differenceInMinutes > 0) AS BIGINT) AS late_stops
FROM passed WHERE operatorShortCode IS NOT NULL AND departureDate IS NOT NULL GROUP BY 1, 2""")

_EVENT_COLS = ", ".join(f'"{c}"' for c in TRAINS.event_columns)
_STD_COLS = _EVENT_COLS + ', "trainTravelId"'
_FIRST_BATCH = "WHERE \"timestamp\" < TIMESTAMPTZ '2026-03-09 00:00:00+00'"

FLATTEN_SQL = _sql(STOP_EVENTS_CTE + f"\nSELECT {_EVENT_COLS} FROM events")

LATEST_EVENTS_PER_KEY_SQL = _sql(STANDARD_CTE + f"\nSELECT {_STD_COLS} FROM latest")

STANDARD_ROWS_SQL = _sql(STANDARD_CTE + f"\nSELECT {_STD_COLS} FROM std")

FIRST_BATCH_STANDARD_SQL = _sql(standard_cte(_FIRST_BATCH) + f"\nSELECT {_STD_COLS} FROM std")

STALE_MERGE_SQL = _sql(STOP_EVENTS_CTE + f""", keyed AS (
  SELECT *, {_KEY} AS trainTravelId,
         kafkaMessageTimestamp < TIMESTAMP '2026-03-09 00:00:00' AS first_batch FROM events
), latest AS (
  SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY trainTravelId, first_batch {_LATEST_ORDER}) = 1
), std AS (
  SELECT {_CONVERT} FROM latest
)
SELECT {_STD_COLS} FROM std WHERE first_batch
UNION ALL
SELECT {_STD_COLS} FROM std s WHERE NOT first_batch
  AND NOT EXISTS (SELECT 1 FROM std f WHERE f.first_batch AND f.trainTravelId = s.trainTravelId)""")

PARTITIONED_STANDARD_SQL = _sql(STANDARD_CTE + f"""
SELECT {_STD_COLS}, CAST(scheduledTime AS DATE) AS scheduled_date FROM std""")

_PROFILE_CHECKS = {"departureDate": date_error, "scheduledTime": time_error, "actualTime": time_error,
                   "liveEstimateTime": time_error}

COLUMN_PROFILE_SQL = _sql(STOP_EVENTS_CTE + "\n" + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS "rows",
      CAST(count(*) FILTER (WHERE "{c}" IS NULL) AS BIGINT) AS nulls,
      CAST(count(DISTINCT "{c}") AS BIGINT) AS distinct_values,
      {f'CAST(count(*) FILTER (WHERE {_PROFILE_CHECKS[c](chr(34) + c + chr(34))}) AS BIGINT)'
       if c in _PROFILE_CHECKS else 'CAST(NULL AS BIGINT)'} AS format_errors FROM events"""
    for c in TRAINS.event_columns))


def _report_over(where: str, run_time: str) -> str:
    return (_STOP_EVENTS_TEMPLATE.replace("{where}", where) + f"""
SELECT {_TOTALS}, TIMESTAMP '{run_time}' AS data_quality_generation_time
FROM (SELECT {_COUNTERS} FROM events GROUP BY trainNumber, stationShortCode, scheduledTime, type)""")


QUALITY_HISTORY_SQL = _sql(
    "SELECT * FROM (" + _report_over(_FIRST_BATCH, "2026-03-09 00:00:00") + ") UNION ALL SELECT * FROM ("
    + _report_over("WHERE \"timestamp\" >= TIMESTAMPTZ '2026-03-09 00:00:00+00'", "2026-03-17 00:00:00") + ")")


def _typed_struct(src: str, schema: T.StructType, depth: int = 0) -> str:
    """A DuckDB struct of ``schema`` read from JSON ``src`` with the same per-field typing, nested included."""
    parts = []
    for f in schema.fields:
        path = f"'$.{f.name}'"
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
            var = f"e{depth}"
            inner = _typed_struct(var, f.dataType.elementType, depth + 1)
            expr = (f"CASE WHEN json_type({src}, {path}) = 'ARRAY' THEN list_transform("
                    f"CAST(json_extract({src}, {path}) AS JSON[]), lambda {var}: "
                    f"CASE WHEN json_type({var}) = 'OBJECT' THEN {inner} END) END")
        elif isinstance(f.dataType, T.StructType):
            inner = _typed_struct(f"json_extract({src}, {path})", f.dataType, depth + 1)
            expr = f"CASE WHEN json_type({src}, {path}) = 'OBJECT' THEN {inner} END"
        else:
            expr = _field(src, f.name, f.dataType)
        parts.append(f'"{f.name}" := {expr}')
    return "struct_pack(" + ", ".join(parts) + ")"


ENCODED_DOCUMENTS_SQL = _sql(f"""
WITH msg AS (SELECT "partition" AS part, "offset" AS off, try(decode(value)) AS txt FROM train_messages),
doc AS (SELECT part, off, CAST(txt AS JSON) AS d FROM msg
        WHERE json_valid(txt) AND json_type(CASE WHEN json_valid(txt) THEN CAST(txt AS JSON) END) = 'OBJECT')
SELECT CAST(part AS INTEGER) AS "partition", off AS "offset",
  encode(CAST(to_json({_typed_struct('d', TRAINS.document)}) AS VARCHAR)) AS value
FROM doc""")

TRACK_CONFLICTS_SQL = _sql(STANDARD_CTE + f""", stays AS (
  SELECT *, first_value(CASE WHEN type = 'DEPARTURE' THEN scheduledTime END IGNORE NULLS)
         OVER (PARTITION BY trainNumber, departureDate, stationShortCode ORDER BY {_RUN_ORDER}
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS leaves
  FROM std WHERE {_RUNS} AND stationShortCode IS NOT NULL AND scheduledTime IS NOT NULL AND type IN ('ARRIVAL', 'DEPARTURE')
    AND cancelled IS DISTINCT FROM true AND trainTravelId NOT IN (SELECT trainTravelId FROM ({RESCHEDULED_SQL}))
), s AS (SELECT * FROM stays WHERE type = 'ARRIVAL' AND leaves IS NOT NULL AND commercialTrack <> '')
SELECT a.stationShortCode, a.commercialTrack, a.trainNumber AS train_a, a.departureDate AS date_a, a.scheduledTime AS arrival_a,
  b.trainNumber AS train_b, b.departureDate AS date_b, b.scheduledTime AS arrival_b,
  greatest(a.scheduledTime, b.scheduledTime) AS conflict_start, least(a.leaves, b.leaves) AS conflict_end
FROM s a JOIN s b ON a.stationShortCode = b.stationShortCode AND a.commercialTrack = b.commercialTrack
  AND (a.trainNumber < b.trainNumber OR (a.trainNumber = b.trainNumber AND a.departureDate < b.departureDate))
  AND a.scheduledTime <= b.leaves AND b.scheduledTime <= a.leaves""")

KNOCK_ON_SQL = _sql(STANDARD_CTE + f""", late AS (
  SELECT * FROM passed WHERE {_RUNS} AND stationShortCode IS NOT NULL AND differenceInMinutes > 3
)
SELECT a.trainTravelId AS arrival_id, d.trainTravelId AS departure_id, a.stationShortCode, a.differenceInMinutes AS arrival_delay,
  d.differenceInMinutes AS departure_delay, CAST(floor((epoch_us(d.actualTime) - epoch_us(a.actualTime)) / 1000000) AS BIGINT) AS gap_seconds
FROM late a JOIN late d ON a.stationShortCode = d.stationShortCode AND a.type = 'ARRIVAL' AND d.type = 'DEPARTURE'
  AND (a.trainNumber <> d.trainNumber OR a.departureDate <> d.departureDate)
  AND d.actualTime BETWEEN a.actualTime AND a.actualTime + INTERVAL 10 MINUTE""")

ESTIMATES_BEFORE_SQL = _sql(STANDARD_CTE + f"""
SELECT trainTravelId, lead_minutes, told_at, estimate, (epoch_us(estimate) - epoch_us(actual)) / 1000000.0 AS error_seconds
FROM (SELECT k.trainTravelId, CAST(l.m AS INTEGER) AS lead_minutes, k.kafkaMessageTimestamp AS told_at, s.actualTime AS actual,
             {strict_time('k.liveEstimateTime')} AS estimate
      FROM std s JOIN keyed k ON k.trainTravelId = s.trainTravelId CROSS JOIN (VALUES (15), (30), (60)) l(m)
      WHERE s.type = 'ARRIVAL' AND s.actualTime IS NOT NULL AND k.kafkaMessageTimestamp <= s.actualTime - to_minutes(l.m)
      QUALIFY row_number() OVER (PARTITION BY k.trainTravelId, l.m
                                 ORDER BY k.kafkaMessageTimestamp DESC, k.part DESC, k.off DESC, k.pos DESC NULLS LAST) = 1)""")

DEPARTURE_BOARD_SQL = _sql(STOP_EVENTS_CTE + f""", last AS (
  SELECT *, first_value(stationShortCode) OVER (PARTITION BY mid ORDER BY pos DESC) AS destination FROM events
  WHERE kafkaMessageTimestamp <= TIMESTAMP '2026-03-09 06:00:00' AND {_RUNS}
  QUALIFY mid = first_value(mid) OVER (PARTITION BY trainNumber, departureDate ORDER BY kafkaMessageTimestamp DESC, part DESC, off DESC, mid)
), timed AS (
  SELECT *, {strict_time('scheduledTime')} AS sched, coalesce({strict_time('liveEstimateTime')}, {strict_time('scheduledTime')}) AS expected FROM last
)
SELECT trainNumber, departureDate, CAST(pos AS INTEGER) AS position, stationShortCode, station_name, sched AS scheduledTime,
  expected AS expected_time, commercialTrack, destination, coalesce(cancelled, false) OR coalesce(trainCancelled, false) AS cancelled
FROM timed LEFT JOIN stations ON station_uic_code = stationUICCode
WHERE type = 'DEPARTURE' AND trainStopping AND actualTime IS NULL AND stationShortCode IS NOT NULL
  AND expected >= TIMESTAMP '2026-03-09 06:00:00'""")

TIMETABLE_EDITS_SQL = _sql(STOP_EVENTS_CTE + f""", latest AS (
  SELECT * FROM events WHERE {_RUNS} AND version IS NOT NULL
  QUALIFY mid = first_value(mid) OVER (PARTITION BY trainNumber, departureDate, version
                                       ORDER BY kafkaMessageTimestamp DESC, part DESC, off DESC, mid)
), versions AS (
  SELECT *, lag(version) OVER (PARTITION BY trainNumber, departureDate ORDER BY version) AS lower
  FROM (SELECT DISTINCT trainNumber, departureDate, version FROM latest)
), stops AS (
  SELECT *, row_number() OVER (PARTITION BY mid, stationShortCode, type ORDER BY pos) AS occurrence FROM latest WHERE pos IS NOT NULL
), old AS (
  SELECT v.trainNumber AS n, v.departureDate AS d, v.version AS v, s.* FROM versions v
  JOIN stops s ON s.trainNumber = v.trainNumber AND s.departureDate = v.departureDate AND s.version = v.lower
), new AS (
  SELECT v.trainNumber AS n, v.departureDate AS d, v.version AS v, s.* FROM versions v
  JOIN stops s ON s.trainNumber = v.trainNumber AND s.departureDate = v.departureDate AND s.version = v.version AND v.lower IS NOT NULL
)
SELECT coalesce(o.n, w.n) AS trainNumber, coalesce(o.d, w.d) AS departureDate, coalesce(o.v, w.v) AS version,
  coalesce(o.stationShortCode, w.stationShortCode) AS stationShortCode, coalesce(o.type, w.type) AS type,
  CAST(coalesce(o.occurrence, w.occurrence) AS INTEGER) AS occurrence,
  CASE WHEN o.n IS NULL THEN 'added' WHEN w.n IS NULL THEN 'dropped' ELSE 'moved' END AS edit,
  o.scheduledTime AS old_time, w.scheduledTime AS new_time
FROM old o FULL JOIN new w ON o.n = w.n AND o.d = w.d AND o.v = w.v AND o.occurrence = w.occurrence
  AND o.stationShortCode IS NOT DISTINCT FROM w.stationShortCode AND o.type IS NOT DISTINCT FROM w.type
WHERE o.n IS NULL OR w.n IS NULL OR o.scheduledTime IS DISTINCT FROM w.scheduledTime""")

CHANGE_POINTS_SQL = _sql(STANDARD_CTE + """, x AS (
  SELECT stationShortCode, actualTime, differenceInMinutes AS x, count(*) OVER st AS n, sum(differenceInMinutes) OVER st AS total,
         stddev_pop(differenceInMinutes) OVER st AS s, row_number() OVER o - 1 AS k, sum(differenceInMinutes) OVER o - differenceInMinutes AS p
  FROM passed WHERE stationShortCode IS NOT NULL
  WINDOW st AS (PARTITION BY stationShortCode), o AS (PARTITION BY stationShortCode ORDER BY actualTime, trainTravelId)
)
SELECT stationShortCode, CAST(n AS BIGINT) AS "rows", actualTime AS changed_at, p / k AS mean_before, (total - p) / (n - k) AS mean_after,
  abs(n * p - k * total) / (n * s * sqrt(n)) AS strength
FROM x WHERE n >= 30 AND s > 0 AND k > 0
QUALIFY row_number() OVER (PARTITION BY stationShortCode ORDER BY abs(n * p - k * total) DESC, k) = 1""")

CRITICAL_LINKS_SQL = _sql("WITH RECURSIVE " + _GRAPH.strip()[len("WITH "):] + """, edge AS (
  SELECT src AS a, dst AS b FROM links WHERE src < dst
), without(a, b, node) AS (
  SELECT a, b, a FROM edge
  UNION
  SELECT w.a, w.b, l.dst FROM without w JOIN links l ON l.src = w.node
  WHERE NOT (least(l.src, l.dst) = w.a AND greatest(l.src, l.dst) = w.b)
), other(a, b, node) AS (
  SELECT a, b, b FROM edge
  UNION
  SELECT w.a, w.b, l.dst FROM other w JOIN links l ON l.src = w.node
  WHERE NOT (least(l.src, l.dst) = w.a AND greatest(l.src, l.dst) = w.b)
)
SELECT a AS station_a, b AS station_b, least(x.n, y.n) AS cut_off
FROM (SELECT a, b, count(*) AS n, bool_or(node = b) AS joined FROM without GROUP BY a, b) x
JOIN (SELECT a, b, count(*) AS n FROM other GROUP BY a, b) y USING (a, b) WHERE NOT joined""")

SILENT_TRAINS_SQL = _sql(STOP_EVENTS_CTE + f""", m AS (
  SELECT DISTINCT trainNumber, departureDate, part, off, kafkaMessageTimestamp AS t, runningCurrently,
         first_value(CASE WHEN actualTime IS NOT NULL THEN {{'code': stationShortCode}} END IGNORE NULLS)
           OVER (PARTITION BY mid ORDER BY pos DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING).code AS last_station
  FROM events WHERE {_RUNS}
), n AS (SELECT *, lead(t) OVER (PARTITION BY trainNumber, departureDate ORDER BY t, part, off) AS resumed_at FROM m)
SELECT trainNumber, departureDate, t AS silent_since, last_station, resumed_at FROM n
WHERE runningCurrently AND coalesce(resumed_at, (SELECT max(kafkaMessageTimestamp) FROM msg)) > t + INTERVAL 30 MINUTE""")

# The standard table from the saved responses alone: each complete array's elements are the messages.
SNAPSHOT_STANDARD_SQL = _sql(_STOP_EVENTS_TEMPLATE.replace("""
  SELECT row_number() OVER () AS mid, "partition" AS part, "offset" AS off,
         timezone('UTC', "timestamp") AS kafkaMessageTimestamp, try(decode(value)) AS txt
  FROM train_messages {where}
""", """
  SELECT row_number() OVER () AS mid, snapshot_id AS part, p AS off, timezone('UTC', requested_at) AS kafkaMessageTimestamp,
         CAST(list_extract(docs, p + 1) AS VARCHAR) AS txt
  FROM (SELECT *, unnest(range(len(docs))) AS p FROM (
    SELECT snapshot_id, requested_at, CASE WHEN json_type(CAST(body AS JSON)) = 'ARRAY' THEN CAST(body AS JSON[]) END AS docs
    FROM (SELECT DISTINCT snapshot_id, requested_at, trim(ltrim(body, chr(65279)), chr(32) || chr(9) || chr(10) || chr(13)) AS body FROM api_snapshots)
    WHERE json_valid(body)))
""") + _STANDARD_TAIL + f"\nSELECT {_STD_COLS} FROM std")
