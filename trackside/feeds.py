"""Feed specifications: the schema, key and formats that drive every operator.

Operators take a :class:`FeedSpec` instead of hard-coding one feed, so the same
flatten / key / latest-state / quality code runs over any nested JSON feed.
``TRAINS`` is the live train timetable preset.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Delay cause attached to a stop.
CAUSE = T.StructType([
    T.StructField("categoryCode", T.StringType()),
    T.StructField("detailedCategoryCode", T.StringType()),
    T.StructField("categoryCodeId", T.LongType()),
    T.StructField("detailedCategoryCodeId", T.LongType()),
])

# Ready-to-depart signal on the first departure of a run.
READY = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("timestamp", T.StringType()),
])

# One timetable row (a stop event): the declared stop fields, in order.
STOP = T.StructType([
    T.StructField("stationShortCode", T.StringType()),
    T.StructField("stationUICCode", T.LongType()),
    T.StructField("countryCode", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("trainStopping", T.BooleanType()),
    T.StructField("commercialStop", T.BooleanType()),
    T.StructField("commercialTrack", T.StringType()),
    T.StructField("cancelled", T.BooleanType()),
    T.StructField("scheduledTime", T.StringType()),
    T.StructField("liveEstimateTime", T.StringType()),
    T.StructField("estimateSource", T.StringType()),
    T.StructField("actualTime", T.StringType()),
    T.StructField("differenceInMinutes", T.LongType()),
    T.StructField("causes", T.ArrayType(CAUSE)),
    T.StructField("trainReady", READY),
])

# A train document: the declared train fields, in order, then its stops.
TRAIN = T.StructType([
    T.StructField("trainNumber", T.LongType()),
    T.StructField("departureDate", T.StringType()),
    T.StructField("operatorUICCode", T.LongType()),
    T.StructField("operatorShortCode", T.StringType()),
    T.StructField("trainType", T.StringType()),
    T.StructField("trainCategory", T.StringType()),
    T.StructField("commuterLineID", T.StringType()),
    T.StructField("runningCurrently", T.BooleanType()),
    T.StructField("cancelled", T.BooleanType()),
    T.StructField("version", T.LongType()),
    T.StructField("timetableType", T.StringType()),
    T.StructField("timetableAcceptanceDate", T.StringType()),
    T.StructField("timeTableRows", T.ArrayType(STOP)),
])

# Formats the feed promises: a plain ISO date and a UTC instant with milliseconds.
DATE_FORMAT = "yyyy-MM-dd"
DATE_REGEX = r"^\d{4}-\d{2}-\d{2}$"
UTC_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
# What the quality check accepts: the same instant with Z or an hour offset (+02, +0200).
OFFSET_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}(\d{2})?)$"
OFFSET_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


@dataclass(frozen=True)
class FeedSpec:
    """Everything an operator needs to know about one nested JSON feed."""

    document: T.StructType
    array_field: str
    renames: dict = field(default_factory=dict)
    key: tuple = ()
    required: tuple = ()
    date_columns: tuple = ()
    time_columns: tuple = ()
    time_column: str = "kafkaMessageTimestamp"
    text_column: str = "jsonValue"

    @property
    def element(self) -> T.StructType:
        return self.document[self.array_field].dataType.elementType

    @property
    def parent_fields(self) -> list:
        """Top-level fields other than the array, with renames applied."""
        return [self.renames.get(f.name, f.name) for f in self.document.fields
                if f.name != self.array_field]

    @property
    def element_fields(self) -> list:
        return [f.name for f in self.element.fields]

    @property
    def event_columns(self) -> list:
        """Public columns of a flattened event, in order."""
        return self.parent_fields + [self.time_column] + self.element_fields

    def narrowed(self, columns) -> "FeedSpec":
        """The same feed with the document schema cut down to ``columns``.

        Parsing then materialises only what a query reads; the array is kept
        (possibly with no element fields) so that row counts stay the same.
        """
        wanted = set(columns)
        parents = [f for f in self.document.fields
                   if f.name != self.array_field and (self.renames.get(f.name, f.name) in wanted)]
        elems = [f for f in self.element.fields if f.name in wanted]
        if not elems:
            elems = [self.element.fields[0]]
        doc = T.StructType(parents + [T.StructField(self.array_field, T.ArrayType(T.StructType(elems)))])
        return FeedSpec(doc, self.array_field, dict(self.renames), self.key, self.required,
                        self.date_columns, self.time_columns, self.time_column, self.text_column)


# The live train timetable feed.
TRAINS = FeedSpec(
    document=TRAIN,
    array_field="timeTableRows",
    renames={"cancelled": "trainCancelled"},
    key=("trainNumber", "stationShortCode", "scheduledTime", "type"),
    required=("trainNumber", "departureDate", "scheduledTime", "stationShortCode", "type"),
    date_columns=("departureDate",),
    time_columns=("scheduledTime", "actualTime", "liveEstimateTime"),
)

# Column layout of a message topic (the Kafka source's columns).
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
