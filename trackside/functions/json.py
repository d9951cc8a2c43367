"""Parsing JSON documents against a declared schema.

Spark's parser also returns something for a text that is cut off or followed by more. To tell
one complete value from these, a text is parsed as the first element of an array whose second
element is an end mark: only a single value leaves the mark in second place.

A document is parsed once into a column, next to a flag saying whether the text
was one complete JSON object; fields are then read from that column and are
null unless the flag is set. Keeping the parse in its own column matters for
speed: it is referenced several times, so Catalyst keeps it as one evaluation
instead of splitting it into one pruned parse per field read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

END = "_end"
END_MARK = "end of document 5f0c1d7e"


def is_complete_json(text: Column) -> Column:
    """Whether a text is exactly one JSON value; null, blank, cut off or followed by anything else is not.

    (``json_array_length`` would be shorter, but does not return for some cut-off texts.)
    """
    array = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')), "array<string>")
    return F.coalesce((F.size(array) == 2) & (F.get(array, 1) == END_MARK), F.lit(False))


def is_json_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object (a repeated field name is allowed)."""
    return is_complete_json(text) & F.coalesce(text.rlike(r"^\s*\{"), F.lit(False))


def is_json_array(text: Column) -> Column:
    """Whether a text is exactly one JSON array."""
    return is_complete_json(text) & F.coalesce(text.rlike(r"^\s*\["), F.lit(False))


def with_document(df: DataFrame, text: Column, schema: T.StructType, name: str = "_doc") -> DataFrame:
    """Add the parsed text ``name`` and the flag ``<name>_ok``; read them through :func:`field` and :func:`document`.

    Names match exactly; undeclared fields are ignored and a field of the wrong
    type is null on its own. A text that is not exactly one JSON object is not
    valid: every field read is null, never a partly read value. Filter ``df`` by its other columns first: later
    filters apply to parsed rows.
    """
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{END}":"{END_MARK}"}}]'))
    # Spark moves filters below a projection by repeating its expressions, here one parse per field they read. It
    # leaves those alone whose value may depend on the partition, which this condition, always true, pretends.
    marked = F.when(F.spark_partition_id() >= 0, marked)
    parsed = F.from_json(marked, T.ArrayType(T.StructType([*schema.fields, T.StructField(END, T.StringType())])))
    whole = (F.size(name) == 2) & (F.get(name, 1)[END] == END_MARK) & F.get(name, 0).isNotNull()
    return df.withColumn(name, parsed).withColumn(f"{name}_ok", F.coalesce(whole, F.lit(False)))


def field(name: str, field_name: str) -> Column:
    """A field of a document added by :func:`with_document` (null unless the document is valid)."""
    return F.when(F.col(f"{name}_ok"), F.get(name, 0)[field_name])


def document(name: str, schema: T.StructType) -> Column:
    """The whole document as a struct of the schema's fields, all null when not valid."""
    return F.struct(*[field(name, f.name).alias(f.name) for f in schema.fields])
