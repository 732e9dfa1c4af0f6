"""Column expressions for change-data-capture (binlog JSON) messages.

A message is a JSON object with header keys (``isDdl``, ``table``, ``type``,
``database``) and ``data``, an array of row images. A row image is a JSON
object whose values are the row's columns, in table order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Header fields read from each message; every field is read as text, so a
#: JSON ``false`` reads as ``"false"``. ``data`` is null unless it is an array;
#: its elements stay raw JSON text.
ENVELOPE_SCHEMA = "isDdl: string, `table`: string, type: string, database: string, data: array<string>"

#: Integer text: optional spaces around an optional sign and digits.
_INT_TEXT = r"^ *[+-]?[0-9]+ *\z"


def parse_envelope(value: Column) -> Column:
    """Parse a message into the header struct; null unless the text is exactly one object.

    As the only element of an array the text is read to its end, so anything
    after the object makes it invalid.
    """
    elements = F.from_json(F.concat(F.lit("["), value, F.lit("]")), f"array<struct<{ENVELOPE_SCHEMA}>>")
    only = F.transform(F.array(elements), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))
    return F.get(only, F.lit(0))


def is_object(env: Column) -> Column:
    """True when the message text parsed as one JSON object."""
    return env.isNotNull()


def object_elements(value: Column) -> Column:
    """For each element of a message's ``data`` whether it is an object; null where that can't be read.

    Raw text doesn't tell an object from text that spells one. A variant keeps
    the JSON types; it refuses messages that repeat a key.
    """
    elements = F.try_variant_get(F.from_json(value, "data variant")["data"], "$", "array<variant>")
    return F.transform(elements, lambda x: F.try_variant_get(x, "$", "map<string,variant>").isNotNull())


def row_images(elements: Column, objects: Column) -> Column:
    """Array of ``struct(row_index, given, image)``: each element parsed as a map.

    ``row_index`` counts every element, nulls included; ``given`` is false for
    nulls; ``image`` keeps the object's keys in document order and is null for
    elements that are no objects.
    """
    return F.transform(
        elements,
        lambda x, i: F.struct(
            i.alias("row_index"),
            x.isNotNull().alias("given"),
            F.when(F.coalesce(F.get(objects, i), F.lit(True)), F.from_json(x, "map<string,string>")).alias("image"),
        ),
    )


def parse_int(text: Column) -> Column:
    """32-bit integer from integer text with optional spaces and sign, else null."""
    return F.when(text.rlike(_INT_TEXT), F.trim(text).try_cast("int"))


def render_values(values: Column) -> Column:
    """Each value's text followed by a comma (null written ``null``), concatenated."""
    return F.array_join(
        F.transform(values, lambda v: F.concat(F.coalesce(v, F.lit("null")), F.lit(","))), ""
    )
