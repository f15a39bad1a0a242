"""Strictly typed extraction of JSON fields, JVM-side.

``from_json`` coerces freely (a number read into a string field comes back as
its text), which would hide type faults the data checks must count. Instead a
message is parsed once into a VARIANT, whose fields are read in one pass, and
each field is taken only when its JSON type fits the declared kind:

* ``text``    - a JSON string, kept exactly (case, blanks, Unicode);
* ``integer`` - an integer literal (no fraction, no exponent, not quoted);
* ``number``  - any JSON number;
* ``boolean`` - ``true`` or ``false``.

Missing fields, JSON null and any other type give SQL null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space around a document.
_JSON_BLANKS = " \t\n\r"

# ISO-8601 UTC instant accepted as an event time: date, 'T', time, an optional
# fraction of 1-6 digits, then 'Z'.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z\z"

FIELD_KINDS = ("text", "integer", "number", "boolean")

_SPARK_TYPE = {"number": "double", "boolean": "boolean"}


def parse_json(text: Column) -> Column:
    """VARIANT of JSON ``text``; null when the text is not valid JSON."""
    return F.try_parse_json(text)


def is_json_object(text: Column, doc: Column) -> Column:
    """True when ``text`` is exactly one JSON object (``doc`` is its parse).

    Rejects null, empty or truncated text, other JSON values (arrays, scalars),
    a leading byte-order mark, and trailing text after the object.
    """
    trimmed = F.btrim(text, F.lit(_JSON_BLANKS))
    shaped = trimmed.startswith("{") & trimmed.endswith("}")
    # A document that parses and whose first character is '{' is an object,
    # so no schema of the parsed value is needed.
    return F.coalesce(shaped & doc.isNotNull() & _single_value(text), F.lit(False))


def _single_value(text: Column) -> Column:
    """True when ``text`` holds one JSON value and nothing after it.

    JSON parsers stop at the end of the first value and ignore what follows
    (``{..}{..}`` parses). Wrapped as ``[text]`` and ``[text,0]``, a single
    value gives arrays of 1 and 2 elements; text after the first value either
    breaks the array, adds elements, or closes the wrapper early, which makes
    the second count 1.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return (one == 1) & (two == 2)


def json_fields(doc: Column, kinds: dict[str, str]) -> Column:
    """The fields of object VARIANT ``doc`` named in ``kinds`` as a struct, read
    in one pass for ``json_value``: each path into a VARIANT would search its
    fields again. Text comes as BINARY, to which only JSON strings convert, and
    the other kinds as VARIANT."""
    for kind in kinds.values():
        if kind not in FIELD_KINDS:
            raise ValueError(f"unknown field kind {kind!r}")
    types = ", ".join(f"`{name}`: {'binary' if kind == 'text' else 'variant'}" for name, kind in kinds.items())
    return F.try_variant_get(doc, "$", f"struct<{types}>")


def json_value(field: Column, kind: str, spark_type: str | None = None) -> Column:
    """A field of ``json_fields`` if its JSON type matches its ``kind``."""
    if kind == "text":
        return field.cast("string")
    # parse_json stores integer literals as BIGINT; overflowing the target type
    # yields null through try_variant_get.
    names = {"boolean": ["BOOLEAN"], "integer": ["BIGINT"], "number": ["BIGINT", "DECIMAL", "DOUBLE", "FLOAT"]}[kind]
    ok = F.substring_index(F.schema_of_variant(field), "(", 1).isin(names)
    return F.when(ok, F.try_variant_get(field, "$", spark_type or _SPARK_TYPE.get(kind, "bigint")))


def variant_text(field: Column) -> Column:
    """The text of a VARIANT that is a JSON string, else null."""
    return F.try_variant_get(field, "$", "binary").cast("string")


def iso_utc_timestamp(text: Column) -> Column:
    """Timestamp of ISO-8601 text ending in ``Z`` (see ``ISO_UTC_PATTERN``),
    read as UTC; null for every other form or an impossible date."""
    return F.when(text.rlike(ISO_UTC_PATTERN), text.try_cast("timestamp"))
