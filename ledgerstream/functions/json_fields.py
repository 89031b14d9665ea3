"""Lenient JSON field access, as Column expressions on the VARIANT type.

Transfer records are JSON text whose readers look fields up by exact name and
coerce them without validation. These helpers reproduce that behaviour with
built-in functions, so decoding stays inside whole-stage code generation:

- a missing field is SQL NULL, while a field holding JSON null is a variant
  null (``is_variant_null``);
- text coercion turns a string into itself, a number or boolean into its JSON
  text, JSON null into the text ``null`` and an object or array into ``''``;
- integer coercion keeps integers, truncates fractions toward zero, reads
  numeric text the same way, maps ``true``/``false`` to 1/0 and anything else
  (null, other text, ISO dates, arrays, objects) to 0.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_END = uuid.uuid4().hex


def parse(value: Column) -> Column:
    """Parse JSON text into a VARIANT array of its value and an end mark; NULL when it is not valid JSON.

    The parser stops at the end of the first value and accepts anything after it.
    Inside an array that goes on, trailing text breaks the array or moves the mark,
    which ``document`` checks. The mark is random, so no text can bring its own.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_END}"]')))


def document(parsed: Column) -> Column:
    """The VARIANT of a text parsed by ``parse``; NULL when more than one value was in it."""
    item = lambda i, kind: F.try_variant_get(parsed, f"$[{i}]", kind)
    return F.when((item(1, "string") == _END) & item(2, "variant").isNull(), item(0, "variant"))


def field(variant: Column, name: str) -> Column:
    """Look a top-level field up by exact, case-sensitive name.

    Returns a VARIANT, SQL NULL when the field is missing or the document is
    not an object.
    """
    return F.try_variant_get(variant, f"$['{name}']", "variant")


def looks_like_object(text: Column) -> Column:
    """True when JSON text that parsed successfully is an object."""
    return text.rlike(r"^\s*\{")


def as_text(value: Column, text: Column | None = None) -> Column:
    """Coerce a VARIANT field to text the lenient way (see module notes).

    ``text`` may pass ``try_variant_get(value, '$', 'string')`` computed
    once beforehand.
    """
    s = F.try_variant_get(value, "$", "string") if text is None else text
    nested = F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)")
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(F.is_variant_null(value), F.lit("null"))
            .when((F.substring(s, 1, 1).isin("{", "[")) & nested, F.lit(""))
            .otherwise(s))


def as_long(value: Column) -> Column:
    """Coerce a VARIANT field to a 64-bit integer the lenient way.

    A missing field also gives 0; callers that must tell missing from
    present check ``value.isNull()`` first.
    """
    text = F.trim(F.try_variant_get(value, "$", "string"))
    number = F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"),
                    text.try_cast("decimal(38,18)").try_cast("bigint"))
    other = F.coalesce(F.try_variant_get(value, "$", "bigint"),
                       F.try_variant_get(value, "$", "double").try_cast("bigint"))
    return F.coalesce(F.when(F.schema_of_variant(value) == "STRING", number).otherwise(other),
                      F.lit(0).cast("bigint"))


def as_epoch_millis(value: Column) -> Column:
    """Read a VARIANT time field as epoch milliseconds, strictly.

    An integer is taken unchanged and ISO-8601 UTC text (``...Z``, fraction
    optional) is converted; anything else is NULL.
    """
    kind = F.schema_of_variant(value)
    s = F.try_variant_get(value, "$", "string")
    iso = s.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$")
    millis = F.unix_millis(s.try_cast("timestamp"))  # NULL for a date that does not exist
    return (F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                   F.try_variant_get(value, "$", "bigint"))
            .when((kind == "STRING") & iso, millis))
