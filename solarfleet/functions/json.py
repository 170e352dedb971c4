"""Strict reading of JSON object text (message payloads and API request bodies).

Text is parsed once into a VARIANT. A field is read by its JSON type: a text field
must be a JSON string, a number field a JSON number; anything else reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_object(text: Column) -> Column:
    """The parsed value when ``text`` is one strict JSON object, else NULL.

    Single quotes, truncation, empty text, ``null``, arrays and bare values are not
    objects, and only white space may follow one.
    """
    # The parser stops at the end of the first value. Inside brackets, anything after the
    # object is an error or a second element, unless it begins with a closing bracket itself.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.variant_get(listed, "$[1]", "variant").isNull()
    closed = ~text.rlike(r"\}\s*\]") | F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(text.rlike(r"^\s*\{") & alone & closed, F.variant_get(listed, "$[0]", "variant"))


def json_type(v: Column, name: str) -> Column:
    """Type of a field: 'STRING', 'BIGINT', 'DOUBLE', 'DECIMAL(p,s)', 'BOOLEAN', 'VOID'
    (JSON null), 'OBJECT<..>', 'ARRAY<..>'; NULL when the field is absent."""
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def is_number_type(t: Column) -> Column:
    return t.isin("BIGINT", "DOUBLE", "FLOAT", "INT") | t.startswith("DECIMAL")


def text_field(v: Column, name: str) -> Column:
    """The field when it is a JSON string (verbatim), else NULL."""
    return F.when(json_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def nonempty_text(v: Column, name: str) -> Column:
    """The field when it is a non-empty JSON string, else NULL."""
    t = text_field(v, name)
    return F.when(t != "", t)


def number_field(v: Column, name: str) -> Column:
    """The field as a double when it is a JSON number, else NULL."""
    return F.when(is_number_type(json_type(v, name)), F.try_variant_get(v, f"$.{name}", "double"))


def raw_json_field(v: Column, name: str) -> Column:
    """The field re-serialised as JSON text; NULL when absent or JSON null."""
    t = json_type(v, name)
    return F.when(t.isNotNull() & (t != "VOID"), F.to_json(F.variant_get(v, f"$.{name}", "variant")))
