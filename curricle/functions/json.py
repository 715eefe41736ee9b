"""JSON helpers built on Spark's VARIANT type.

A landed document is parsed once with ``try_parse_json``; fields are read with
``try_variant_get`` so one bad field nulls only itself. ``to_json`` of a parsed
value is canonical (keys sorted, no spacing, escapes decoded), so comparing
canonical texts compares documents "as parsed JSON": key order, spacing and
escapes are ignored while array order, types ("77" vs 77) and nulls count.
All helpers are JVM-side expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse(text: Column | str) -> Column:
    """Parse JSON text to VARIANT; null for null or malformed input."""
    return F.try_parse_json(_c(text))


def in_list(text: Column | str) -> Column:
    """The text parsed as the first element of a list that ends with 0.

    The parser stops after the first complete value. Inside a list, anything that
    follows the document makes the list malformed or longer.
    """
    return F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(",0]")))


def only_document(listed: Column | str) -> Column:
    """The document of ``in_list`` if the text held it and nothing else; else null."""
    v = _c(listed)
    alone = F.try_variant_get(v, "$[1]", "variant").isNotNull() & F.try_variant_get(v, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(v, "$[0]", "variant"))


def is_object(parsed: Column | str) -> Column:
    """True when a parsed document is a JSON object (only objects can be cast to a struct)."""
    return F.try_variant_get(_c(parsed), "$", "struct<_o: variant>").isNotNull()


def get(parsed: Column | str, path: str, type_: str) -> Column:
    """Typed field read; null when missing, JSON null or not castable."""
    return F.try_variant_get(_c(parsed), path, type_)


def sub(parsed: Column | str, path: str) -> Column:
    """A sub-document as VARIANT (SQL null when the path is missing)."""
    return F.try_variant_get(_c(parsed), path, "variant")


def canonical(value: Column | str) -> Column:
    """Canonical JSON text of a VARIANT; SQL null for missing or JSON null."""
    v = _c(value)
    return F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string")).otherwise(F.to_json(v))


def text_at(parsed: Column | str, path: str) -> Column:
    """Canonical JSON text of the value at ``path`` (null when absent or null)."""
    return canonical(sub(parsed, path))


def canonical_text(text: Column | str) -> Column:
    """Canonical form of JSON text (null for null, JSON null or malformed)."""
    return canonical(parse(text))


def elements(parsed: Column | str, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; null when absent, null or not an array."""
    return F.try_variant_get(_c(parsed), path, "array<variant>")


def array_size(parsed: Column | str, path: str) -> Column:
    """Number of elements of the array at ``path``; null when null or absent."""
    n = F.size(elements(parsed, path))
    return F.when(n >= 0, n.cast("int"))


def scalar_text(parsed: Column | str, path: str) -> Column:
    """A scalar as text: strings as they are, numbers as their digits."""
    return get(parsed, path, "string")


def digits_to_long(text: Column | str) -> Column:
    """Integer from text made only of decimal digits (a quoted code); else null."""
    t = _c(text)
    return F.when(F.regexp_like(t, F.lit(r"^[0-9]+$")), t.try_cast("bigint"))


def digits_to_int(text: Column | str) -> Column:
    t = _c(text)
    return F.when(F.regexp_like(t, F.lit(r"^[0-9]+$")), t.try_cast("int"))


def integral_int(text: Column | str) -> Column:
    """Integer from a number or quoted number that is integral; else null."""
    d = F.trim(_c(text)).try_cast("decimal(38,9)")
    return F.when(d == F.floor(d), d.try_cast("int"))
