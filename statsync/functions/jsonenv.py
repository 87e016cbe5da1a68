"""JSON checks and field extraction for API envelopes and manifests.

Bodies are stored as text.  `parsed` reads one into a variant, inside the JVM;
the other functions take variants and tell objects, arrays and texts apart, so a
text that merely looks like an object or an array never passes for one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statsync.functions.text import INT_TEXT, col_of


def parsed(body: Column | str) -> Column:
    """The JSON value that the whole text holds, or NULL if it is not exactly one value.

    JSON null is a value.  An object that names a member twice is not readable.
    The parser ignores what follows a value, so the text is read once inside
    brackets and once inside braces: only a single value fits into both.
    """
    b = col_of(body)
    in_brackets = F.try_parse_json(F.concat(F.lit("["), b, F.lit("]")))
    in_braces = F.try_parse_json(F.concat(F.lit('{"value":'), b, F.lit("}")))
    return F.when(in_braces.isNotNull(), F.try_variant_get(in_brackets, "$[0]", "variant"))


def elements(value: Column | str, path: str = "$") -> Column:
    """Elements of the array at a path, or NULL if there is no array."""
    return F.try_variant_get(col_of(value), path, "array<variant>")


def members(value: Column | str, path: str = "$") -> Column:
    """Members of the object at a path, by name, or NULL if there is no object."""
    return F.try_variant_get(col_of(value), path, "map<string,variant>")


def text_at(value: Column | str, path: str) -> Column:
    """The text at a path; numbers as text; JSON null and absence give NULL."""
    return F.try_variant_get(col_of(value), path, "string")


def bigint_at(value: Column | str, path: str) -> Column:
    """The integer at a path as a bigint; JSON null, other values and absence give NULL."""
    v = text_at(value, path)
    return F.when(v.rlike(INT_TEXT), v.try_cast("bigint"))
