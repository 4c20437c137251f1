"""JSON payload helpers, JVM-side.

``is_json`` decides RFC 8259 well-formedness of an object or array held in
text.  Spark's ``try_parse_json`` stops after the first value and ignores what
follows, so the text is parsed twice inside wrappers: ``[text]`` rejects a
top-level ``,``-list or a ``:`` outside an object, and ``{"v":text}`` rejects
anything after the first value that is not the wrapper's own closing brace.
Both succeed only for exactly one value.  Repeated keys must be allowed
(``spark.sql.variant.allowDuplicateKeys``, set by ``session.configure``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campus_analytics.functions.text import ColumnOrName, _c

# JSON white space: space, tab, line feed, carriage return.
_JSON_WS_EDGES = r"^[ \t\n\r]+|[ \t\n\r]+$"
# What stands before the next number outside strings, whole strings included, and that number.
_NUMBER = r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'


def is_json(c: ColumnOrName) -> Column:
    """NULL for NULL; true for exactly one well-formed JSON object or array."""
    text = _c(c)
    stripped = F.regexp_replace(text, _JSON_WS_EDGES, "")
    starts_ok = F.substring(stripped, 1, 1).isin("{", "[")
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(starts_ok & in_array & in_object)


def json_scalar(c: ColumnOrName, key: str) -> Column:
    """Scalar of a top-level property as text, for a payload already known to be valid.

    Strings come back unescaped; numbers, ``true`` and ``false`` as written.
    A missing property, JSON null, objects and arrays give NULL, and so does a
    payload that is an array.  When a key repeats, its first occurrence counts.
    """
    text = _c(c)
    value = F.from_json(text, "map<string,string>")[key]
    kind = F.schema_of_variant(F.from_json(text, "map<string,variant>")[key])
    # The parser rewrites numbers, but not the same numbers in quotes.
    number = F.from_json(F.regexp_replace(text, _NUMBER, '$1"$2"'), "map<string,string>")[key]
    is_number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return F.when(~F.coalesce(kind.rlike("^(OBJECT|ARRAY|VOID)"), F.lit(True)), F.when(is_number, number).otherwise(value))
