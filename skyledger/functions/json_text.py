"""Strict JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_END_KEY = "__end_of_text"


def is_json_object(text: Column, allow_non_numbers: bool = True) -> Column:
    """Return whether the text is exactly one JSON object, ignoring surrounding whitespace.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array followed by a sentinel, which parses as the second element only if the text is a
    single value. The sentinel is a hash of the text, so the text cannot contain it.

    Python emits bare ``NaN`` and ``Infinity``, which are invalid JSON; ``allow_non_numbers`` accepts them.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_END_KEY}":'),
        sentinel.cast("string"),
        F.lit("}]"),
    )
    items = F.from_json(
        wrapped, f"array<struct<{_END_KEY}: bigint>>", _options(allow_non_numbers)
    )
    null_sentinel = F.lit(None).cast("bigint")
    return items.eqNullSafe(
        F.array(
            F.struct(null_sentinel.alias(_END_KEY)), F.struct(sentinel.alias(_END_KEY))
        )
    )


def parse_object(
    text: Column, schema: DataType | str, allow_non_numbers: bool = True
) -> Column:
    """Parse exactly one JSON object, returning null otherwise. Must be selected as a top-level column.

    The result is wrapped in a generator (``explode``) to block Catalyst's predicate pushdown.
    Otherwise each filter on a parsed field would parse the JSON again.
    """
    parsed = F.from_json(text, schema, _options(allow_non_numbers))
    return F.explode(F.array(F.when(is_json_object(text, allow_non_numbers), parsed)))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    sql_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_mapping = F.expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null',"
        " 'OBJECT', 'object', 'ARRAY', 'array')"
    )
    type_name = F.coalesce(F.try_element_at(type_mapping, sql_type), F.lit("number"))
    return F.when(value.isNull(), "null").otherwise(type_name)


def _options(allow_non_numbers: bool) -> dict[str, str]:
    return {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_non_numbers),
    }
