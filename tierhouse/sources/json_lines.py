"""Parsing of landed JSON Lines data: one object expected per line, with no declared schema."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    exists,
    explode,
    expr,
    from_json,
    get,
    lit,
    lower,
    map_entries,
    schema_of_variant,
    when,
)

from tierhouse.functions.names import escape_reserved_name, columns_except, quote_all
from tierhouse.operators.keys import REJECT_REASON
from tierhouse.session import collect_metadata
from tierhouse.sources.scratch import split_by

FIELD_NAMES = "field_names"
FIELD_VALUES = "field_values"
INVALID_OBJECT_REASON = "not one JSON object"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class LandedTables(NamedTuple):
    """Valid lines as one table per group, and rejected lines with their ``reject_reason``."""

    tables: Mapping[str, DataFrame]
    rejected: DataFrame


def parse_objects(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into lowercase field names and string values, both null unless it is one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the line is wrapped
    in an array that ends with a sentinel, and is valid only if the sentinel directly follows the first value.
    The sentinel is random so that an input line cannot spoof it.
    """
    sentinel = uuid.uuid4().hex
    wrapped = concat(lit("["), "line", lit(f',{{"{sentinel}":""}}]'))
    parsed = from_json(wrapped, "array<map<string,string>>", STRICT_JSON_OPTIONS)
    fields_sql = f"IF(size(elt_json) = 2 AND get(elt_json, 1)['{sentinel}'] = '', get(elt_json, 0), NULL)"
    # The explode stops downstream filters from being pushed down and each re-parsing the line.
    parsed_df = lines_df.withColumn("elt_json", explode(array(parsed)))
    return parsed_df.withColumns(
        {
            FIELD_NAMES: expr(
                f"transform(map_keys({fields_sql}), name -> lower(name))"
            ),
            FIELD_VALUES: expr(f"map_values({fields_sql})"),
        }
    ).drop("elt_json")


def is_object() -> Column:
    return col(FIELD_NAMES).isNotNull()


def field_value(name: str) -> Column:
    """Return a parsed line's value for a lowercase field name, or null if the field is missing."""
    return get(FIELD_VALUES, array_position(FIELD_NAMES, name).cast("int") - 1)


def is_number_field(name: str) -> Column:
    """Check whether a field of a parsed ``line`` is a JSON number. Only lines passing a regex prefilter are re-parsed."""
    typed_entries = map_entries(from_json("line", "map<string,variant>"))
    is_candidate = col("line").rlike(rf'(?i)"{re.escape(name)}"\s*:\s*[-0-9]')
    return is_candidate & exists(
        typed_entries,
        lambda field: (lower(field["key"]) == name)
        & (schema_of_variant(field["value"]) != "STRING"),
    )


def flatten_fields(
    parsed_df: DataFrame, field_names: Iterable[str], reserved: Iterable[str] = ()
) -> DataFrame:
    """Add a string column per field after the passthrough columns, suffixing ``_field`` on a name collision."""
    passthrough_cols = columns_except(parsed_df, ["line", FIELD_NAMES, FIELD_VALUES])
    reserved_names = {"", *(name.lower() for name in passthrough_cols), *reserved}
    field_cols = [
        field_value(name).alias(escape_reserved_name(name, reserved_names))
        for name in sorted(field_names)
    ]
    return parsed_df.select(*quote_all(passthrough_cols), *field_cols)


class _FieldTables(Mapping[str, DataFrame]):
    """Lazy mapping of group name to flattened DataFrame. A group's fields are discovered only on access."""

    def __init__(
        self,
        groups: dict[str, DataFrame],
        required: Sequence[str],
        reserved: Sequence[str],
    ):
        self._groups = groups
        self._required = required
        self._reserved = reserved

    def __getitem__(self, name: str) -> DataFrame:
        parsed_df = self._groups[name]
        field_rows = collect_metadata(
            parsed_df.select(explode(FIELD_NAMES)).distinct(), f"fields in {name}"
        )
        return flatten_fields(
            parsed_df,
            {*self._required, *(field for (field,) in field_rows)},
            self._reserved,
        )

    def __contains__(self, name: object) -> bool:
        return name in self._groups

    def __iter__(self) -> Iterator[str]:
        return iter(self._groups)

    def __len__(self) -> int:
        return len(self._groups)


def landed_tables(
    lines_df: DataFrame,
    by: str,
    required: Sequence[str] = (),
    reserved: Sequence[str] = (),
    keep_group: bool = True,
) -> LandedTables:
    """Parse lines into one table per value of ``by``, with a column for each field found in that group.

    Lines are parsed once and partitioned by group, so reading all tables costs a single scan in total.
    Every table includes the ``required`` fields and avoids ``reserved`` column names. If ``keep_group``
    is false, the ``by`` column is dropped.
    """
    group_key = col(by).cast("string")
    groups = sorted(
        name
        for (name,) in collect_metadata(
            lines_df.select(group_key).distinct(), f"values of {by}"
        )
    )
    parsed_df = parse_objects(lines_df).withColumn(
        "line", when(~is_object(), col("line"))
    )
    split = split_by(parsed_df, when(is_object(), group_key), groups)
    tables = {
        name: df if keep_group else df.drop(by) for name, df in split.groups.items()
    }
    return LandedTables(
        _FieldTables(tables, required, reserved),
        split.rest.drop(FIELD_NAMES, FIELD_VALUES).withColumn(
            REJECT_REASON, lit(INVALID_OBJECT_REASON)
        ),
    )
