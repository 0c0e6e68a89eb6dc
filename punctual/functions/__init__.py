"""Column expressions used by the operators."""

from punctual.functions.archives import base_name, member_name, output_name, walk_order_key
from punctual.functions.calendar import departure_hour, minute_of_day, month_start, weekday_name
from punctual.functions.predicates import between_airports, completed, from_airports, not_cancelled
from punctual.functions.rawcsv import (
    checked_text_columns,
    csv_fields,
    field_at,
    field_count,
    has_bad_value,
    parse_date,
    parse_decimal,
    parse_int,
    raw_text_columns,
    typed_flight_columns,
    unquote,
)

__all__ = [
    "base_name",
    "between_airports",
    "completed",
    "checked_text_columns",
    "csv_fields",
    "departure_hour",
    "field_at",
    "field_count",
    "from_airports",
    "has_bad_value",
    "member_name",
    "minute_of_day",
    "month_start",
    "not_cancelled",
    "output_name",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "raw_text_columns",
    "typed_flight_columns",
    "unquote",
    "walk_order_key",
    "weekday_name",
]
