"""Field access and strict typing of raw wide on-time CSV records.

A record is one text line.  Fields are split on commas; a field enclosed in
double quotes may hold commas, and a doubled quote inside it is one literal
quote.  Splitting is one `regexp_extract_all` call, so it runs on the JVM
inside whole-stage code generation rather than in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from punctual.schema import FLIGHT_COLUMNS, RAW_KINDS, RAW_POSITIONS

# One field per match: a comma, then either a quoted field (doubled quotes
# allowed inside, written as an unrolled loop so long fields need no
# backtracking stack) or a run of non-comma characters.  The line is split
# with a comma put in front of it, so every field, the first included, is
# preceded by one and no match is ever empty (regex engines skip ahead after
# an empty match, which would drop an empty first field).
FIELD_PATTERN = r',("[^"]*(?:""[^"]*)*"|[^,]*)'

# Shapes a value must have before it is cast: a yyyy-MM-dd date, a base-ten
# integer, a plain decimal number.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_fields(line: Column | str) -> Column:
    """The line's fields as an array of raw text, enclosing quotes kept."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(FIELD_PATTERN), F.lit(1))


def fields_with_at_least(line: Column | str, minimum: int) -> Column:
    """Generator of the line's split fields when it has at least `minimum`
    of them, and of nothing otherwise; use it in `select` to keep only
    such records.

    A `where` on the field count would be pushed below the projection that
    splits the line, making Spark split every line twice; a generator keeps
    the split in one place."""
    return F.explode(F.filter(F.array(csv_fields(line)), lambda f: F.size(f) >= minimum))


def field_count(fields: Column | str) -> Column:
    """Number of fields of a split line."""
    return F.size(_col(fields)).cast("int")


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and turn doubled quotes into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field_at(fields: Column | str, position: int) -> Column:
    """Unquoted text of the zero-based field; null past the last field."""
    return unquote(F.try_element_at(_col(fields), F.lit(position + 1)))


def parse_date(text: Column) -> Column:
    """A valid yyyy-MM-dd date, else null (empty text included)."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_int(text: Column) -> Column:
    """A base-ten integer ('0705' is 705), else null."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """A plain decimal number such as '-5.00', else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_text(text: Column) -> Column:
    """Text unchanged; an empty field is null."""
    return F.when(text != F.lit(""), text)


_PARSERS = {"date": parse_date, "int": parse_int, "decimal": parse_decimal, "text": parse_text}


def raw_text_columns(fields: Column | str) -> list[Column]:
    """The eleven wanted fields as untyped text, named like the flight columns."""
    return [field_at(fields, p).alias(name) for name, p in zip(FLIGHT_COLUMNS, RAW_POSITIONS)]


def typed_flight_columns(fields: Column | str) -> list[Column]:
    """The eleven wanted fields typed by the flight schema; empty or
    unparsable values and missing positions are null."""
    return [
        _PARSERS[kind](field_at(fields, p)).alias(name)
        for name, p, kind in zip(FLIGHT_COLUMNS, RAW_POSITIONS, RAW_KINDS)
    ]


def checked_text_columns(fields: Column | str) -> list[Column]:
    """The date, time, delay and flag fields as text, named `_check_<pos>`,
    for `has_bad_value` to test."""
    return [
        field_at(fields, p).alias(f"_check_{p}")
        for p, kind in zip(RAW_POSITIONS, RAW_KINDS)
        if kind != "text"
    ]


def has_bad_value() -> Column:
    """True when a non-empty date, time, delay or flag field does not parse.
    Reads the `_check_<pos>` columns of `checked_text_columns`."""
    checks = []
    for p, kind in zip(RAW_POSITIONS, RAW_KINDS):
        if kind == "text":
            continue
        text = F.col(f"_check_{p}")
        checks.append((text != F.lit("")) & _PARSERS[kind](text).isNull())
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))
