"""CSV text as Column expressions.

Landed CSV arrives as one row per physical line. These expressions split a
line into fields with the usual rules (comma separated; a double-quoted field
may hold commas, and two double quotes inside it stand for one) entirely in
the JVM, so no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: either a double-quoted run ("" inside stands for ") or unquoted
# text without commas or quotes. Possessive repeats never step back, so the
# depth of matching does not grow with the length of a field or line.
FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
WELL_FORMED = rf"^(?:{FIELD})(?:,(?:{FIELD}))*+$"
# Every field is preceded by a comma once the line is prefixed with one, so
# each match consumes at least one character and empty fields are kept.
FIELD_AFTER_COMMA = rf",({FIELD})"


def without_line_end(line: Column) -> Column:
    """``line`` with one trailing carriage return removed."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """The unquoted fields of a CSV line as ``array<string>``; null if the line is malformed.

    A malformed line has a stray quote, for example an unclosed quoted field
    or a quote inside an unquoted field.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_AFTER_COMMA), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'), F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )
    return F.when(line.rlike(WELL_FORMED), unquoted)


def field_count(fields: Column) -> Column:
    """Number of fields, or -1 for a malformed line."""
    return F.coalesce(F.size(fields), F.lit(-1))


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position`` field, null when it is empty."""
    return F.nullif(F.get(fields, position - 1), F.lit(""))


# Type inference for crawled CSV columns: the first type, in this order, whose
# text form fits every non-empty value.
INFERRED_TYPES = ["BIGINT", "DOUBLE", "TIMESTAMP", "DATE", "STRING"]


def fits_type(text: Column, type_name: str) -> Column:
    """Whether the non-empty ``text`` is a value of the inferred ``type_name``."""
    if type_name == "BIGINT":
        return text.rlike(r"^-?[0-9]+$") & text.try_cast("bigint").isNotNull()
    if type_name == "DOUBLE":
        return text.rlike(r"^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$")
    if type_name == "TIMESTAMP":
        return text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$") & F.try_to_timestamp(
            text, F.lit("yyyy-MM-dd HH:mm:ss")
        ).isNotNull()
    if type_name == "DATE":
        return text.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_timestamp(
            text, F.lit("yyyy-MM-dd")
        ).isNotNull()
    if type_name == "STRING":
        return F.lit(True)
    raise ValueError(type_name)
