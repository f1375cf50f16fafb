r"""The SQL ``COPY`` text format: one line per row, tab-delimited fields, and ``\N`` for null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL = r"\N"

# Single-letter escapes for control characters. Any other escaped character is taken literally.
_LETTERS, _CONTROLS = "tnrbfv", "\t\n\r\b\f\v"
_TOKEN = r"(?s)[^\\]+|\\(?:[0-7]{1,3}|x[0-9A-Fa-f]{1,2}|.)?"


def format_copy_line(values: Iterable[Column]) -> Column:
    """Format the values as one line. Only backslashes, tabs and line breaks need escaping."""

    def escape_field(text: Column) -> Column:
        for char, escape_code in zip("\\\t\n\r", "\\tnr"):
            text = F.replace(text, F.lit(char), F.lit(f"\\{escape_code}"))
        return F.coalesce(text, F.lit(NULL))

    return F.concat_ws("\t", *(escape_field(value.cast("string")) for value in values))


def unescape_field(field: Column) -> Column:
    """Decode a field's escape sequences; null if it is invalid UTF-8 or an escape is truncated."""

    def parse_byte(digits: Column, base: int) -> Column:
        return F.unhex(F.right(F.conv(digits, base, 16), F.lit(2)))

    def decode_token(token: Column) -> Column:
        escape_code = F.substr(token, F.lit(2))
        return (
            F.when(~token.startswith("\\"), token.cast("binary"))
            .when(escape_code.rlike(r"\A[0-7]"), parse_byte(escape_code, 8))
            .when(
                escape_code.rlike(r"\Ax."),
                parse_byte(F.substr(escape_code, F.lit(2)), 16),
            )
            .when(
                escape_code != "",
                F.translate(escape_code, _LETTERS, _CONTROLS).cast("binary"),
            )
            .otherwise(F.lit(b"\xff"))
            .cast("string")
        )

    tokens = F.regexp_extract_all(field, F.lit(_TOKEN), 0)
    text = F.try_validate_utf8(F.concat_ws("", F.transform(tokens, decode_token)))
    return F.when(field.contains("\\"), text).otherwise(field)
