"""Clean and scan the Java and SQL text in job definitions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode letters, decimal digits and the underscore, for use inside a character class.
WORD_CHARACTERS = r"\p{L}\p{Nd}_"
WORD_PATTERN = f"[{WORD_CHARACTERS}]++"
# Matches a Java string literal with escape sequences. Unlike Java, it also allows raw line breaks.
JAVA_STRING_PATTERN = r'''"(?:[^"\\]++|\\(?:[btnfrs"'\\0-7]|u++[0-9a-fA-F]{4}))*+"'''


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text has anything besides spaces, tabs and line breaks; false for null."""
    return F.coalesce(F.regexp_like(text, F.lit(r"[^ \t\r\n]")), F.lit(False))


def replace_newlines(text: Column | str) -> Column:
    """Replace each line feed with a space."""
    return F.replace(text, F.lit("\n"), F.lit(" "))


def remove_double_quotes(text: Column | str) -> Column:
    """Remove every double quote."""
    return F.replace(text, F.lit('"'))


def flatten_literal(text: Column | str) -> Column:
    """Convert a Java string concatenation to plain text.

    Removes double quotes and backticks, and replaces ``+`` with a space.
    """
    return F.translate(text, '+"`', " ")


def decode_java_string(literal: Column) -> Column:
    """Unquote and unescape a string literal that matches ``JAVA_STRING_PATTERN``."""
    part_pattern = (
        r"(?s)[^\\]++|(?:\\u++[0-9a-fA-F]{4})++|\\(?:[0-3][0-7]{2}|[0-7]{1,2}|.)"
    )

    def decode_part(part: Column) -> Column:
        escape_body = F.substr(part, F.lit(2))
        # JSON uses the same Unicode escapes as Java, and its parser combines surrogate pairs.
        as_json = F.concat(F.lit('["'), F.regexp_replace(part, "u+", "u"), F.lit('"]'))
        return (
            F.when(~part.startswith("\\"), part)
            .when(escape_body.startswith("u"), F.from_json(as_json, "array<string>")[0])
            .when(
                escape_body.rlike("^[0-7]"),
                F.char(F.conv(escape_body, 8, 10).cast("int")),
            )
            .otherwise(F.translate(escape_body, "btnfrs", "\b\t\n\f\r "))
        )

    contents = F.substr(literal, F.lit(2), F.length(literal) - 2)
    parts = F.regexp_extract_all(contents, F.lit(part_pattern), 0)
    return F.array_join(F.transform(parts, decode_part), "")


def ascii_lower(text: Column | str) -> Column:
    """Lower-case ASCII letters only, so that no locale or Unicode rule merges distinct names."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_name(name: Column | str) -> Column:
    """Trim spaces and lower-case ASCII letters so that user-entered names can be compared."""
    return ascii_lower(F.trim(name))


def qualify_column_name(table: Column | str, column: Column | str) -> Column:
    """Return ``table.column``, or null if either part is null."""
    return F.concat(table, F.lit("."), column)


def extract_matches(
    text: Column | str, pattern: str, skipped: str = WORD_PATTERN
) -> Column:
    """Return the first capture group of each match of ``pattern``, as an array in text order.

    Where ``pattern`` does not match, a whole match of ``skipped`` is consumed and discarded. This
    prevents matches from starting mid-word and keeps the scan linear regardless of word length.
    """
    return F.array_remove(
        F.regexp_extract_all(text, F.lit(f"{pattern}|{skipped}"), 1), ""
    )
