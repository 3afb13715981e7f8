"""Text rules: white space, first names, addresses, phones and templates.

White space follows Python's ``str.split()``: every Unicode White_Space
character plus the information separators U+001C to U+001F.  The character
class is written with ``\\x{...}`` escapes so the same pattern works in Java
regular expressions (Spark) and RE2 (DuckDB, used by the tests).
"""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a plain whitespace split treats as separators: Unicode
# White_Space plus the separators U+001C..U+001F.
WHITESPACE_CLASS = (
    r"\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WORD_PATTERN = f"[^{WHITESPACE_CLASS}]+"
TRIM_PATTERN = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"


def first_word(name: Column) -> Column:
    """First maximal run of non-white-space characters; NULL when there is none."""
    return F.nullif(F.regexp_extract(name, WORD_PATTERN, 0), F.lit(""))


def is_blank(text: Column) -> Column:
    """True for a non-NULL string that is empty or only white space."""
    return text.isNotNull() & ~text.rlike(f"[^{WHITESPACE_CLASS}]")


def trim_ws(text: Column) -> Column:
    """Remove surrounding white space (the full Unicode set, not only spaces)."""
    return F.regexp_replace(text, TRIM_PATTERN, "")


def normalize_address(email: Column) -> Column:
    """Mailbox address as compared across rows: trimmed and lower-cased."""
    return F.lower(trim_ws(email))


def household_address(email: Column) -> Column:
    """Normalised address usable as a household link; NULL without an '@'."""
    addr = normalize_address(email)
    return F.when(addr.contains("@"), addr)


def phone_digits(phone: Column) -> Column:
    """Digits of a phone number; NULL when it holds none."""
    return F.nullif(F.regexp_replace(phone, r"[^0-9]", ""), F.lit(""))


def render_template(template: str, values: dict[str, Column]) -> Column:
    """Fill ``{placeholder}`` slots of a template with column values.

    The template is split once, on the driver, into literal pieces and
    placeholders, so the rendered column is a plain ``concat``: values are
    inserted literally (``%`` and braces inside values stay as they are).
    """
    pieces: list[Column] = []
    for literal, field, _spec, _conv in Formatter().parse(template):
        if literal:
            pieces.append(F.lit(literal))
        if field is not None:
            pieces.append(values[field].cast("string"))
    return F.concat(*pieces) if pieces else F.lit("")
