"""Text rules as Column expressions.

Everything here compiles to JVM-side expressions (regular expressions run
with java.util.regex), so the operators that use them stay inside
whole-stage code generation.  Patterns end in ``\\z``: in Java ``$`` also
matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Java's String.trim removes: every code point up to U+0020.
_TRIM_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Whitespace: Unicode separators (Z*) plus the ASCII and C1 control ranges
# that Python's str.isspace also treats as space.
WHITESPACE_CLASS = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"

# An "emoji" is any code point that is not a letter or number (L*, N*), not
# '_', not a separator (Z*), not NUL, TAB..CR, U+001C..U+001F or U+0085, not
# one of the ASCII marks U+0021..U+002F, ':', ';', '@', backslash, and not
# the variation selector U+FE0F.  Skin-tone modifiers, joiners and the ASCII
# symbols < = > ? [ ] ^ ` { | } ~ therefore count.
EMOJI_PATTERN = (
    r"[^\p{L}\p{N}_\p{Z}\x00\x09-\x0D\x1C-\x1F\x85\x21-\x2F:;@\\\x{FE0F}]"
)

# Utility emoji: light bulb, plug, high voltage, oncoming car, car.
UTILITY_EMOJI = "💡🔌⚡🚘🚗"
# Food emoji: fork and knife, plate, cooking, pizza, cake, taco.
FOOD_EMOJI = "🍴🍽🍳🍕🎂🌮"

_PLAIN_INT = r"^-?[0-9]+\z"


def java_trim(col: Column) -> Column:
    """Remove every character up to U+0020 from both ends (Java ``trim``)."""
    return F.regexp_replace(col, _TRIM_EDGES, "")


def plain_int(col: Column, dtype: str = "int") -> Column:
    """The text as an integer when it is a plain (optionally negative)
    integer, else null; out-of-range values are null too."""
    return F.when(col.rlike(_PLAIN_INT), col.try_cast(dtype))


def plain_double(col: Column) -> Column:
    """The text as a double, null when it is empty or not a number."""
    return F.when(col.rlike(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*\z"),
                  col.try_cast("double"))


def split_fields(col: Column, sep: str = ",") -> Column:
    """Split on a literal separator with no quoting, dropping trailing empty
    fields first (as Java's ``String.split`` does).  A line made only of
    separators gives an empty array."""
    sep_re = "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep
    stripped = F.regexp_replace(col, rf"(?:{sep_re})+\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, sep_re, -1)
    )


def field(fields: Column, index: int) -> Column:
    """Zero-based field of an array, or the last one for ``index == -1``;
    null when the array is too short."""
    if index < 0:
        return F.try_element_at(fields, F.lit(index))
    return F.get(fields, index)


def emoji_list(col: Column, pattern: str = EMOJI_PATTERN) -> Column:
    """All code points of the text matching the emoji class, in order."""
    return F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit(pattern), 0)


def count_of_chars(col: Column, chars: str) -> Column:
    """Total occurrences of any of the given code points."""
    klass = "".join(f"\\x{{{ord(c):X}}}" for c in chars)
    return F.regexp_count(F.coalesce(col, F.lit("")), F.lit(f"[{klass}]")).cast("bigint")


def words(col: Column) -> Column:
    """Maximal runs of non-whitespace characters."""
    return F.regexp_extract_all(
        F.coalesce(col, F.lit("")), F.lit(f"[^{WHITESPACE_CLASS}]+"), 0
    )
