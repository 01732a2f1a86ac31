"""Text clean-up."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def strip(text: Column | str) -> Column:
    """``text`` without surrounding white space of any kind; ``trim`` removes only blanks."""
    return F.btrim(text, F.lit(WHITESPACE))


def non_empty(text: Column) -> Column:
    """Whether ``text`` is neither null nor empty."""
    return F.coalesce(text, F.lit("")) != ""


def default_if_empty(text: Column, default: str) -> Column:
    """``text``, or ``default`` where it is null or empty."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def is_full_match(text: Column, pattern: str) -> Column:
    """Whether a regular expression matches all of ``text``; ``rlike`` accepts any part."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def strip_code_fence(reply: Column) -> Column:
    """A model's reply, stripped; if it opens with a code fence, only the inside of that fence."""
    inside = F.regexp_replace(
        strip(reply), r"(?s)\A```(?:json)?(.*?)(?:```.*)?\z", "$1"
    )
    return strip(inside)
