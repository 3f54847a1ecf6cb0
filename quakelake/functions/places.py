"""Location names parsed from an event's free-text place, such as `7 km NE of Town, Region`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_REGION = "Unknown"

# The characters that have the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The ASCII information separators, which the suffix-based area rules also strip.
SEPARATORS = "\x1c\x1d\x1e\x1f"

# Matches the distance and compass bearing at the start of most place strings.
_OFFSET_PATTERN = "^([0-9]{1,5}) ?km ([NESW]{1,3}) of "


def strip(text: Column, also: str = "") -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE + also))


def area(place: Column | str = "place") -> Column:
    """Extract the text between the first `of` and the second, or the end; null without an `of`.

    The standard reports group by this. It is not trimmed, and `of` also matches inside a word:
    `3 km N of Alpha, XX` gives ` Alpha, XX`, and `off the coast of Beta` gives `f the coast `.
    """
    before_second_of = F.substring_index(place, "of", 2)
    return F.when(
        F.contains(place, F.lit("of")), F.substring_index(before_second_of, "of", -1)
    )


def suffix(place: Column | str = "place", also: str = "") -> Column:
    """Extract the text after the last comma, stripping whitespace and `also`; null if no comma."""
    return F.when(
        F.contains(place, F.lit(",")), strip(F.substring_index(place, ",", -1), also)
    )


def region(place: Column | str = "place") -> Column:
    """Return the state or country after the last comma, or `Unknown` if there is no comma."""
    return F.coalesce(suffix(place), F.lit(UNKNOWN_REGION))


def region_or_place(place: Column | str = "place") -> Column:
    """Return the state or country after the last comma, falling back to the original place."""
    return F.coalesce(suffix(place, SEPARATORS), place)


def region_or_unknown(place: Column | str = "place") -> Column:
    """Like `region_or_place`, but fall back to `Unknown`, so the result is never null."""
    return F.coalesce(suffix(place, SEPARATORS), F.lit(UNKNOWN_REGION))


# Rules that a load can use to derive `area` from `place`.
AreaRule = Callable[[], Column]
AREA_RULES: dict[str, AreaRule] = {
    "of": area,
    "suffix": region_or_place,
    "suffix-unknown": region_or_unknown,
}


def parse_place(place: Column | str = "place") -> list[Column]:
    """Parse a place into `distance_km`, `bearing`, `locality` and `region`; null where missing."""
    remainder = F.regexp_replace(place, _OFFSET_PATTERN, "")
    last_comma_pos = F.length(remainder) - F.length(
        F.substring_index(remainder, ",", -1)
    )
    locality = F.when(
        last_comma_pos > 0, F.left(remainder, last_comma_pos - 1)
    ).otherwise(remainder)
    return [
        _empty_to_null(F.regexp_extract(place, _OFFSET_PATTERN, 1))
        .cast("int")
        .alias("distance_km"),
        _empty_to_null(F.regexp_extract(place, _OFFSET_PATTERN, 2)).alias("bearing"),
        _empty_to_null(strip(locality)).alias("locality"),
        _empty_to_null(suffix(remainder)).alias("region"),
    ]


def _empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))
