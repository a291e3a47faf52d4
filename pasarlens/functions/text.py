"""Text helpers shared by the cleaning and reporting jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

# Every Unicode white-space character (tabs, no-break spaces, ideographic
# space, ...), derived from the Unicode tables rather than listed by hand.
UNICODE_WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
# White space in the narrow sense used for title keys: space, tab, newline,
# carriage return and form feed. A no-break space is an ordinary character.
ASCII_SPACE_CLASS = r"[ \t\n\r\f]"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.trim(col, F.lit(UNICODE_WHITESPACE))


def is_blank(col: Column) -> Column:
    """True for NULL, '' or white space only; works on any type via string cast."""
    text = col.cast("string")
    return text.isNull() | (strip_unicode(text) == "")


def empty_to_null(col: Column) -> Column:
    """Turn '' into NULL, keeping every other value."""
    return F.when(col != "", col)


def blank_to_null(col: Column) -> Column:
    """Turn NULL, '' and white-space-only text into NULL."""
    return F.when(~is_blank(col), col)


def first_match_replace(col: Column, pattern: str, replacement: str) -> Column:
    """Replace only the first match of ``pattern``.

    Spark's ``regexp_replace`` replaces every match; anchoring a lazy prefix at
    the start of the text restricts it to the leftmost one.
    """
    return F.regexp_replace(col, r"^([\s\S]*?)" + pattern, "$1" + replacement)


def title_key(col: Column, replace_all: bool = False) -> Column:
    """Normalized product title used to group listings of one product.

    Each step replaces only its first match: drop ``**`` and the white space
    after it; drop the shortest ``[...]`` span with the white space around it;
    collapse a run of white space to one space; trim spaces; lower-case.
    With ``replace_all`` every match is replaced and removed spans leave one
    space, so ``Wafer [X] Keju`` gives ``wafer keju`` instead of ``waferkeju``.
    """
    if replace_all:
        s = F.regexp_replace(col, r"\*\*" + ASCII_SPACE_CLASS + "*", "")
        s = F.regexp_replace(s, r"\[[\s\S]*?\]", " ")
        s = F.regexp_replace(s, ASCII_SPACE_CLASS + "+", " ")
        return F.lower(F.trim(s))
    s = first_match_replace(col, r"\*\*" + ASCII_SPACE_CLASS + "*", "")
    s = first_match_replace(s, ASCII_SPACE_CLASS + r"*\[[\s\S]*?\]" + ASCII_SPACE_CLASS + "*", "")
    s = first_match_replace(s, ASCII_SPACE_CLASS + "+", " ")
    return F.lower(F.trim(s))
