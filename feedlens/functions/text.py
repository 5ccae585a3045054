"""Tokenising rules as column expressions.

Five rules are in use and differ on purpose: which text they read, whether they
lower-case, what separates tokens and which tokens survive.  None strips
punctuation or markup; all count occurrences, not records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words too common to be interesting in content; shorter ones already fall to
# the length limit.
CONTENT_STOP_WORDS = ["this", "that", "with", "from", "have", "your", "the", "and", "for"]

# Runs of ASCII white space: space, tab, LF, VT, FF, CR.  Non-breaking and other
# Unicode spaces are not separators.
ASCII_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"

# Characters Python's str.strip() removes: Unicode White_Space plus the four
# ASCII information separators U+001C..U+001F.
OUTER_WHITESPACE = "^[\\s\\x1C-\\x1F]+|[\\s\\x1C-\\x1F]+$"


def content_words(content: Column) -> Column:
    """Lower-cased content split at runs of ASCII white space."""
    return F.split(F.lower(content), ASCII_WHITESPACE_RUN, -1)


def space_tokens(text: Column) -> Column:
    """Split at every single space, keeping empty tokens at both ends."""
    return F.split(text, " ", -1)


def line_words(line: Column) -> Column:
    """Words of a text line, split at single spaces.

    Empty pieces at the end of a line are dropped; an empty line still gives
    one empty word and a line of spaces only gives none.  Leading and doubled
    spaces give empty words.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def strip_outer_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space, CR and LF included."""
    return F.regexp_replace(text, "(?U)" + OUTER_WHITESPACE, "")


def char_length(text: Column) -> Column:
    """Length in code points as a BIGINT."""
    return F.length(text).cast("bigint")
