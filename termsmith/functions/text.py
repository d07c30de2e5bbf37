"""Text normalization, the one rule applied to documents and queries alike.

A text is cleaned by deleting every character that is not an ASCII letter,
digit, hyphen, underscore, apostrophe or ASCII whitespace; each run of
whitespace then becomes one space and the ends are trimmed.  Case is kept,
and nothing is stemmed or dropped as a stop word.  Because characters are
deleted rather than replaced, punctuation inside a word fuses its halves
("end.Start" -> "endStart") and accented letters vanish ("cafe" with an
accent -> "caf").  Terms are the space-separated pieces of the cleaned text.

All of it is built from ``regexp_replace``, ``trim`` and ``split`` so it runs
inside whole-stage code generation, never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive cleaning: ASCII letters, digits, '_', apostrophe,
# the ASCII whitespace characters TAB, LF, VT, FF, CR (0x09-0x0D), space and '-'.
DROP_PATTERN = r"[^A-Za-z0-9_'\x09-\x0D\x20-]"
# One run of ASCII whitespace (TAB, LF, VT, FF, CR, space).
SPACE_PATTERN = r"[\x09-\x0D\x20]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Cleaned text: disallowed characters deleted, whitespace collapsed, trimmed.

    NULL stays NULL; a text with nothing left cleans to ''.  The rule is
    idempotent.
    """
    deleted = F.regexp_replace(_col(c), DROP_PATTERN, "")
    return F.trim(F.regexp_replace(deleted, SPACE_PATTERN, " "))


def tokens(cleaned: Column | str) -> Column:
    """Terms of an already cleaned text, in order; [] for ''."""
    return F.filter(F.split(_col(cleaned), " "), lambda t: t != "")


def query_key(c: Column | str) -> Column:
    """A canonical key for a raw query: its terms sorted and space-joined.

    Two queries with the same key contain the same terms the same number of
    times, so they score every document identically; searches are ranked
    once per key.
    """
    return F.array_join(F.array_sort(tokens(clean_text(c))), " ")
