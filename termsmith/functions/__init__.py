"""Column expressions shared by every job."""

from termsmith.functions.scoring import ordered_sum
from termsmith.functions.text import (
    DROP_PATTERN,
    SPACE_PATTERN,
    clean_text,
    query_key,
    tokens,
)

__all__ = ["DROP_PATTERN", "SPACE_PATTERN", "clean_text", "ordered_sum",
           "query_key", "tokens"]
