"""Deterministic floating-point sums.

A relevance score is a sum of products over the terms a query shares with a
document.  Floating-point addition is not associative, so a plain ``sum``
can give two copies of one document different last bits depending on the
order rows arrive in, which would break ties arbitrarily.  Summing in term
order makes every score a pure function of the query and the document.
The list summed is never longer than the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_sum(key: Column | str, value: Column | str) -> Column:
    """Aggregate expression: sum of ``value`` taken in ascending ``key`` order."""
    key = F.col(key) if isinstance(key, str) else key
    value = F.col(value) if isinstance(value, str) else value
    items = F.array_sort(F.collect_list(F.struct(key.alias("k"), value.alias("v"))))
    return F.aggregate(items, F.lit(0.0).cast("double"), lambda acc, x: acc + x["v"])
