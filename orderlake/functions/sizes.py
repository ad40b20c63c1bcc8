"""Object sizes as kilobyte text.

The audit table stores ``size / 1000`` as the shortest decimal text with at
least one digit after the point: 0 -> ``0.0``, 1234 -> ``1.234``,
2000 -> ``2.0``, 10**10 -> ``10000000.0``.  Built from integer division and
the remainder so large sizes never turn into scientific notation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def kb_text(size_bytes: Column) -> Column:
    """Decimal text of ``size_bytes / 1000``; null for a null size."""
    size = size_bytes.cast("bigint")
    whole = F.floor(size / 1000).cast("bigint")
    frac = F.lpad(F.pmod(size, F.lit(1000)).cast("string"), 3, "0")
    frac = F.regexp_replace(frac, r"0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    return F.when(size.isNotNull(), F.concat(whole.cast("string"), F.lit("."), frac))
