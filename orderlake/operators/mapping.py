"""Column mappings: select, name and type columns from (source, target, type) rules.

A mapping is one ``select`` of casts, so it fuses with neighbouring
projections.  Strict mode (the default) uses ANSI casts and fails on a value
that does not fit; lenient mode gives a typed null instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WAREHOUSE_COLUMNS = (
    ("order_id", "string"), ("customer_id", "string"), ("seller_id", "string"),
    ("product_code", "string"), ("product_name", "string"), ("product_price", "measure"),
    ("product_qty", "measure"), ("order_value", "measure"), ("order_purchase_timestamp", "string"),
)


def apply_mapping(df: DataFrame, mappings: list[tuple[str, str, str]], strict: bool = True) -> DataFrame:
    """Keeps only the mapped columns: ``(source, target, type)``, in mapping order."""
    missing = [src for src, _, _ in mappings if src not in df.columns]
    if missing and strict:
        raise ValueError(f"columns not found: {missing}")
    cols = []
    for src, dst, typ in mappings:
        if src in missing:
            cols.append(F.lit(None).cast(typ).alias(dst))
        else:
            c = F.col(src)
            cols.append((c.cast(typ) if strict else c.try_cast(typ)).alias(dst))
    return df.select(*cols)


def warehouse_mapping(measure_type: str = "int") -> list[tuple[str, str, str]]:
    """The nine warehouse staging columns; measures as ``int``, ``bigint`` or a decimal."""
    return [(c, c, measure_type if t == "measure" else t) for c, t in WAREHOUSE_COLUMNS]


def warehouse_schema(measure_type: str = "int") -> str:
    """The schema of the warehouse staging table, so that it can be read before any line was loaded."""
    return ", ".join(f"{column} {kind}" for _, column, kind in warehouse_mapping(measure_type))
