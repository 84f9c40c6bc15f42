"""Flattening property bags and conforming rows to a target layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(name: str):
    """A column by its exact name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def flatten_properties(
    df: DataFrame,
    keys: Sequence[str],
    column: str = "properties",
    prefix: str = "",
    keep_map: bool = True,
) -> DataFrame:
    """One text column per key of a map column; an absent key gives null.

    Columns are named ``prefix + key``. The map itself is kept unless
    ``keep_map`` is false.
    """
    base = [c for c in df.columns if keep_map or c != column]
    return df.select(
        *[col(c) for c in base],
        *[
            F.try_element_at(F.col(column), F.lit(k)).alias(f"{prefix}{k}")
            for k in keys
        ],
    )


def property_key_counts(df: DataFrame, column: str = "properties") -> DataFrame:
    """Each key found in a map column with the number of rows carrying it.

    The explode is combined map-side by the count, so each task ships one
    row per key it saw, not one per record.
    """
    return (
        df.select(F.explode(F.map_keys(F.col(column))).alias("property_name"))
        .groupBy("property_name")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def discover_keys(df: DataFrame, column: str = "properties") -> list[str]:
    """The sorted distinct keys of a map column.

    Only the distinct keys reach the driver, which is bounded by the
    property schema, not by the number of records.
    """
    rows = property_key_counts(df, column).select("property_name").collect()
    return sorted(r["property_name"] for r in rows)


def conform(
    df: DataFrame,
    schema: T.StructType,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Exactly the columns of ``schema``, in its order, then ``keep``.

    A missing column is added as a typed null; an extra column is dropped.
    Present columns are cast to the schema's type with ``try_cast``, so bad
    values become null instead of failing the job.
    """
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                c = c.try_cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols, *[col(k) for k in keep])


def to_json_columns(df: DataFrame) -> DataFrame:
    """Nested columns (maps, structs, arrays) as JSON text, for flat sinks."""
    nested = (T.MapType, T.StructType, T.ArrayType)
    return df.select(
        *[
            F.to_json(col(f.name)).alias(f.name)
            if isinstance(f.dataType, nested)
            else col(f.name)
            for f in df.schema.fields
        ]
    )


def flatten_struct_columns(df: DataFrame, sep: str = ".") -> DataFrame:
    """Expand struct columns recursively into ``parent.child`` columns.

    Arrays and maps are left whole, so the row count never changes.
    """

    def walk(dtype: T.DataType, path: list[str]) -> list:
        if isinstance(dtype, T.StructType):
            out = []
            for f in dtype.fields:
                out += walk(f.dataType, path + [f.name])
            return out
        c = col(path[0])
        for p in path[1:]:
            c = c.getField(p)
        return [c.alias(sep.join(path))]

    cols = []
    for f in df.schema.fields:
        cols += walk(f.dataType, [f.name])
    return df.select(*cols)
