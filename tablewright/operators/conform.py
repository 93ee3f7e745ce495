"""Conform a frame to a target schema by name, recursively through structs, arrays and maps.

Fields are matched by case-sensitive name at every level; target fields the
source lacks become NULL; source fields the target lacks are dropped; leaf
values are cast to the target type (narrowing casts fail on overflow under
ANSI mode rather than wrap). The result carries the target's field metadata.
Conforming an already conformed frame changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_column(c: Column, src: T.DataType, dst: T.DataType) -> Column:
    """Expression turning a value of type ``src`` into type ``dst``, matching struct fields by name."""
    if isinstance(dst, T.StructType) and isinstance(src, T.StructType):
        have = {f.name: f for f in src.fields}
        parts = []
        for f in dst.fields:
            if f.name in have:
                parts.append(conform_column(c.getField(f.name), have[f.name].dataType, f.dataType).alias(f.name))
            else:
                parts.append(F.lit(None).cast(f.dataType).alias(f.name))
        return F.when(c.isNotNull(), F.struct(*parts))
    if isinstance(dst, T.ArrayType) and isinstance(src, T.ArrayType):
        return F.transform(c, lambda x: conform_column(x, src.elementType, dst.elementType))
    if isinstance(dst, T.MapType) and isinstance(src, T.MapType):
        keyed = F.transform_keys(c, lambda k, v: conform_column(k, src.keyType, dst.keyType))
        return F.transform_values(keyed, lambda k, v: conform_column(v, src.valueType, dst.valueType))
    if src == dst:
        return c
    return c.cast(dst)


def conform_frame(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` in ``schema``'s columns, order, types and metadata, matched by name."""
    have = {f.name: f for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name in have:
            e = conform_column(F.col(f"`{f.name}`"), have[f.name].dataType, f.dataType)
        else:
            e = F.lit(None).cast(f.dataType)
        cols.append(e.alias(f.name, metadata=f.metadata or {}))
    return df.select(*cols)
