"""Schemas declared as ``name type`` lists, built without a running session."""

from __future__ import annotations

import re

from pyspark.sql.types import (ArrayType, BooleanType, DataType, DateType, DecimalType, DoubleType,
                               FloatType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)

_SIMPLE: dict[str, DataType] = {
    "bigint": LongType(), "int": IntegerType(), "double": DoubleType(), "float": FloatType(),
    "string": StringType(), "boolean": BooleanType(), "date": DateType(),
    "timestamp": TimestampType(), "timestamp_ntz": TimestampNTZType(),
}


def data_type(name: str) -> DataType:
    """Spark type from its SQL name (``bigint``, ``decimal(18,3)``, ``array<float>``, ...)."""
    name = name.strip().lower()
    if name in _SIMPLE:
        return _SIMPLE[name]
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    m = re.fullmatch(r"array<(.+)>", name)
    if m:
        return ArrayType(data_type(m.group(1)))
    raise ValueError(f"unsupported type {name!r}")


def schema(ddl: str) -> StructType:
    """``"a bigint, b decimal(18,3)"`` as a nullable ``StructType``."""
    fields = []
    for part in re.split(r",\s*(?![^()<>]*[)>])", ddl.strip()):
        col, typ = part.strip().split(None, 1)
        fields.append(StructField(col, data_type(typ), True))
    return StructType(fields)
