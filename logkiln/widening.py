"""Widen column types so Parquet files with different schema versions can be read together.

Only lossless conversions that Spark's Parquet reader applies automatically are allowed.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StructField,
    StructType,
)

from logkiln.schemas import Columns

# Lossless widening targets for each type, narrowest first.
_WIDENING_TARGETS = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
    "date": ("timestamp_ntz",),
}
# Integer digits (precision minus scale) that a decimal needs to read each integer type.
_INTEGER_PRECISION = {"tinyint": 10, "smallint": 10, "int": 10, "bigint": 20}
_MAX_DECIMAL_PRECISION = 38


class LossyTypeChange(ValueError):
    """Raised when `column` has two types that cannot be losslessly widened to a common type."""

    def __init__(self, column: str, one: DataType, other: DataType) -> None:
        type_names = f"{one.simpleString()} and {other.simpleString()}"
        super().__init__(f"no type of {column} holds both {type_names} without loss")
        self.column = column


def merge_columns(existing: Columns, incoming: Columns) -> Columns:
    """Merge two schemas case-insensitively, widening existing columns and appending new ones."""
    merged = dict(existing)
    canonical_names = {name.lower(): name for name in existing}
    for name, dtype in incoming.items():
        name = canonical_names.get(name.lower(), name)
        if merged.setdefault(name, dtype) != dtype:
            merged[name] = _widen_type(
                name, *map(DataType.fromDDL, (merged[name], dtype))
            ).simpleString()
    return merged


def _widen_type(column: str, one: DataType, other: DataType) -> DataType:
    match one, other:
        case _ if one == other:
            return one
        case ArrayType(), ArrayType():
            return ArrayType(_widen_type(column, one.elementType, other.elementType))
        case MapType(), MapType():
            key_type = _widen_type(column, one.keyType, other.keyType)
            return MapType(
                key_type, _widen_type(column, one.valueType, other.valueType)
            )
        case StructType(), StructType():
            fields = {field.name.lower(): field for field in one}
            for field in other:
                existing_field = fields.get(field.name.lower(), field)
                dtype = _widen_type(
                    f"{column}.{existing_field.name}",
                    existing_field.dataType,
                    field.dataType,
                )
                fields[field.name.lower()] = StructField(existing_field.name, dtype)
            return StructType(list(fields.values()))
    if widened_type := _widen_decimal(one, other) or _widen_primitive(one, other):
        return widened_type
    raise LossyTypeChange(column, one, other)


def _widen_primitive(*dtypes: DataType) -> DataType | None:
    left_targets, right_targets = (
        (t.simpleString(), *_WIDENING_TARGETS.get(t.simpleString(), ())) for t in dtypes
    )
    return next(
        (DataType.fromDDL(name) for name in left_targets if name in right_targets), None
    )


def _widen_decimal(*dtypes: DataType) -> DataType | None:
    decimals = [dtype for dtype in dtypes if isinstance(dtype, DecimalType)]
    integer_precisions = [
        _INTEGER_PRECISION[dtype.simpleString()]
        for dtype in dtypes
        if dtype.simpleString() in _INTEGER_PRECISION
    ]
    if not decimals or len(decimals) + len(integer_precisions) < len(dtypes):
        return None
    scale = max(dtype.scale for dtype in decimals)
    precision = (
        max([dtype.precision - dtype.scale for dtype in decimals] + integer_precisions)
        + scale
    )
    return (
        DecimalType(precision, scale) if precision <= _MAX_DECIMAL_PRECISION else None
    )
