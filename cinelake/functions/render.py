"""Rendering rows as text: JSON lines (tagged or plain) and report lines.

The tagged encoding writes every value of a required field bare and every
value of an optional field either as null or as a one-member object named by
its type, as in ``{"string":"x"}``, ``{"long":3}`` or ``{"array":[...]}``. A
record's type has the name of its field.
Member order follows the schema and nulls are written explicitly; a NaN
double is written as the string ``"NaN"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TYPE_NAMES = {
    T.StringType: "string", T.BooleanType: "boolean", T.LongType: "long",
    T.IntegerType: "int", T.DoubleType: "double", T.FloatType: "float",
    T.BinaryType: "bytes", T.ArrayType: "array", T.MapType: "map",
}

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _tag_name(dtype: T.DataType) -> str:
    name = _TYPE_NAMES.get(type(dtype))
    if name is None:
        raise TypeError(f"no tagged encoding for {dtype.simpleString()}; use tagged=False")
    return name


def _encode(c: Column, dtype: T.DataType) -> Column:
    """The bare encoding of a value: records recurse, list elements are encoded in turn."""
    if isinstance(dtype, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[_field(c[f.name], f).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, (T.StructType, T.ArrayType)):
        elem = dtype.elementType
        return F.transform(c, lambda e: _encode(e, elem))
    return c


def _field(c: Column, field: T.StructField) -> Column:
    value = _encode(c, field.dataType)
    if not field.nullable:
        return value
    tag = field.name if isinstance(field.dataType, T.StructType) else _tag_name(field.dataType)
    return F.when(c.isNotNull(), F.struct(value.alias(tag)))


def tagged_json(df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """One tagged JSON object per row, in the column ``value``.

    Pass the declared schema: Parquet reads every field back as optional, so
    without it every field is tagged.
    """
    schema = schema or df.schema
    body = F.struct(*[_field(F.col(f.name), f).alias(f.name) for f in schema.fields])
    return df.select(F.to_json(body, _JSON_OPTIONS).alias("value"))


def plain_json(df: DataFrame) -> DataFrame:
    """One plain JSON object per row, every column a member, nulls written explicitly."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), _JSON_OPTIONS)
                     .alias("value"))


def rating_text(c: Column | str) -> Column:
    """A double as the shortest decimal that reads back to it, with a digit after the point."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def recommendation_line(genre: str, title: str, rating: str, rec_title: str,
                        rec_rating: str) -> Column:
    """``genre ::: title :: rating<TAB>---><TAB>rec_title :: rec_rating``."""
    return F.concat(F.col(genre), F.lit(" ::: "), F.col(title), F.lit(" :: "), rating_text(rating),
                    F.lit("\t--->\t"), F.col(rec_title), F.lit(" :: "), rating_text(rec_rating))
