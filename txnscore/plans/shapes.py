"""Query plan helpers: long-format reshaping, an optimizer barrier and constant tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, stack
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from txnscore.functions.values import quoted


def unpivot_columns(
    df: DataFrame,
    columns: Mapping[str, Column],
    name_col: str,
    value_col: str,
    value_type: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into name/value rows, retaining the ``keep`` columns on each row."""
    if not columns:
        null_value = lit(None).cast(value_type).alias(value_col)
        return df.select(*keep, lit("").alias(name_col), null_value).where(lit(False))
    wide_df = df.select(
        *keep, *(c.cast(value_type).alias(n) for n, c in columns.items())
    )
    return wide_df.unpivot(
        list(keep), [quoted(n) for n in columns], name_col, value_col
    )


def aggregate_to_rows(
    df: DataFrame, structs: Iterable[Column], schema: str
) -> DataFrame:
    """Evaluate structs of aggregates in one pass over ``df``, and return each struct as a row."""
    return df.agg(struct_array(structs, schema).alias("rows")).select(inline("rows"))


def struct_array(structs: Iterable[Column], schema: str) -> Column:
    """Build an array of structs with the field names and types of ``schema``."""
    row_type = StructType.fromDDL(schema)
    return array(*(struct.cast(row_type) for struct in structs)).cast(
        ArrayType(row_type)
    )


def evaluated_once(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a single-row generator that acts as an optimizer barrier.

    Predicate pushdown inlines a projected expression into the filter once per reference, which
    can parse the same string repeatedly. Code generation also fuses long chains of projections
    into one method, which the JVM won't JIT-compile beyond a certain size. The barrier prevents
    both without a shuffle. It also blocks column pruning, so select the required columns first.
    """
    return df.select(stack(lit(1), *map(quoted, df.columns)).alias(*df.columns))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose values are embedded in the query plan as literals."""
    structs = (F.struct(*map(lit, row)) for row in rows)
    return spark.range(1, numPartitions=1).select(inline(struct_array(structs, schema)))


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as fitted statistics or bucket edges.

    Converting through Arrow produces a local relation of known size in the plan, whereas a list
    of rows would trigger a job on Python workers every time it is read.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
