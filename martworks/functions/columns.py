"""Helpers for aliasing and casting output columns."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DecimalType


def alias_columns(**expressions: Column) -> list[Column]:
    """Alias each expression with its keyword, for use in `select` and `agg`."""
    return [expression.alias(name) for name, expression in expressions.items()]


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, the output type for amounts in marts and reports."""
    return df.selectExpr(
        *(
            (
                f"CAST(`{field.name}` AS DOUBLE) AS `{field.name}`"
                if isinstance(field.dataType, DecimalType)
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
