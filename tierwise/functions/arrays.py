"""Helpers for arrays and sparse vectors (structs of ascending `indices` and their `values`)."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.functions.strings import evaluate_once


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that keeps its type when empty and is sent to the JVM in one call."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def normalize_by_sum(values: Column) -> Column:
    """Divide each element in an array of doubles by the array's sum."""
    return evaluate_once(
        array_sum(values), lambda total: F.transform(values, lambda x: x / total)
    )


def sparse_vector(indices: Column, values: Column) -> Column:
    """Build a sparse vector struct from indices and values."""
    return F.struct(indices.alias("indices"), values.alias("values"))


def sparse_entries(column_name: str) -> Column:
    """Return the entries of a sparse vector column as an array of (index, value) structs."""
    vector = F.col(column_name)
    return F.arrays_zip(
        vector["indices"].alias("index"), vector["values"].alias("value")
    )


def dense_values(vector: Column, size: int) -> Column:
    """Convert a sparse vector to a dense array of length `size`."""
    indices = vector["indices"]

    def zeros_between(prev_index: Column, next_index: Column) -> Column:
        return F.array_repeat(
            F.lit(0.0), next_index - F.coalesce(prev_index, F.lit(-1)) - 1
        )

    segments = F.transform(
        vector["values"],
        lambda value, i: F.concat(
            zeros_between(F.get(indices, i - 1), indices[i]), F.array(value)
        ),
    )
    return F.concat(
        F.flatten(segments), zeros_between(F.array_max(indices), F.lit(size))
    )


def named_vector(vector: Column, column_name: str, size: int) -> Column:
    """Alias a vector column and store its size in metadata so it can be read without a scan."""
    return vector.alias(column_name, metadata={"ml_attr": {"num_attrs": size}})


def vector_size(df: DataFrame, column_name: str) -> int:
    """Return the vector size that `named_vector` stored in the column metadata."""
    return df.schema[column_name].metadata["ml_attr"]["num_attrs"]
