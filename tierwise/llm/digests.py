"""Digests of texts stored in a single row, or split across rows when too large for one."""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema


def digest_rows(df: DataFrame, text_cols: list[str]) -> DataFrame:
    """Replace each column in `text_cols` with its SHA-256 hex digest."""
    return df.withColumns({name: F.sha2(name, 256) for name in text_cols})


def digest_parts(
    parts: DataFrame, key_col: str, order_col: str, text_cols: list[str]
) -> DataFrame:
    """Hash each key's concatenated parts as in `digest_rows`, and sum its numeric columns.

    Parts are ordered by `order_col`, nulls last. SHA-256 is sequential, so one task reads all parts
    of a key. It streams them from a sort that can spill to disk, holding at most one batch in
    memory. Null keys form a regular group; texts must not be null.
    """
    schema = parts.drop(order_col).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    numeric_cols = [name for name in schema.names if name not in (key_col, *text_cols)]

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for key, group in groupby(rows, lambda row: row[key_col]):
            hashers, totals = {
                name: hashlib.sha256() for name in text_cols
            }, dict.fromkeys(numeric_cols, 0)
            for part in group:
                for name in text_cols:
                    hashers[name].update(part[name].encode())
                for name in numeric_cols:
                    totals[name] += part[name]
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{key_col: key, **digests, **totals}], arrow_schema
            )

    sorted_parts = parts.repartition(key_col).sortWithinPartitions(
        key_col, F.asc_nulls_last(order_col)
    )
    return sorted_parts.mapInArrow(digest_partition, schema)
