"""Batch small records for shuffling by packing each block into one binary value per destination.

For rows of only a few numbers, Spark's per-row write, sort and read overhead dominates the cost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from lakepost.llm.blocks import binary_array, bytes_and_offsets, lengths_to_offsets

PACKED_BATCH_SCHEMA = "to long, records binary"


def pack_records(
    shuffle_keys: np.ndarray, dtype: np.dtype, *fields: np.ndarray
) -> pa.Table:
    """Pack the fields into records, with one ``PACKED_BATCH_SCHEMA`` row per distinct key."""
    codes, unique_keys = pd.factorize(shuffle_keys)
    order = np.argsort(
        codes.astype(np.min_scalar_type(len(unique_keys))), kind="stable"
    )
    records = np.empty(len(shuffle_keys), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    packed = binary_array(records.take(order), lengths_to_offsets(np.bincount(codes)))
    return pa.table({"to": pa.array(unique_keys, pa.int64()), "records": packed})


def unpack_records(rows: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Unpack ``PACKED_BATCH_SCHEMA`` rows into a single structured array."""
    chunks = pa.table(rows)["records"].chunks
    buffers = [bytes_and_offsets(chunk)[0] for chunk in chunks if len(chunk)]
    return np.concatenate([np.empty(0, np.uint8), *buffers]).view(dtype)
