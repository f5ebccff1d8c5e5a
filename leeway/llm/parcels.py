"""Batch many small records into a few rows to reduce shuffle size.

A corpus has as many n-grams as words, and one Spark row per n-gram would be several times the size of the text. Each
task therefore sends all its records for a target as a single compressed payload, stored in the ``parcel`` column.
"""

import numpy as np
import pyarrow as pa
import zstandard

from leeway.llm.words import run_starts

PAYLOAD_SCHEMA = "target long, parcel binary"


def make_records(dtype: np.dtype, **fields) -> np.ndarray:
    """Build a structured array from columns. The first column sets the length; the others may be scalars."""
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def encode_payloads(records: np.ndarray, targets: np.ndarray) -> pa.Table:
    """Encode records as one compressed payload per target, preserving their input order.

    The first field is delta-encoded and each byte plane is compressed separately, so records sorted by their first
    field, and fields with constant or small values, compress very well.
    """
    sort_indices = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    records = records.take(sort_indices)
    targets = targets[sort_indices]
    starts = run_starts(targets)
    first_field = records[records.dtype.names[0]]
    base_values = first_field[starts]
    first_field[1:] = np.diff(first_field)
    first_field[starts] = base_values
    record_bytes = records.view(np.uint8).reshape(-1, records.itemsize)
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for start, stop in zip(starts, [*starts[1:], len(records)]):
        planes = np.ascontiguousarray(record_bytes[start:stop].T)
        stream = compressor.compressobj(size=planes.size)
        chunks = [
            stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        payloads.append(b"".join(chunks) + stream.flush())
    return pa.table(
        {
            "target": targets[starts].astype(np.int64),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def decode_payloads(payloads: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Decode payloads into a single structured array of records."""
    decompressor = zstandard.ZstdDecompressor()
    chunks = [np.empty((0, dtype.itemsize), np.uint8)]
    for payload in payloads["parcel"]:
        planes = np.frombuffer(
            decompressor.decompress(payload.as_buffer()), np.uint8
        ).reshape(dtype.itemsize, -1)
        chunks.append(planes.T.copy())
        first_field = chunks[-1].reshape(-1).view(dtype)[dtype.names[0]]
        np.cumsum(first_field, dtype=first_field.dtype, out=first_field)
    return np.concatenate(chunks).reshape(-1).view(dtype)


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a small table as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def deserialize_table(serialized: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(serialized.as_py()).read_all()
