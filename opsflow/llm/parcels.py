"""Packs integer columns into one compact shuffle row (a parcel) per shuffle key (its address).

A larger corpus has more addresses and smaller parcels. Whole batches are therefore packed and
unpacked at once, so the cost scales with the number of values rather than the number of parcels.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from opsflow.llm.arrays import Ragged, run_start_mask

PARCEL_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "size": pa.int64(),
        "hashes": pa.binary(),
        "steps": pa.binary(),
    }
)


def pack_parcels(
    columns: np.ndarray, addresses: np.ndarray, hashes: np.ndarray | None = None
) -> pa.RecordBatch:
    """Pack rows into one parcel per address, using delta and varint encoding.

    The lowest byte of ``hashes`` is dropped; an address derived from the hash compensates for it.
    """
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    addresses = addresses[order]
    columns = columns.take(order, axis=1)
    group_starts = np.flatnonzero(run_start_mask(addresses))
    offsets = np.append(group_starts, len(order))
    deltas = np.diff(columns, prepend=0)
    deltas[:, group_starts] = columns[:, group_starts]
    encoded = _encode_varints(deltas.T.ravel())
    encoded = Ragged(encoded.values, encoded.offsets[offsets * len(columns)])
    hash_bytes = np.empty((len(order), 0), np.uint8)
    if hashes is not None:
        hash_bytes = (
            hashes[order].astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)[:, 1:]
        )
    payloads = [Ragged(hash_bytes, offsets).to_binary(), encoded.to_binary()]
    return pa.record_batch(
        [addresses[group_starts], np.diff(offsets), *payloads], schema=PARCEL_SCHEMA
    )


def unpack_parcels(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each address with its decoded columns, in chunks.

    Parcels must be sorted by address. Hashes, if present, are the first column.
    """
    chunks = (chunk for batch in batches if len(batch) for chunk in _pieces(batch))
    for address, group in groupby(chunks, itemgetter(0)):
        yield address, map(itemgetter(1), group)


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    addresses = batch["address"].to_numpy()
    sizes = batch["size"].to_numpy()
    starts = np.cumsum(sizes) - sizes
    num_rows = sizes.sum()
    deltas = (
        _decode_varints(_get_data_buffer(batch["steps"])).reshape(num_rows, -1).T.copy()
    )
    deltas[:, starts[1:]] -= np.add.reduceat(deltas, starts, axis=1)[:, :-1]
    columns = deltas.cumsum(axis=1)
    if len(hash_bytes := _get_data_buffer(batch["hashes"])):
        hashes = np.zeros((num_rows, 8), np.uint8)
        hashes[:, :-1] = hash_bytes.reshape(num_rows, -1)
        columns = np.vstack([hashes.view("<i8").T, columns])
    group_starts = np.flatnonzero(run_start_mask(addresses))
    return zip(
        addresses[group_starts].tolist(),
        np.hsplit(columns, starts[group_starts[1:]]),
        strict=True,
    )


def _get_data_buffer(values: pa.Array) -> np.ndarray:
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def _encode_varints(values: np.ndarray) -> Ragged:
    """Encode integers as zigzag varints: seven data bits per byte, plus a high continuation bit."""
    remaining = (values << 1 ^ values >> 63).view(np.uint64)
    sizes = np.ones(len(remaining), np.uint8)
    for shift in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 1 << shift
    encoded = Ragged.of_sizes(np.empty(sizes.sum(), np.uint8), sizes)
    positions = encoded.offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        encoded.values[positions] = (
            remaining.astype(np.uint8) | has_more.view(np.uint8) * 128
        )
        pending = np.flatnonzero(has_more)
        remaining = remaining[pending] >> 7
        positions = positions[pending] + 1
    return encoded


def _decode_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 128)
    zigzag = data[positions].astype(np.uint64)
    value_idx = np.arange(len(positions))
    while len(pending := np.flatnonzero(data[positions - 1] > 127)):
        value_idx = value_idx[pending]
        positions = positions[pending] - 1
        zigzag[value_idx] = zigzag[value_idx] << 7 | data[positions] & 127
    return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
