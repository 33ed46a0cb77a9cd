"""Shuffle one record per word of the corpus using only a few bytes per record.

As Spark rows, these records would be several times the size of the text. Instead, each task hash-partitions its
records and emits one compressed payload per destination address as a single row. Spark shuffles the payloads, and a
task decodes those of one shard. Records are the columns of an ``int64`` matrix. The number of shards grows with the
corpus, while their size stays bounded.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from neolake.llm.arrays import run_offsets

PAYLOAD_SCHEMA = "kind string, address long, parcel binary"

# Bytes of input text per map-side batch and per shard, respectively.
SENDER_BYTES = 4 << 20
SHARD_BYTES = 6 << 20

# With more destinations per sender, payloads would hold too few records to compress well.
MAX_FAN_OUT = 1024

# Flag added to the byte width of a field stored without delta encoding.
_PLAIN = 16

# Short matches in a byte plane are mostly coincidental and take more space than literals.
_FAST_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "min_match": 7,
    "hash_log": 6,
    "window_log": 17,
}

# A matrix with one row per field, or a sequence with one array per field.
Records = np.ndarray | Sequence[np.ndarray]


@dataclass(frozen=True)
class Shards:
    """Hash partitioner for ``fan_out ** hops`` shards.

    If there are too many shards for one shuffle, each hop routes records by one base-``fan_out`` digit of the shard ID.

    Set ``smooth`` when adjacent records have similar values in every field, so that all fields are delta-encoded.
    Otherwise, only sorted fields are.
    """

    fan_out: int
    hops: int
    smooth: bool = True

    @classmethod
    def for_texts(cls, texts: DataFrame, waves: int = 1) -> Self:
        """Choose enough shards to keep the cluster busy and fit each in a task, given ``waves`` shuffle passes."""
        n_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
        n_partitions = min(
            int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            MAX_FAN_OUT,
        )
        return cls.at_least(max(n_bytes / SHARD_BYTES, n_partitions) / waves)

    @classmethod
    def at_least(cls, n_shards: float) -> Self:
        """Create a partitioner with at least ``n_shards`` shards and as few hops as possible."""
        n_shards = max(n_shards, 1)
        hops = max(1, math.ceil(math.log(n_shards, MAX_FAN_OUT)))
        return cls(math.ceil(n_shards ** (1 / hops)), hops)

    def __len__(self) -> int:
        return self.fan_out**self.hops

    def address(self, hash_value: Column) -> Column:
        """Return the final destination address of records with the given non-negative hash."""
        address = F.lit(0).cast("long")
        for hop in range(self.hops):
            address = (
                address * self.fan_out
                + F.floor(hash_value / self.fan_out**hop) % self.fan_out
            )
        return address

    def send(self, kind: str, records: Records, hashes: np.ndarray) -> pa.Table:
        """Partition records by hash and pack them into ``PAYLOAD_SCHEMA`` rows."""
        return self._onward(kind, 0, records, hashes % len(self))

    def gather(self, payloads: DataFrame) -> GroupedData:
        """Group payloads by shard, ready to be decoded with :func:`read_shard_records`."""
        for hops_left in range(self.hops - 1, 0, -1):
            # Salt each address so that every relay group handles about one shard's worth of data.
            salted = payloads.withColumn(
                "relay", F.pmod(F.xxhash64("parcel"), F.lit(self.fan_out**hops_left))
            )
            relay_groups = salted.groupBy("kind", "address", "relay")
            payloads = relay_groups.applyInArrow(
                lambda group: self._relay(group), PAYLOAD_SCHEMA
            )
        return payloads.groupBy("address")

    def _relay(self, payloads: pa.Table) -> pa.Table:
        records = _unpack_payloads(sorted(payloads["parcel"].to_pylist()))
        return self._onward(
            payloads["kind"][0].as_py(),
            payloads["address"][0].as_py(),
            records[:-1],
            records[-1],
        )

    def _onward(
        self, kind: str, address: int, records: Records, digits: np.ndarray
    ) -> pa.Table:
        """Append the next shard ID digit to each record's address, storing the remaining digits as a last field."""
        remaining, digit = (
            np.divmod(digits, self.fan_out)
            if self.hops > 1
            else (np.broadcast_to(0, len(digits)), digits)
        )
        payloads = pack_by_label([*records, remaining], digit, self.smooth)
        return pa.table(
            {
                "kind": pa.repeat(kind, len(payloads)),
                "address": address * self.fan_out + np.array(list(payloads), np.int64),
                "parcel": pa.array(payloads.values(), pa.binary()),
            }
        )


def read_shard_records(payloads: pa.Table, kind: str, n_fields: int) -> np.ndarray:
    """Decode the records of the given ``kind`` from a shard's payloads."""
    return unpack_records(
        payloads["parcel"].filter(pc.equal(payloads["kind"], kind)).to_pylist(),
        n_fields + 1,
    )[:-1]


def pack_by_label(
    records: Records, labels: np.ndarray, smooth: bool = True
) -> dict[int, bytes]:
    """Pack records into one payload per non-negative label, preserving order. Sorted records compress best."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(labels[order])
    if smooth:
        records, compressor = np.asarray(records), zstandard.ZstdCompressor(level=1)
        payloads = (
            _pack_delta(records.take(order[start:end], 1), compressor)
            for start, end in pairwise(offsets.tolist())
        )
    else:
        payloads = _pack_per_plane(records, order, offsets)
    return dict(zip(labels[order[offsets[:-1]]].tolist(), payloads))


def unpack_records(payloads: Iterable[bytes], n_fields: int) -> np.ndarray:
    """Decode the records of all payloads in an order that is deterministic across task retries."""
    payloads = sorted(payloads)
    return _unpack_payloads(payloads) if payloads else np.empty((n_fields, 0), np.int64)


def split_byte_planes(values: np.ndarray) -> list[np.ndarray]:
    """Split values into one array per byte position, least significant first, omitting unused high bytes."""
    values = np.ascontiguousarray(values, "<i8")
    width = (int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8
    return [values.view(np.uint8)[i::8].copy() for i in range(width)]


def fill_from_byte_planes(out: np.ndarray, planes: Iterable[np.ndarray]) -> None:
    """Invert :func:`split_byte_planes`, writing into the zero-initialized 64-bit array ``out``."""
    for i, plane in enumerate(planes):
        out.view(np.uint8)[i::8] = plane


def _unpack_payloads(payloads: list[bytes]) -> np.ndarray:
    # The first byte identifies the format: the field count for delta payloads, zero for per-plane payloads.
    return (
        np.hstack([_unpack_delta(payload) for payload in payloads])
        if payloads[0][0]
        else _unpack_per_plane(payloads)
    )


def _pack_delta(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Apply delta and zigzag encoding to the records, then compress the byte planes in use."""
    deltas = np.diff(records, axis=1, prepend=0)
    zigzag = ((deltas << 1) ^ (deltas >> 63)).view("<u8")
    widths = [
        max(1, (int(max_value).bit_length() + 7) // 8)
        for max_value in zigzag.max(axis=1)
    ]
    planes = [
        field.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
        for field, width in zip(zigzag, widths)
    ]
    return bytes([len(widths), *widths]) + compressor.compress(b"".join(planes))


def _unpack_delta(payload: bytes) -> np.ndarray:
    widths = payload[1 : 1 + payload[0]]
    compressed = payload[1 + payload[0] :]
    planes = iter(
        np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
            sum(widths), -1
        )
    )
    zigzag = np.stack(
        [
            sum(next(planes).astype(np.uint64) << 8 * i for i in range(width))
            for width in widths
        ]
    )
    return np.cumsum(
        (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64), axis=1
    )


def _pack_per_plane(
    records: Records, order: np.ndarray, offsets: np.ndarray
) -> Iterator[bytes]:
    """Yield a payload for each run in ``order``: its length, its first record, and byte planes in separate zstd blocks.

    Sorted fields are delta-encoded, so a constant field needs no planes.
    """
    encodings = []
    planes = []
    header_fields = [np.diff(offsets)]
    for field in records:
        if field.strides == (0,):
            encodings.append(0)
            header_fields.append(field[offsets[:-1]])
            continue
        field = field.take(order)
        deltas = np.empty(len(field), np.int64)
        np.subtract(field[1:], field[:-1], out=deltas[1:])
        deltas[offsets[:-1]] = 0
        is_plain = bool(deltas.min(initial=0) < 0)
        field_planes = split_byte_planes(field if is_plain else deltas)
        encodings.append(is_plain * _PLAIN + len(field_planes))
        planes += field_planes
        header_fields.append(field[offsets[:-1]])
    compressor = zstandard.ZstdCompressor(
        compression_params=zstandard.ZstdCompressionParameters(**_FAST_ZSTD_PARAMS)
    )
    for header, (start, end) in zip(
        np.stack(header_fields, axis=1).astype("<i8"), pairwise(offsets.tolist())
    ):
        stream = compressor.compressobj(len(planes) * (end - start))
        chunks = [bytes([0, len(encodings), *encodings]), header.tobytes()]
        for plane in planes:
            chunks += [
                stream.compress(plane[start:end]),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        yield b"".join([*chunks, stream.flush()])


def _unpack_per_plane(payloads: list[bytes]) -> np.ndarray:
    """Decode payloads directly into a preallocated matrix to avoid a second copy of the records."""
    n_fields = payloads[0][1]
    decompressor = zstandard.ZstdDecompressor()
    headers = [
        np.frombuffer(payload, "<i8", 1 + n_fields, 2 + n_fields).tolist()
        for payload in payloads
    ]
    records = np.zeros((n_fields, sum(header[0] for header in headers)), "<i8")
    start = 0
    for payload, (size, *first_record) in zip(payloads, headers):
        compressed = payload[2 + n_fields + 8 * (1 + n_fields) :]
        planes = iter(
            np.frombuffer(decompressor.decompress(compressed), np.uint8).reshape(
                -1, size
            )
        )
        for field, encoding, first_value in zip(
            records[:, start : start + size], payload[2 : 2 + n_fields], first_record
        ):
            fill_from_byte_planes(field, islice(planes, encoding % _PLAIN))
            if 0 < encoding < _PLAIN:
                field[0] = first_value
                field.cumsum(out=field)
            elif not encoding and first_value:
                field.fill(first_value)
        start += size
    return records
