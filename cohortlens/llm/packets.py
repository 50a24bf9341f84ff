"""Compact shuffle format for small records, such as one record per word of a corpus.

Shuffling each record as its own row would cost ten times its data size. Records with the same destination are
therefore batched into a single row (a packet) with a compressed columnar payload.
"""

import math
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from cohortlens.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    rebatch_by_bytes,
    splitmix64,
    unpack_binary,
)
from cohortlens.runtime import shuffle_width

PACKET = "address int, kind string, payload binary"

# Limit each task to 2 ** FAN_OUT_BITS output buckets to keep packets large. More destinations need more shuffle hops.
FAN_OUT_BITS = 13

Columns = dict[str, np.ndarray | pa.Array]

_RELAYED_BYTES = 2**23
_ADDRESSES_PER_TASK = 8

# Payload header: record count and uncompressed size.
_HEADER, _HEADER_BYTES = "<qq", 16


@dataclass(frozen=True)
class RecordType:
    """Record schema with 64-bit `numbers` and an optional binary `text`. Fields in `gradual` are delta-encoded."""

    name: str
    numbers: tuple[str, ...]
    gradual: tuple[str, ...] = ()
    text: str | None = None

    def encode(self, records: Columns, offsets: np.ndarray) -> list[bytes]:
        """Split the records at `offsets` and encode each slice as one payload. Slices must not be empty."""
        numbers = [
            self._as_stored(name, records[name], offsets[:-1]) for name in self.numbers
        ]
        text, text_offsets = (
            unpack_binary(records[self.text])
            if self.text
            else (b"", np.zeros(offsets[-1] + 1, np.int8))
        )
        numbers = np.array(
            [*numbers, np.diff(text_offsets)] if self.text else numbers, "<i8"
        )
        byte_mask = np.bitwise_or.reduce(numbers, axis=1).view(np.uint8)
        field_idx, byte_idx = divmod(np.flatnonzero(byte_mask), 8)
        planes = numbers.view(np.uint8).reshape(*numbers.shape, 8)[
            field_idx, :, byte_idx
        ]
        codec = pa.Codec("zstd")
        payloads = []
        for start, end in pairwise(offsets.tolist()):
            raw = b"".join(
                [
                    byte_mask,
                    planes[:, start:end].tobytes(),
                    text[text_offsets[start] : text_offsets[end]],
                ]
            )
            payloads.append(
                struct.pack(_HEADER, end - start, len(raw))
                + codec.compress(raw, asbytes=True)
            )
        return payloads

    def decode(self, payloads: Sequence[bytes]) -> Columns:
        """Decode the payloads and concatenate their records in order."""
        headers = [struct.unpack_from(_HEADER, payload) for payload in payloads]
        offsets = lengths_to_offsets([n_records for n_records, _ in headers])
        n_fields = len(self.numbers) + bool(self.text)
        codec = pa.Codec("zstd")
        texts = []
        numbers = np.zeros((n_fields, offsets[-1]), "<i8")
        planes = numbers.view(np.uint8).reshape(*numbers.shape, 8)
        for payload, (n_records, n_bytes), start in zip(payloads, headers, offsets):
            raw = np.frombuffer(
                codec.decompress(payload[_HEADER_BYTES:], n_bytes, asbytes=True),
                np.uint8,
            )
            field_idx, byte_idx = divmod(np.flatnonzero(raw[: 8 * n_fields]), 8)
            plane_data, text = np.split(
                raw[8 * n_fields :], [len(field_idx) * n_records]
            )
            planes[field_idx, start : start + n_records, byte_idx] = plane_data.reshape(
                len(field_idx), n_records
            )
            texts.append(text.tobytes())
        records: Columns = dict(zip(self.numbers, numbers))
        for name in self.gradual:
            for start, end in pairwise(offsets):
                np.cumsum(records[name][start:end], out=records[name][start:end])
        if self.text:
            records[self.text] = pack_binary(
                b"".join(texts), lengths_to_offsets(numbers[-1])
            )
        return records

    def among(self, packets: pa.Table | pa.RecordBatch) -> Columns:
        """Filter the packets to this record type and decode them."""
        return self.decode(
            packets["payload"].filter(pc.equal(packets["kind"], self.name)).to_pylist()
        )

    def _as_stored(
        self, name: str, values: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        if name not in self.gradual:
            return values
        deltas = np.diff(values, prepend=0)
        deltas[starts] = values[starts]
        return deltas


@dataclass(frozen=True)
class Router:
    """Routes records to `n_addresses` destinations by their numeric `address` field."""

    n_addresses: int

    def address_of(self, keys: np.ndarray) -> np.ndarray:
        """Hash each key to a destination address."""
        return ((splitmix64(keys) >> 32) * np.uint64(self.n_addresses) >> 32).view(
            np.int64
        )

    def send(self, kind: RecordType, records: Columns, hop: int = 0) -> pa.RecordBatch:
        """Encode the records as packets with the `PACKET` schema, preserving record order within each packet."""
        buckets = (records["address"] >> self._shifts[hop]).astype(
            np.min_scalar_type(self.n_addresses)
        )
        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order].astype(np.int32)
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        payloads = kind.encode(
            {name: col.take(order) for name, col in records.items()},
            np.append(starts, len(order)),
        )
        kinds = pa.repeat(kind.name, len(starts))
        return pa.record_batch(
            {
                "address": buckets[starts],
                "kind": kinds,
                "payload": pa.array(payloads, pa.binary()),
            }
        )

    def relay(self, packets: DataFrame, *kinds: RecordType) -> DataFrame:
        """Run packets from `send` through all but the last shuffle hop, so each has its records' final address."""
        n_tasks = self._n_tasks(packets)
        for hop, shift in enumerate(self._shifts[:-1], start=1):
            salt = F.pmod(
                F.xxhash64("payload"),
                F.lit(math.ceil(2 * n_tasks * 2**shift / self.n_addresses)),
            )
            shuffled = packets.repartition(
                n_tasks, "address", salt
            ).sortWithinPartitions("address")
            packets = shuffled.mapInArrow(partial(self._resend, kinds, hop), PACKET)
        return packets

    def deliver(self, packets: DataFrame, *kinds: RecordType) -> GroupedData:
        """Shuffle packets from `send` and group them by their records' final address."""
        return (
            self.relay(packets, *kinds)
            .repartitionById(self._n_tasks(packets), "address")
            .groupBy("address")
        )

    @property
    def _shifts(self) -> list[int]:
        """The number of low-order address bits that each hop leaves unresolved."""
        return [
            *range(
                (self.n_addresses - 1).bit_length() - FAN_OUT_BITS, 0, -FAN_OUT_BITS
            ),
            0,
        ]

    def _n_tasks(self, packets: DataFrame) -> int:
        return min(
            self.n_addresses,
            max(
                shuffle_width(packets.sparkSession),
                self.n_addresses // _ADDRESSES_PER_TASK,
            ),
        )

    def _resend(
        self, kinds: Sequence[RecordType], hop: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for packets in rebatch_by_bytes(batches, "payload", _RELAYED_BYTES):
            for kind in kinds:
                yield self.send(kind, kind.among(packets), hop)
