"""Shuffle numeric columns to numbered receivers, batched into large packets.

Shuffling one row per element is too expensive, so each sender packs its elements into packets. One
packet per receiver does not scale either: the receiver count grows with the corpus, so packets
would shrink to single elements. Each sender therefore emits at most ``fan_out`` packets, addressed
to ranges of receivers. Relays split those into narrower ranges, with one shuffle per power of
``fan_out``. A relay handles one range for that many senders, so it holds as much data as one sender.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from lexikin.llm.texts import run_starts, segment_positions
from lexikin.session import get_shuffle_partitions

FAN_OUT = 4096
PACKET_SCHEMA = "address int, relay int, runs binary, elements binary"

# A run holds the elements from one sender to one receiver. They stay contiguous and in order.
_RUN_DTYPE = np.dtype([("sender", "i4"), ("receiver", "i4"), ("length", "i4")])


@dataclass(frozen=True)
class MessageBatch:
    """Unpacked packets: their ``runs`` metadata and concatenated element ``columns``."""

    runs: np.ndarray
    columns: Sequence[np.ndarray]

    def senders(self) -> np.ndarray:
        """Return the sender of each element."""
        return np.repeat(self.runs["sender"], self.runs["length"])

    def order_by(self, field: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the runs sorted by "sender" or "receiver", and the indices of their elements."""
        order = np.argsort(self.runs[field], stable=True)
        lengths = self.runs["length"]
        starts = np.cumsum(lengths) - lengths
        return self.runs[order], segment_positions(starts[order], lengths[order])


@dataclass(frozen=True)
class ShuffleRoute:
    """Routing plan for sending columns with dtypes ``kinds`` to receivers 0 to ``n_receivers - 1``."""

    n_receivers: int
    kinds: Sequence[str]
    fan_out: int = FAN_OUT

    @property
    def n_relays(self) -> int:
        """The number of relay hops between a sender and a receiver."""
        return next(n for n in count() if self.fan_out ** (n + 1) >= self.n_receivers)

    def pack(
        self, sender: int, receivers: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        """Serialize the columns into packets that route each element to its receiver."""
        receivers = receivers.astype(np.min_scalar_type(self.n_receivers))
        order = np.argsort(receivers, stable=True)
        starts = run_starts(receivers[order])
        runs = np.empty(len(starts), _RUN_DTYPE)
        runs["sender"], runs["receiver"] = sender, receivers[order[starts]]
        runs["length"] = np.diff(starts, append=len(order))
        return self._parcels(sender, 0, runs, order, columns)

    def repack(self, relay: int, hop: int, packets: pa.Table) -> pa.Table:
        """Regroup a relay's packets into narrower receiver ranges. ``hop`` counts from 1."""
        messages = self.unpack(packets)
        return self._parcels(
            relay, hop, *messages.order_by("receiver"), messages.columns
        )

    def unpack(self, packets: pa.Table) -> MessageBatch:
        """Deserialize zero or more packets into a single batch."""
        ends = np.cumsum([np.dtype(dtype).itemsize for dtype in self.kinds])
        payloads = [b"", *(payload.as_buffer() for payload in packets["elements"])]
        planes = np.hstack(
            [np.frombuffer(buf, np.uint8).reshape(ends[-1], -1) for buf in payloads]
        )
        columns = [
            np.stack(column_planes, axis=1).reshape(-1).view(dtype)
            for column_planes, dtype in zip(np.split(planes, ends[:-1]), self.kinds)
        ]
        return MessageBatch(
            np.frombuffer(b"".join(packets["runs"].to_pylist()), _RUN_DTYPE), columns
        )

    def _parcels(
        self,
        origin: int,
        hop: int,
        runs: np.ndarray,
        order: np.ndarray,
        columns: Sequence,
    ) -> pa.Table:
        n_branches = ceil(self.n_receivers ** (1 / (self.n_relays + 1)))
        addresses = runs["receiver"] // n_branches ** (self.n_relays - hop)
        starts = run_starts(addresses)
        typed = [
            column.astype(dtype, copy=False)
            for column, dtype in zip(columns, self.kinds)
        ]
        payloads = [
            b"".join(_to_byte_planes(column[indices]) for column in typed)
            for indices in np.split(
                order, (np.cumsum(runs["length"]) - runs["length"])[starts]
            )[1:]
        ]
        headers = [packet_runs.tobytes() for packet_runs in np.split(runs, starts)[1:]]
        return pa.table(
            {
                "address": addresses[starts],
                "relay": np.full(len(starts), origin // n_branches, np.int32),
                "runs": pa.array(headers, pa.binary()),
                "elements": pa.array(payloads, pa.binary()),
            }
        )


def shuffle_to_receivers(packets: DataFrame, route: ShuffleRoute) -> GroupedData:
    """Run packets through the relay shuffles and group them by receiver."""
    return partition_by_index(
        relayed(packets, route), "address", route.n_receivers
    ).groupBy("address")


def relayed(packets: DataFrame, route: ShuffleRoute) -> DataFrame:
    """Run packets through every relay hop, after which ``address`` is the final receiver."""

    def make_relay_fn(hop: int) -> Callable[[tuple, pa.Table], pa.Table]:
        return lambda key, group: route.repack(key[1].as_py(), hop, group)

    for hop in range(1, route.n_relays + 1):
        packets = packets.groupBy("address", "relay").applyInArrow(
            make_relay_fn(hop), PACKET_SCHEMA
        )
    return packets


def partition_by_index(df: DataFrame, index_col: str, n: int) -> DataFrame:
    """Repartition by an index column in ``[0, n)``, wrapping around at the partition limit."""
    max_partitions = max(get_shuffle_partitions(df.sparkSession), FAN_OUT)
    return df.repartitionById(min(n, max_partitions), index_col)


def _to_byte_planes(column: np.ndarray) -> bytes:
    """Serialize all first bytes, then all second bytes and so on, so small values compress well."""
    return column[:, None].view(np.uint8).T.copy().tobytes()
