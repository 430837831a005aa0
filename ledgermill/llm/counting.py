"""Aggregate per-block key counts into corpus-wide totals and return them to each text block.

Logically this is a group-by followed by a join, but a shuffled row costs about twenty bytes and a text has about as
many distinct trigrams as words. To reduce shuffle size, each request row holds all of a block's keys in one shard
(hash range), sorted and compressed to about six bytes each. A response holds only their totals, in the same order.

Hot keys occur in every block. To limit skew, each task reads from at most about ``fan_in`` blocks: above that, groups
of blocks are pre-aggregated by relays, each of which acts as a single requester.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.arrays import (
    sizes_to_offsets,
    compress_integers,
    run_start_mask,
    decompress_integers,
)
from ledgermill.llm.tasks import group_round_robin, apply_in_arrow

FAN_IN = 1024
REQUEST_SCHEMA = "asker long, shard long, keys binary, counts binary"
_RESPONSE_SCHEMA = "asker long, shard long, totals binary, counted_keys long"


def shard_bits(num_requesters: int, fan_in: int) -> int:
    """Return the number of leading key bits to shard by, so that a shard holds as many keys as one or two blocks."""
    return max(min(num_requesters, fan_in).bit_length() - 1, 1)


def build_count_requests(
    requester_id: int, keys: np.ndarray, counts: np.ndarray, bits: int
) -> pa.Table:
    """Encode a block's ``keys`` and ``counts`` as one row per shard. Keys must be non-empty, sorted and distinct."""
    shards = (keys >> np.uint64(64 - bits)).astype(np.int64)
    starts = np.flatnonzero(run_start_mask(shards))
    deltas = np.diff(keys, prepend=np.uint64(0))
    ranges = list(pairwise([*starts.tolist(), len(keys)]))
    return pa.table(
        {
            "asker": np.full(len(ranges), requester_id),
            "shard": shards[starts],
            "keys": [
                int(keys[start]).to_bytes(8)
                + compress_integers(deltas[start + 1 : stop])
                for start, stop in ranges
            ],
            "counts": [compress_integers(counts[start:stop]) for start, stop in ranges],
        }
    )


def decode_totals(replies: pa.Table) -> np.ndarray:
    """Decode all of a block's responses into one array of totals, in key order."""
    return np.concatenate(
        [
            decompress_integers(totals)
            for totals in replies.sort_by("shard")["totals"].to_pylist()
        ]
    ).view(np.int64)


def _merge_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each request's indices into the distinct keys."""
    request_keys = [
        np.insert(
            decompress_integers(encoded[8:]), 0, int.from_bytes(encoded[:8])
        ).cumsum()
        for encoded in requests["keys"].to_pylist()
    ]
    keys, key_indices = np.unique(np.concatenate(request_keys), return_inverse=True)
    counts = np.concatenate(
        [decompress_integers(encoded) for encoded in requests["counts"].to_pylist()]
    )
    return (
        keys,
        np.bincount(key_indices, counts),
        np.split(
            key_indices, sizes_to_offsets([len(part) for part in request_keys])[1:-1]
        ),
    )


def _build_relay_requests(bits: int, requests: pa.Table) -> pa.Table:
    keys, counts, _ = _merge_requests(requests)
    return build_count_requests(requests["relay"][0].as_py(), keys, counts, bits)


def _build_responses(
    requests: pa.Table,
    totals: np.ndarray,
    key_indices: list[np.ndarray],
    counted_keys: int,
) -> pa.Table:
    columns = {
        "asker": requests["asker"],
        "shard": requests["shard"],
        "totals": [compress_integers(totals[indices]) for indices in key_indices],
    }
    return pa.table(
        columns | {"counted_keys": [counted_keys] + [0] * (len(key_indices) - 1)}
    )


def _aggregate_shard(requests: pa.Table) -> pa.Table:
    _, totals, key_indices = _merge_requests(requests)
    return _build_responses(
        requests, totals, key_indices, int(np.count_nonzero(totals))
    )


def _forward_responses(requests: pa.Table, replies: pa.Table) -> pa.Table:
    return _build_responses(
        requests,
        decode_totals(replies),
        _merge_requests(requests)[2],
        sum(replies["counted_keys"].to_pylist()),
    )


def resolve_count_requests(
    requests: DataFrame, num_requesters: int, bits: int, fan_in: int
) -> DataFrame:
    """Return one response per row of ``requests``, as built by :func:`build_count_requests`.

    ``num_requesters`` is the approximate number of blocks. The ``counted_keys`` column sums to the number of distinct
    keys with a nonzero total.
    """
    if num_requesters <= fan_in:
        return group_round_robin(requests, "shard", 2**bits).applyInArrow(
            _aggregate_shard, _RESPONSE_SCHEMA
        )
    num_relays = math.ceil(num_requesters / fan_in)
    extra_bits = shard_bits(num_relays, fan_in)

    def group_by_relay_and_shard():
        return requests.withColumn(
            "relay", F.pmod(F.xxhash64("asker"), F.lit(num_relays))
        ).groupBy("relay", "shard")

    relay_requests = apply_in_arrow(
        group_by_relay_and_shard(),
        partial(_build_relay_requests, bits + extra_bits),
        REQUEST_SCHEMA,
    )
    responses = resolve_count_requests(
        relay_requests, num_relays, bits + extra_bits, fan_in
    ).withColumn("range", F.shiftright("shard", extra_bits))
    return (
        group_by_relay_and_shard()
        .cogroup(responses.groupBy("asker", "range"))
        .applyInArrow(_forward_responses, _RESPONSE_SCHEMA)
    )
