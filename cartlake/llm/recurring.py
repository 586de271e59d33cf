"""Find duplicate fingerprints across a corpus.

There may be one fingerprint for every few bytes of text, and most are unique. They are therefore
shuffled as packed arrays, one per batch and hash bucket, and only duplicates are expanded to rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.hashing import mix_bits
from cartlake.llm.tasks import map_batches

Fingerprinter = Callable[[bytes], tuple[np.ndarray, np.ndarray]]

ENTRIES_PER_BUCKET = 1_000_000
BUCKETS_PER_PARTITION = 3
# Limit the arrays per batch so that they stay long enough for packing to pay off.
FAN_OUT = 4096
# A fingerprint with more entries than this in one batch is a hot key and goes to overflow buckets.
CROWD = 8
WITNESS_TAG = 0
COLUMNS = ["fingerprint", "owner", "tag"]
PACKED = "bucket int, fingerprint array<long>, owner array<long>, tag array<int>"


def find_duplicate_fingerprints(
    texts: DataFrame, fingerprinter: Fingerprinter, per_byte: float
) -> DataFrame:
    """Return the ``(fingerprint, owner, tag)`` entries whose fingerprint occurs more than once.

    ``texts`` must have a long ``owner`` column and a binary ``data`` column. ``fingerprinter``
    returns a text's unsigned 64-bit fingerprints, about ``per_byte`` per byte, each with a non-zero
    tag. Matches between negatively tagged entries are not needed, so those entries may be dropped
    unless they share a fingerprint with a positively tagged entry.

    The bucket count scales with corpus size so that each bucket fits in task memory. With more
    than ``FAN_OUT`` buckets, entries are shuffled in stages, from coarse to fine bucket ranges.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_bytes = texts.agg(F.sum(F.length("data"))).first()[0] or 0
    buckets = max(
        BUCKETS_PER_PARTITION * n_partitions,
        int(n_bytes * per_byte / ENTRIES_PER_BUCKET),
    )
    stride = 1
    while stride * FAN_OUT < buckets:
        stride *= FAN_OUT
    # Sort so that batches are deterministic if a partition is recomputed.
    sorted_df = texts.select("owner", "data").sortWithinPartitions("owner", "data")
    packed_df = map_batches(
        sorted_df, partial(_pack_fingerprints, fingerprinter, buckets, stride), PACKED
    )
    while stride := stride // FAN_OUT:
        shuffled_df = packed_df.repartition("bucket").sortWithinPartitions("bucket")
        packed_df = map_batches(
            shuffled_df, partial(_repack_buckets, buckets, stride), PACKED
        )

    def unpack_duplicates(key, table):
        entries = [
            table[name].combine_chunks().flatten().to_numpy() for name in COLUMNS
        ]
        selection = (
            _duplicate_mask(entries[0], entries[2])
            if key[0].as_py() < buckets
            else slice(None)
        )
        return pa.table([column[selection] for column in entries], COLUMNS)

    # Buckets are few and similar in size, so assign them round-robin; hashing would cause skew.
    partitioned_df = packed_df.repartitionById(n_partitions, "bucket")
    return partitioned_df.groupBy("bucket").applyInArrow(
        unpack_duplicates, "fingerprint long, owner long, tag int"
    )


def _pack_fingerprints(
    fingerprinter: Fingerprinter,
    buckets: int,
    stride: int,
    owner: pa.Array,
    data: pa.Array,
) -> list:
    """Fingerprint a batch of texts and pack the entries by bucket.

    Hot keys are known duplicates, so their entries are spread over a second set of overflow
    buckets. Each hot key leaves a single sentinel entry in its hash bucket, which avoids skew.
    """
    fingerprints, tags = zip(*map(fingerprinter, data.to_pylist()))
    owners = np.repeat(owner.to_numpy(), [len(hashes) for hashes in fingerprints])
    fingerprints, tags = np.concatenate(fingerprints), np.concatenate(tags)
    sorted_keys = np.sort(fingerprints)
    hot_keys = np.unique(
        sorted_keys[CROWD:][sorted_keys[CROWD:] == sorted_keys[:-CROWD]]
    )
    hot_indices = np.flatnonzero(pc.is_in(pa.array(fingerprints), pa.array(hot_keys)))

    fingerprints = np.append(fingerprints, hot_keys)
    owners = np.append(owners, np.zeros(len(hot_keys), np.int64))
    tags = np.append(tags, np.full(len(hot_keys), WITNESS_TAG)).astype(np.int32)
    bucket = _assign_buckets(fingerprints, buckets, stride)
    salt = hash((TaskContext.get().partitionId(), owner[0].as_py())) % buckets
    bucket[hot_indices] = (
        buckets + (salt + np.arange(len(hot_indices)) // 1024) % buckets
    )
    return _group_by_bucket(bucket, fingerprints.view(np.int64), owners, tags)


def _repack_buckets(
    buckets: int, stride: int, bucket: pa.Array, *arrays: pa.ListArray
) -> list:
    columns = [array.flatten().to_numpy() for array in arrays]
    coarse_ids = np.repeat(bucket.to_numpy(), arrays[0].value_lengths())
    fine_ids = _assign_buckets(columns[0].view(np.uint64), buckets, stride)
    return _group_by_bucket(
        np.where(coarse_ids < buckets, fine_ids, coarse_ids), *columns
    )


def _assign_buckets(fingerprints: np.ndarray, buckets: int, stride: int) -> np.ndarray:
    """Return each fingerprint's hash bucket, rounded down to a multiple of ``stride``."""
    bucket = (mix_bits(fingerprints) % np.uint64(buckets)).astype(
        np.min_scalar_type(2 * buckets)
    )
    return bucket // stride * stride


def _group_by_bucket(bucket: np.ndarray, *columns: np.ndarray) -> list:
    order = np.argsort(bucket, kind="stable")
    bucket_ids, starts = np.unique(bucket[order], return_index=True)
    offsets = np.append(starts, len(order)).astype(np.int32)
    return [
        bucket_ids.astype(np.int32),
        *(pa.ListArray.from_arrays(offsets, c[order]) for c in columns),
    ]


def _duplicate_mask(fingerprints: np.ndarray, tags: np.ndarray) -> np.ndarray:
    _, group_ids, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    has_nonnegative_tag = np.zeros(len(counts), bool)
    has_nonnegative_tag[group_ids[tags >= 0]] = True
    return (has_nonnegative_tag & (counts > 1))[group_ids] & (tags != WITNESS_TAG)
