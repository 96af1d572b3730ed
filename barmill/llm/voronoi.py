"""One partitioning level of a metric-space join: pivots, their Voronoi regions, and the boundary windows.

Sampled documents make poor pivots here, because almost every document is at Jaccard distance 1 from
all of them. A pivot is instead a set of shared shingles: each shingle that occurs in several members
of a region is assigned to the pivot of the member with the lowest id. The distance from a
document x to a pivot P is the Jaccard distance to the nearest subset of P:

    d(x, P) = min over subsets S of P of d(x, S) = 1 - |x intersect P| / |x|

By the triangle inequality, |d(x, P) - d(y, P)| <= d(x, y). A document's home region is that of its nearest
pivot, and it is replicated to every region whose pivot is at most the radius r farther away. If x and y
match but have different home regions, their two excess distances sum to at most 2r, so one is replicated to
the other's home region. A virtual pivot, at distance 1 - r from everything, defines the outer region for
documents near no other pivot. No document is therefore replicated to a pivot it does not overlap, and distances
are needed only where there is overlap. They are computed in one shuffle of the shingles, without forming document pairs.

Shingles are shuffled as short hashes called ``cells``. A hash collision only reassigns a shingle to another
pivot, consistently for every document that contains it, so it cannot cause a missed match.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, desc, expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from barmill.llm.arrays import (
    HashIndex,
    mix64,
    parent_indices,
    pack,
    run_offsets,
    stable_argsort,
    unpack,
)
from barmill.llm.shingles import Similarity, shingle_sets
from barmill.llm.tasks import Batches, CachedBroadcast, split_batches

CELLS_PER_BUCKET = 2_000_000
# Cells found in roughly this many members or more get a preassigned pivot and skip the shuffle, avoiding skew.
HOT_CELL_THRESHOLD = 4096
MAX_HOT_CELLS = 1_000_000

_MIN_BUCKETS = 256
_SAMPLES_PER_HOT_CELL = 16
_BUCKETING_BATCH_BYTES = 4 * 2**20

# The number of shingles a member shares with a pivot; a null pivot counts its shared but unassigned shingles.
# One extra row per member holds the size and digest of its shingle set.
_OVERLAP_SCHEMA = pa.schema(
    {
        "member": pa.int64(),
        "pivot": pa.int64(),
        "shared": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
    }
)
_BUCKETED_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        ("cells", pa.binary()),
        ("holders", pa.binary()),
        *_OVERLAP_SCHEMA,
    ]
)
_SAMPLE_SCHEMA = pa.schema(
    {"cell": pa.int64(), "member": pa.int64(), "count": pa.int64()}
)


def measure_overlaps(
    members: DataFrame,
    shingle_width: int,
    crowd: int,
    hot_threshold: int = HOT_CELL_THRESHOLD,
) -> DataFrame:
    """Compute each member's shingle set ``size`` and ``digest``, ``shared`` shingle count, and pivot ``overlaps``.

    ``members`` must have a unique numeric ``member`` id, a ``region`` and a ``text``.
    Regions of real pivots have odd ids. Their members were grouped by common text, so shingles found in more
    than ``crowd`` of them are not assigned to a pivot, and the remaining shingles separate the members.
    """
    estimated_cells, hot_cells = _sample_cells(members, shingle_width, hot_threshold)
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = (
        math.ceil(
            max(estimated_cells / CELLS_PER_BUCKET, _MIN_BUCKETS) / num_partitions
        )
        * num_partitions
    )
    broadcast_hot_cells = CachedBroadcast(members.sparkSession, hot_cells)

    def assign_buckets(batches: Batches) -> Batches:
        for batch in split_batches(batches, _BUCKETING_BATCH_BYTES):
            yield from _bucket_cells(
                batch, shingle_width, num_buckets, broadcast_hot_cells.value
            )

    overlaps = (
        members.mapInArrow(assign_buckets, from_arrow_schema(_BUCKETED_SCHEMA))
        .withColumn("bucket", col("bucket").cast("int"))
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _compute_bucket_overlaps(bucket, crowd),
            from_arrow_schema(_OVERLAP_SCHEMA),
        )
    )
    agg_exprs = [F.max("size").alias("size"), F.sum("shared").alias("shared")]
    return (
        overlaps.repartition("member")
        .groupBy("member", "pivot", "digest")
        .agg(*agg_exprs)
        .groupBy("member")
        .agg(
            *agg_exprs,
            F.max("digest").alias("digest"),
            expr(
                "collect_list(struct(shared, pivot)) filter (where pivot is not null) as overlaps"
            ),
        )
    )


def assign_regions(overlap_stats: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row for each subregion of its current ``region`` that a document is assigned or replicated to.

    ``visits`` is a bitmask with one bit per level, set where the document is a replica; ``typical`` is the fraction of
    its shingles too frequent to have a pivot. Documents farther than the radius from all shared text are dropped.
    """
    numerator, denominator = similarity.radius.as_integer_ratio()
    outer_pivot = "cast(null as long)"
    assignments_sql = f"""
        case when coalesce(nearest.shared, 0) * {denominator} <= size * {numerator}
            then array(struct({outer_pivot} as pivot, 0 as visiting))
        else concat(
            transform(
                filter(overlaps, other -> (nearest.shared - other.shared) * {denominator} <= size * {numerator}),
                other -> struct(other.pivot as pivot, int(other.pivot != nearest.pivot) as visiting)),
            if(nearest.shared * {denominator} <= 2 * size * {numerator}, array(struct({outer_pivot} as pivot, 1 as visiting)), array()))
        end"""
    return (
        overlap_stats.where(f"(size - shared) * {denominator} <= size * {numerator}")
        .withColumn("nearest", array_max("overlaps"))
        .withColumn(
            "typical",
            expr(
                "aggregate(overlaps, shared, (rest, other) -> rest - other.shared) / size"
            ),
        )
        .selectExpr(
            "doc_id",
            "size",
            "shared",
            "region",
            "region_load",
            "visits",
            "typical",
            f"inline({assignments_sql})",
        )
        .selectExpr(
            "doc_id",
            "size",
            "shared",
            "shiftleft(xxhash64(region, pivot), 1) + int(pivot is not null) as region",
            "shiftleft(visits, 1) + visiting as visits",
            "region_load as parent_load",
            "typical",
        )
    )


class _HotCells(NamedTuple):
    cells: HashIndex
    pivots: np.ndarray


def _cells(batch: pa.RecordBatch, shingle_width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each member's shingles with its region id, preserving the id's lowest bit. Return the hashes and offsets."""
    cells, sizes = [], [[0]]
    for chunk in split_batches([batch]):
        shingles, offsets = shingle_sets(chunk["text"], shingle_width)
        regions = np.repeat(
            chunk["region"].to_numpy().view(np.uint64), np.diff(offsets)
        )
        cells.append(mix64(shingles + regions) & ~np.uint64(1) | regions & np.uint64(1))
        sizes.append(np.diff(offsets))
    return np.concatenate(cells), np.cumsum(np.concatenate(sizes))


def _sample_cells(
    members: DataFrame, shingle_width: int, hot_threshold: int
) -> tuple[float, _HotCells]:
    """Estimate the total cell count, and choose pivots for the hot cells that would overload a bucket.

    Any member containing a cell is a valid pivot, so sampling affects only the work distribution, never the result.
    """

    def explode_cells(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            cells, offsets = _cells(batch, shingle_width)
            cell_members = batch["member"].take(parent_indices(offsets))
            yield _build_record_batch(
                _SAMPLE_SCHEMA,
                cell=cells.view(np.int64),
                member=cell_members,
                count=np.ones(len(cells), np.int64),
            )
            yield _build_record_batch(_SAMPLE_SCHEMA, count=[len(cells)])

    sample = members.where(
        pmod(xxhash64("member"), lit(hot_threshold)) < _SAMPLES_PER_HOT_CELL
    )
    cell_counts = (
        sample.mapInArrow(explode_cells, from_arrow_schema(_SAMPLE_SCHEMA))
        .groupBy("cell")
        .agg(F.sum("count").alias("count"), F.min("member").alias("pivot"))
        .where(col("count") >= _SAMPLES_PER_HOT_CELL // 2)
        .orderBy(desc("count"), "cell")
        .limit(MAX_HOT_CELLS)
        .toArrow()
    )
    # The first row has a null cell and holds the sample's total count.
    estimated_cells = (
        sum(cell_counts["count"][:1].to_pylist())
        * hot_threshold
        / _SAMPLES_PER_HOT_CELL
    )
    hot_cells = cell_counts[1:]
    return estimated_cells, _HotCells(
        HashIndex.of(hot_cells["cell"].to_numpy().view(np.uint64)),
        hot_cells["pivot"].to_numpy(),
    )


def _bucket_cells(
    batch: pa.RecordBatch, shingle_width: int, num_buckets: int, hot_cells: _HotCells
) -> Batches:
    """Yield set sizes and digests, map-side overlaps for hot cells, and the other cells and their members packed by bucket."""
    cells, offsets = _cells(batch, shingle_width)
    member_ids = batch["member"].to_numpy()
    digests = [
        xxhash.xxh3_128_digest(cell_set) for cell_set in np.split(cells, offsets[1:-1])
    ]
    yield _build_record_batch(
        _BUCKETED_SCHEMA,
        bucket=_hash_to_bucket(member_ids, num_buckets),
        member=member_ids,
        size=np.diff(offsets),
        digest=digests,
    )

    cell_members = np.repeat(member_ids, np.diff(offsets))
    hot_idx = hot_cells.cells.find(cells)
    is_hot = hot_idx >= 0
    hot_overlaps = _count_by_member_and_pivot(
        cell_members[is_hot],
        hot_cells.pivots[hot_idx[is_hot]],
        cells[is_hot] & np.uint64(1) > 0,
    )
    yield _build_record_batch(
        _BUCKETED_SCHEMA,
        bucket=_hash_to_bucket(hot_overlaps["member"], num_buckets),
        **hot_overlaps,
    )

    cells, cell_members = cells[~is_hot], cell_members[~is_hot]
    bucket_ids = (
        (cells >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
    ).astype(np.min_scalar_type(num_buckets - 1))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_offsets = run_offsets(bucket_ids.take(order))
    yield _build_record_batch(
        _BUCKETED_SCHEMA,
        bucket=bucket_ids[order[bucket_offsets[:-1]]].astype(np.int64),
        cells=pack(cells.astype(np.uint32).take(order), bucket_offsets),
        holders=pack(cell_members.take(order), bucket_offsets),
    )


def _compute_bucket_overlaps(bucket: pa.Table, crowd: int) -> pa.Table:
    """Assign each shared cell in a bucket to the pivot of its lowest member id, and count overlaps per member."""
    cells = unpack(bucket["cells"], np.uint32)[0]
    cell_members = unpack(bucket["holders"], np.int64)[0]
    order = stable_argsort(cells)
    cells = cells.take(order)
    is_duplicate = cells[1:] == cells[:-1]
    shared_idx = np.flatnonzero(
        np.append(is_duplicate, False) | np.append(False, is_duplicate)
    )
    cells = cells[shared_idx]
    cell_members = cell_members[order[shared_idx]]

    cell_offsets = run_offsets(cells)
    doc_freq = np.diff(cell_offsets)
    pivots = np.repeat(np.minimum.reduceat(cell_members, cell_offsets[:-1]), doc_freq)
    overlaps = _build_record_batch(
        _OVERLAP_SCHEMA,
        **_count_by_member_and_pivot(
            cell_members,
            pivots,
            np.repeat(doc_freq > crowd, doc_freq) & (cells & 1 > 0),
        ),
    )
    precomputed = bucket.select(_OVERLAP_SCHEMA.names).filter(
        bucket["member"].is_valid()
    )
    return pa.concat_tables(
        [precomputed.cast(_OVERLAP_SCHEMA), pa.table(overlaps)]
    ).combine_chunks()


def _count_by_member_and_pivot(
    member_ids: np.ndarray, pivots: np.ndarray, is_unassigned: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    pivots = np.where(is_unassigned, 0, pivots)
    order = np.argsort(
        mix64(member_ids.view(np.uint64))
        + pivots.view(np.uint64) * np.uint64(2)
        + is_unassigned
    )
    group_offsets = run_offsets(member_ids[order], pivots[order], is_unassigned[order])
    first_idx = order[group_offsets[:-1]]
    return {
        "member": member_ids[first_idx],
        "pivot": pa.array(pivots[first_idx], mask=is_unassigned[first_idx]),
        "shared": np.diff(group_offsets),
    }


def _hash_to_bucket(member_ids: np.ndarray, num_buckets: int) -> np.ndarray:
    return (mix64(member_ids.view(np.uint64)) % np.uint64(num_buckets)).view(np.int64)


def _build_record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch from ``columns``, filling the remaining fields of ``schema`` with nulls."""
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema=schema,
    )
