"""Approximate nearest neighbours by inner product, with cross-polytope hashing (Andoni et al., NeurIPS 2015).

Each hash table rotates a unit vector with random sign flips and fast Hadamard transforms, and assigns
it to the bucket of the nearest signed axis. A query probes its own bucket and the next most likely
ones in each table (multi-probe LSH), and the candidates are ranked by exact inner product. One extra
coordinate maps vectors of any norm onto the unit sphere without changing their ranking for any query
(Neyshabur and Srebro, ICML 2015). Large norms would push small-norm vectors to that coordinate's pole,
and so into one bucket. Vectors are therefore partitioned into bands of similar norm, each with its own
sphere and buckets (Yan et al., NeurIPS 2018).

The number of probes needed for a target recall depends on the data, so it is tuned: a sample of the
queries is answered by brute force, and each band gets the probe count that finds those neighbours at
the lowest cost.

The index stores each vector once, with its bucket in every table. The tables are searched sequentially,
so only one table's copy of the vectors is in shuffle files at a time, and losing an executor requires
recomputing at most that table.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    exists,
    floor,
    forall,
    hypot,
    lit,
    log,
    row_number,
    size,
    xxhash64,
)

from pulseward.llm.arrays import (
    to_list_array,
    changes,
    sizes_to_offsets,
    pack_ragged,
    concat_ranges,
    offsets_to_row_indices,
    unpack_ragged,
)
from pulseward.llm.frames import checkpoint
from pulseward.relational import aggregate, derive, union_by_name

_SCORED_SCHEMA = "query_id long, vec_id long, score double"
_SCORED_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_TILE_ROWS = 1024
_MAX_SKEWED_BUCKETS = 1 << 20
# Upper bound on the ratio of any two norms within a band. Doubles span fewer than 4,000 such bands.
_BAND_RATIO = 1.5
_MAX_WORKING_VALUES = 1 << 19


class CrossPolytopeHash:
    """``tables`` hash functions of at least ``bits`` bits for vectors whose norm is at most ``radius``.

    Each function concatenates as many cross-polytope hashes as needed. The first uses all axes; the last
    may use fewer.
    """

    def __init__(
        self, dimension: int, radius: float, tables: int, bits: int, seed: int
    ):
        self.radius, self.tables = radius, tables
        self.padded = 1 << dimension.bit_length()
        n_full, extra_bits = divmod(
            max(bits, self.padded.bit_length()), self.padded.bit_length()
        )
        self._axes = [self.padded] * n_full + (
            [1 << extra_bits - 1] if extra_bits else []
        )
        self.buckets_per_table = math.prod(2 * n_axes for n_axes in self._axes)
        shape = (tables, len(self._axes), 3, self.padded, 1)
        self._signs = np.random.default_rng(seed).choice(
            np.float32([-1, 1]), shape
        ) / np.float32(self.padded**0.5)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in every table. Bucket ids are unique across tables."""
        scaled = np.clip(vectors.astype(float), -self.radius, self.radius) / self.radius
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0))
        return self._likeliest(np.hstack([scaled, extra_coord]), 1)

    def probes(self, queries: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` buckets per table most likely to contain each query's neighbours, best first."""
        return self._likeliest(
            queries / np.abs(queries).max(axis=1, keepdims=True), n_probes
        )

    def _likeliest(self, points: np.ndarray, n_probes: int) -> np.ndarray:
        table_buckets = []
        for table, rotations in enumerate(self._signs):
            buckets = np.full((len(points), 1), table)
            bucket_scores = np.zeros((len(points), 1), np.float32)
            for signs, n_axes in zip(rotations, self._axes):
                rotated = pseudo_rotate(points, signs)[:, :n_axes]
                vertices, vertex_scores = _top_k_per_row(
                    np.hstack([rotated, -rotated]), n_probes
                )
                # Prune pairs: at least i * j combinations score as well as the i-th bucket with the j-th vertex.
                bucket_idx, vertex_idx = np.nonzero(
                    np.outer(
                        1 + np.arange(buckets.shape[1]),
                        1 + np.arange(vertices.shape[1]),
                    )
                    <= n_probes
                )
                top_idx, bucket_scores = _top_k_per_row(
                    bucket_scores[:, bucket_idx] + vertex_scores[:, vertex_idx],
                    n_probes,
                )
                buckets = np.take_along_axis(
                    buckets[:, bucket_idx] * (2 * n_axes) + vertices[:, vertex_idx],
                    top_idx,
                    axis=1,
                )
            table_buckets.append(buckets)
        return np.stack(table_buckets, axis=1)


class BandedHash:
    """One :class:`CrossPolytopeHash` per norm band. Each band is given as (band number, radius, row count)."""

    def __init__(
        self,
        bands: Iterable[tuple],
        dimension: int,
        tables: int,
        bucket_rows: int,
        seed: int,
    ):
        self.tables = tables
        self.numbers, radii, row_counts = zip(*sorted(bands))
        self.hashes = [
            CrossPolytopeHash(
                dimension, radius, tables, round(math.log2(n_rows / bucket_rows)), seed
            )
            for radius, n_rows in zip(radii, row_counts)
        ]
        self.all_probes = np.array([hasher.buckets_per_table for hasher in self.hashes])
        self.rows_per_probe = np.array(row_counts) / self.all_probes

    def buckets(self, vectors: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in every table. The id modulo the number of bands is the band index."""
        bucket_ids = np.empty((len(vectors), self.tables, 1), np.int64)
        band_indices = np.searchsorted(self.numbers, bands)
        for band in np.unique(band_indices):
            bucket_ids[band_indices == band] = (
                self.hashes[band].buckets(vectors[band_indices == band])
                * len(self.hashes)
                + band
            )
        return bucket_ids

    def probes(self, queries: np.ndarray, probe_counts: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each query and table, with ``probe_counts`` giving the number per band."""
        band_probes = (
            hasher.probes(queries, n_probes)
            for hasher, n_probes in zip(self.hashes, probe_counts)
        )
        return np.concatenate(
            [
                buckets * len(self.hashes) + band
                for band, buckets in enumerate(band_probes)
            ],
            axis=2,
        )

    def tune(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        true_buckets: np.ndarray,
        recall: float,
    ) -> tuple[np.ndarray, float]:
        """Return per-band probe counts that reach the target ``recall``, and the recall achieved.

        For each true neighbour, ``query_indices`` holds the index of its query and ``true_buckets`` holds
        its bucket in every table.
        """
        true_buckets, bands = np.divmod(true_buckets, len(self.hashes))
        max_probes = 256
        probes_needed = np.full(len(true_buckets), np.inf)
        while np.isfinite(probes_needed).mean() < recall:
            for band in np.unique(bands[:, 0]):
                probed = self.hashes[band].probes(queries, max_probes)
                for row in np.flatnonzero(bands[:, 0] == band):
                    hits = (
                        probed[query_indices[row]] == true_buckets[row, :, None]
                    ).any(axis=0)
                    probes_needed[row] = hits.argmax() + 1 if hits.any() else np.inf
            max_probes *= 4

        probe_counts = np.ones(len(self.hashes), np.int64)
        while (found := probes_needed <= probe_counts[bands[:, 0]]).mean() < recall:
            candidates = []
            for band in np.unique(bands[~found & np.isfinite(probes_needed), 0]):
                next_counts = np.sort(probes_needed[~found & (bands[:, 0] == band)])[
                    : math.ceil(recall * len(found)) - found.sum()
                ]
                gain_per_row = (
                    np.arange(1, len(next_counts) + 1)
                    / (next_counts - probe_counts[band])
                    / self.rows_per_probe[band]
                )
                candidates.append(
                    (gain_per_row.max(), band, next_counts[gain_per_row.argmax()])
                )
            _, band, probe_counts[band] = max(candidates)
        return probe_counts, float(found.mean())


def pseudo_rotate(points: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Zero-pad the rows, then for each column vector in ``signs`` multiply by it and apply a Hadamard transform."""
    columns = np.zeros((signs.shape[1], len(points)), np.float32)
    columns[: points.shape[1]] = points.T
    for diagonal in signs:
        columns *= diagonal
        for level in range(len(columns).bit_length() - 1):
            upper, lower = columns.reshape(1 << level, 2, -1).swapaxes(0, 1)
            upper[:], lower[:] = upper + lower, upper - lower
    return columns.T


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    recall: float = 0.97,
    sample_queries: int = 200,
    tables: int = 8,
    bucket_rows: int = 256,
    part_bytes: int = 2 << 20,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` rows of ``vectors`` by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``, ``vec_id``,
    the exact ``score`` in double precision, and ``sample_recall``: the recall measured on a hash-based
    sample of at most ``sample_queries`` queries, which is at least ``recall``.

    A query never matches the row with its own id, and gets fewer than ``k`` rows only if no more exist.
    Ties are broken by the smaller id. Rows are skipped if the id is null, or the vector is null, zero, or
    contains a null or non-finite value. Vectors with fewer dimensions are zero-padded. Rows are
    deduplicated by id, keeping the greatest vector. Other columns are ignored.

    Buckets are sized to about ``bucket_rows`` rows. A skewed bucket, whose rows or queries exceed
    ``part_bytes`` or the average load per task, is split into parts of at least a millionth of its
    table. Splitting does not affect the result.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and the recall above 0 and at most 1")
    valid_vectors, pending_queries = _filter_valid_vectors(vectors), checkpoint(
        _deduplicate_by_id(_filter_valid_vectors(queries)), "queries"
    )
    norm = F.aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    n_rows, max_norm, dimension = valid_vectors.agg(
        count("*"), F.max(norm), F.max(size("embedding"))
    ).first()
    n_queries, query_dimension = pending_queries.agg(
        count("*"), F.max(size("embedding"))
    ).first()
    if not n_rows or not n_queries:
        return _rank_top_k(
            vectors.sparkSession.createDataFrame([], _SCORED_SCHEMA), k
        ).withColumn("sample_recall", lit(1.0))

    is_float32 = all(
        dict(df.dtypes)["embedding"] == "array<float>"
        for df in (valid_vectors, pending_queries)
    )
    spec = _VectorSpec(
        max(dimension, query_dimension),
        np.dtype(np.float32 if is_float32 else np.float64),
    )
    band = floor((math.log(max_norm) - log(norm)) / math.log(_BAND_RATIO) + 1e-9)
    band_stats = valid_vectors.groupBy(band.alias("band")).agg(
        F.max(norm), approx_count_distinct(xxhash64("embedding"))
    )
    hasher = BandedHash(band_stats.collect(), spec.dimension, tables, bucket_rows, seed)
    # Among duplicates of a vector, only the first k + 1 can appear in any query's top k.
    numbered = _deduplicate_by_id(valid_vectors).withColumn(
        "copy", row_number().over(Window.partitionBy("embedding").orderBy("id"))
    )
    index = _with_buckets(
        numbered.where(col("copy") <= k + 1).withColumn("band", band),
        spec,
        hasher,
        None,
    )
    sample = (
        pending_queries.orderBy(xxhash64("id"), "id").limit(sample_queries).toArrow()
    )
    probe_counts, sample_recall = _tune_probes(index, sample, spec, hasher, k, recall)

    results = []
    n_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        entries = union_by_name(
            index, _with_buckets(pending_queries, spec, hasher, probe_counts)
        )
        entries_per_table = n_rows + n_queries * int(probe_counts.sum())
        target_rows = min(
            part_bytes / spec.row_bytes,
            max(entries_per_table / n_partitions, bucket_rows / 2),
        )
        part_rows = math.ceil(max(target_rows, entries_per_table / _MAX_SKEWED_BUCKETS))
        top_k = None
        for table in range(tables):
            scored = _search_buckets(
                _split_skewed_buckets(
                    _explode_table_buckets(entries, table, tables), part_rows
                ),
                spec,
                k,
            )
            top_k = checkpoint(_rank_top_k(union_by_name(scored, top_k), k), "found")
        completed_ids = top_k.where(col("rank") == k).select("query_id")
        pending_queries = pending_queries.join(completed_ids.toDF("id"), "id", "anti")
        if (probe_counts == hasher.all_probes).all() or not (
            n_queries := pending_queries.count()
        ):
            return union_by_name(top_k, *results).withColumn(
                "sample_recall", lit(sample_recall)
            )
        results.append(top_k.join(completed_ids, "query_id", "semi"))
        probe_counts = np.minimum(4 * probe_counts, hasher.all_probes)


@dataclass(frozen=True)
class _VectorSpec:
    """The dimension and dtype shared by all vectors."""

    dimension: int
    dtype: np.dtype

    @property
    def row_bytes(self) -> int:
        return self.dimension * self.dtype.itemsize

    def matrix(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        lists = pa.chunked_array([embeddings]).combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        matrix = np.zeros((len(lists), self.dimension), self.dtype)
        matrix[
            offsets_to_row_indices(sizes_to_offsets(sizes)),
            concat_ranges(np.zeros_like(sizes), sizes),
        ] = lists.flatten().to_numpy()
        return matrix

    def unpacked(
        self, entries: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        return entries["id"].to_numpy(), unpack_ragged(entries["vector"], self.dtype)[
            0
        ].reshape(-1, self.dimension)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    array_type = (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    df = vectors.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").cast(array_type).alias("embedding"),
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return df.where(
        col("id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(F.max("embedding").alias("embedding"))


def _top_k_per_row(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of the ``k`` largest entries in each row, in descending order."""
    columns = (
        values.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-values, axis=1, kind="stable")[:, :k]
    )
    return columns, np.take_along_axis(values, columns, axis=1)


def _tune_probes(
    index: DataFrame,
    sample: pa.Table,
    spec: _VectorSpec,
    hasher: BandedHash,
    k: int,
    recall: float,
) -> tuple[np.ndarray, float]:
    """Return each band's probes per table needed to reach ``recall`` on the sample, and the recall achieved."""
    sample = sample.sort_by("id")
    sample_ids = sample["id"].to_numpy()
    sample_vectors = spec.matrix(sample["embedding"])

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _score_top_k(sample_ids, sample_vectors, *spec.unpacked(batch), k)

    nearest = _rank_top_k(
        index.mapInArrow(brute_force_search, _SCORED_SCHEMA), k
    ).select("query_id", col("vec_id").alias("id"))
    ground_truth = (
        index.select("id", "buckets").join(broadcast(nearest), "id").toArrow()
    )
    if not len(ground_truth):
        return hasher.all_probes, 1.0
    query_indices = np.searchsorted(sample_ids, ground_truth["query_id"].to_numpy())
    return hasher.tune(
        sample_vectors,
        query_indices,
        np.array(ground_truth["buckets"].to_pylist()),
        recall,
    )


def _with_buckets(
    df: DataFrame,
    spec: _VectorSpec,
    hasher: BandedHash,
    probe_counts: np.ndarray | None,
) -> DataFrame:
    """Hash and checkpoint the rows. Each gets one bucket per table or, for queries, ``probe_counts`` buckets per table."""
    buckets_per_row = hasher.tables * (
        1 if probe_counts is None else int(probe_counts.sum())
    )
    chunk_rows = max(
        _MAX_WORKING_VALUES // (buckets_per_row * hasher.hashes[0].padded), 1
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(chunk_rows):
                matrix = spec.matrix(chunk["embedding"])
                offsets = np.arange(chunk.num_rows + 1)
                if probe_counts is None:
                    buckets = hasher.buckets(matrix, chunk["band"].to_numpy()).ravel()
                else:
                    buckets = hasher.probes(matrix, probe_counts).ravel()
                columns = [
                    chunk["id"],
                    pack_ragged(matrix, spec.dimension * offsets),
                    to_list_array(buckets, buckets_per_row * offsets),
                ]
                yield pa.record_batch(columns, names=["id", "vector", "buckets"])

    entries = df.mapInArrow(
        assign_buckets, "id long, vector binary, buckets array<long>"
    )
    return checkpoint(entries, "entries").withColumn(
        "is_query", lit(probe_counts is not None)
    )


def _explode_table_buckets(entries: DataFrame, table: int, tables: int) -> DataFrame:
    """Explode each entry into one row per ``bucket`` that it has in the given hash table."""
    slice_size = f"int(size(buckets) div {tables})"
    return derive(
        entries,
        bucket=f"explode(slice(buckets, {table} * {slice_size} + 1, {slice_size}))",
    ).drop("buckets")


def _split_skewed_buckets(entries: DataFrame, part_rows: int) -> DataFrame:
    """Salt each bucket's rows and queries into parts of about ``part_rows``, with one ``meeting`` key per pair of parts.

    Only buckets with more than ``part_rows`` entries are split, which bounds the size of the broadcast table.
    """
    skewed_buckets = aggregate(
        entries,
        ["bucket"],
        row_parts=f"ceil(count_if(NOT is_query) / {part_rows})",
        query_parts=f"ceil(count_if(is_query) / {part_rows})",
    ).where("row_parts * query_parts > 1")
    with_part_counts = entries.join(broadcast(skewed_buckets), "bucket", "left").fillna(
        1, ["row_parts", "query_parts"]
    )
    replicated = derive(
        with_part_counts,
        other="explode(sequence(0, IF(is_query, row_parts, query_parts) - 1))",
    )
    return derive(
        replicated,
        own="pmod(xxhash64(id), IF(is_query, query_parts, row_parts))",
        meeting="IF(is_query, own * row_parts + other, other * row_parts + own)",
    ).select(*entries.columns, "meeting")


def _search_buckets(entries: DataFrame, spec: _VectorSpec, k: int) -> DataFrame:
    """Return each query's top ``k`` rows from every tile of the buckets that it probes."""

    def split_into_tiles(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        return [
            spec.unpacked(table.slice(start, _TILE_ROWS))
            for start in range(0, table.num_rows, _TILE_ROWS)
        ]

    def score_group(group: pa.Table) -> pa.Table:
        is_query = group["is_query"].to_numpy()
        tile_pairs = product(
            split_into_tiles(group.filter(is_query)),
            split_into_tiles(group.filter(~is_query)),
        )
        return pa.Table.from_batches(
            [_score_top_k(*queries, *rows, k) for queries, rows in tile_pairs],
            _SCORED_ARROW_SCHEMA,
        )

    return entries.groupBy("bucket", "meeting").applyInArrow(
        score_group, _SCORED_SCHEMA
    )


def _score_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` vectors by inner product.

    Floating-point rounding in a matrix product depends on a row's position, so the product is only used
    to select candidates, with a tolerance for that error. The final scores are summed in component
    order, which makes them identical in every tile.
    """
    queries = queries.astype(float)
    vectors = vectors.astype(float)
    not_self = query_ids[:, None] != vec_ids
    products = np.where(not_self, queries @ vectors.T, -np.inf)
    kth = max(len(vec_ids) - k, 0)
    tolerance = (
        4
        * np.finfo(float).eps
        * vectors.shape[1]
        * np.abs(queries).sum(axis=1)
        * np.abs(vectors).max()
    )
    query_idx, vec_idx = np.nonzero(
        not_self
        & ~(
            products
            < (np.partition(products, kth, axis=1)[:, kth] - tolerance)[:, None]
        )
    )

    scores = np.zeros(len(query_idx))
    for query_component, vec_component in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_component[query_idx] * vec_component[vec_idx]
    order = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
    positions = np.arange(len(order))
    top_idx = order[
        positions - np.maximum.accumulate(np.where(changes(query_idx), positions, 0))
        < k
    ]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx[top_idx]],
            "vec_id": vec_ids[vec_idx[top_idx]],
            "score": scores[top_idx],
        }
    )


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct rows per query. Spark applies the limit within each task before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        scored.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
        .distinct()
    )
