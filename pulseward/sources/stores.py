"""Merge-on-read tables of partitioned Parquet, where write cost scales with the change rather than the table.

Every write atomically commits a new ``version=<n>`` directory. Its rows are partitioned by ``part``,
such as a date, and by ``bucket``, a range of the key hash, and are sorted by that hash and the key.
Its ``_contents.json`` manifest lists the directories, old and new, that make up the table at that
version. Spark does all reading, merging and pruning. A table supports one writer at a time.
"""

import json
import math
import re
from collections.abc import Callable, Collection, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr
from pyspark.sql.types import StructType

from pulseward.functions.sql import any_of, is_in
from pulseward.relational import (
    aggregate,
    derive,
    with_expensive_column,
    join_null_safe,
    project,
    union_by_name,
)
from pulseward.sources.folders import Folder
from pulseward.sources.outputs import (
    BATCH_COLUMN,
    RETRACTED_COLUMN,
    draft_for,
    last_write,
)
from pulseward.sources.tables import coalesce_if_small, is_small

PART, BUCKET = "part", "bucket"
# Default partition for rows whose partition expression is null.
UNDATED_PARTITION = "none"
# Up to this many lookup keys are pushed down to the scan, which then skips non-matching pages.
MAX_PUSHDOWN_KEYS = 500
# Up to this many lookup keys are broadcast; larger sets use a shuffle join.
MAX_BROADCAST_KEYS = 100_000
# Parquet reduces a longer IN list to a min/max range filter.
_KEYS_PER_IN_LIST = 10
_PAGE_ROWS = 2000
# Maximum on-disk size of the deltas whose keys a read broadcasts. They take about 30x as much in memory.
_MAX_BROADCAST_BYTES = 1024 * 1024
_KEY_HASH_COLUMN = "_key_hash"
_VERSION_PATTERN = re.compile(r"version=(\d+)\.(\d+)")
_BUCKET_PATH_PATTERN = re.compile(rf"{PART}=(.*)/{BUCKET}=(\d+)")

# The writer's batch ID and the number of rewrites since that batch.
Version = tuple[int, int]
PartitionFilter = Collection[str] | Callable[[str], bool] | None


class Layer(NamedTuple):
    """The data files that one version wrote for one bucket of one partition."""

    folder: str
    part: str
    bucket: int
    size: int


class MergeOnReadTable:
    """A table with one row per key. The ``partition`` and ``bucket_by`` expressions must be constant per key.

    An upsert only appends its rows. Reads merge the writes for each key using the aggregate expression
    that ``merge`` returns for each column. A row with ``withdrawn`` set to true is a tombstone that
    deletes its key. Columns with a leading underscore are stored for the merge rule but hidden from reads.
    A bucket's newest layers are compacted once there are at least ``merge_after`` of them and the newer
    ones total at least the size of the oldest, so a row is rewritten only when its layer doubles.
    The first write fixes the number of ``buckets``, which defaults to one per 16 cores.

    ``run_by`` lists expressions over the key that split the keys of one ``bucket_by`` value into short
    contiguous runs. They let a read merge large deltas without first sampling the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition: str = "'all'",
        *,
        bucket_by: str | None = None,
        run_by: Sequence[str] = (),
        buckets: int | None = None,
        merge: Callable[[str], str] = last_write,
        merge_after: int = 8,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.layout = [PART, BUCKET, _KEY_HASH_COLUMN, *keys]
        self._partition = f"coalesce(string({partition}), '{UNDATED_PARTITION}')"
        self._bucket_by = bucket_by or keys[0]
        self._buckets = buckets or min(
            math.ceil(spark.sparkContext.defaultParallelism / 16), 256
        )
        self._merge_rule = merge
        self._merge_after = merge_after
        self._run_by = run_by
        self._contents: dict[Version, dict] = {}
        self._written_here: set[str] = set()

    def versions(self, before: int | None = None) -> list[Version]:
        """Return the committed versions in ascending order, optionally only those preceding batch ``before``."""
        matches = map(
            _VERSION_PATTERN.fullmatch, Folder(self.spark, self.path).names("version=")
        )
        versions = sorted((int(match[1]), int(match[2])) for match in matches if match)
        return [
            version for version in versions if before is None or version[0] < before
        ]

    def notes(self, before: int | None = None) -> dict:
        """Return the table metadata recorded by writers, such as the retention cutoff."""
        return self._as_of(before)["notes"]

    def parts(self, before: int | None = None) -> list[str]:
        """Return the non-empty partitions in ascending order."""
        return sorted({layer.part for layer in self._as_of(before)["layers"]})

    def read(
        self, parts: PartitionFilter = None, *, before: int | None = None
    ) -> DataFrame:
        """Read all partitions, or those selected by name or predicate, optionally as of the start of batch ``before``."""
        return self.scan(parts, before=before).drop(PART, BUCKET)

    def scan(
        self, parts: PartitionFilter = None, *, before: int | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but keep the ``part`` and ``bucket`` columns so that filters can prune partitions."""
        manifest = self._as_of(before)
        buckets = _group_by_bucket(_filter_layers(manifest["layers"], parts))
        rows = self._load(
            manifest, [layers[0] for layers in buckets if len(layers) == 1]
        )
        broadcast_buckets, shuffle_buckets = _split_broadcastable_buckets(
            [layers for layers in buckets if len(layers) > 1]
        )
        if shuffle_buckets:
            writes = self._load(
                manifest, [layer for layers in shuffle_buckets for layer in layers]
            )
            rows = union_by_name(rows, self._merged_for_reading(writes))
        if broadcast_buckets:
            base_df = self._load(manifest, [layers[0] for layers in broadcast_buckets])
            delta_df = self._load(
                manifest,
                [layer for layers in broadcast_buckets for layer in layers[1:]],
            )
            # Spark broadcasts the small set of changed keys, so the base rows aren't shuffled.
            # Including the partition in the join condition propagates partition filters to the deltas.
            changed_keys = project(
                delta_df, _part=PART, _key=f"struct({', '.join(self.keys)})"
            )
            join_condition = expr(
                f"{PART} = _part AND struct({', '.join(self.keys)}) = _key"
            )
            changed_df, unchanged_df = (
                base_df.join(changed_keys, join_condition, how)
                for how in ("semi", "anti")
            )
            rows = union_by_name(
                rows, unchanged_df, self._merged(union_by_name(changed_df, delta_df))
            )
        return _drop_tombstones_and_metadata(rows)

    def lookup(
        self,
        keys_df: DataFrame,
        parts: PartitionFilter = None,
        *,
        before: int | None = None,
        where: str = "true",
    ) -> DataFrame | None:
        """Return the rows whose ``bucket_by`` value is in the first column of ``keys_df``, or None if never written.

        Only the buckets for those keys are read. If ``keys_df`` has a ``part`` column, the read is also
        limited to those partitions. ``where`` filters the scan further and may reference only key columns.
        """
        manifest = self._as_of(before)
        if manifest["columns"] is None:
            return None
        layers, key_column = (
            _filter_layers(manifest["layers"], parts),
            f"`{keys_df.columns[0]}`",
        )
        part_expr = f"string({PART})" if PART in keys_df.columns else "string(NULL)"
        bucketed_keys = project(
            keys_df,
            key=key_column,
            part=part_expr,
            **_bucketing_expressions(key_column, manifest["buckets"]),
        ).distinct()
        key_sample = (
            bucketed_keys.limit(MAX_PUSHDOWN_KEYS + 1).collect() if layers else []
        )
        bucket_rows = (
            key_sample
            if len(key_sample) <= MAX_PUSHDOWN_KEYS
            else aggregate(bucketed_keys, [PART, BUCKET], size="count(*)").collect()
        )
        target_buckets = {(row[PART], row[BUCKET]) for row in bucket_rows}
        layers = [
            layer
            for layer in layers
            if {(layer.part, layer.bucket), (None, layer.bucket)} & target_buckets
        ]
        rows = coalesce_if_small(self._load(manifest, layers)).where(where)
        if len(key_sample) <= MAX_PUSHDOWN_KEYS:
            hash_chunks = batched(
                sorted({row[_KEY_HASH_COLUMN] for row in key_sample}), _KEYS_PER_IN_LIST
            )
            rows = rows.where(
                any_of([is_in(_KEY_HASH_COLUMN, chunk) for chunk in hash_chunks])
            )
            rows = rows.where(
                _null_safe_in_sql(self._bucket_by, {row.key for row in key_sample})
            )
        else:
            join_strategy = (
                "broadcast"
                if sum(row.size for row in bucket_rows) <= MAX_BROADCAST_KEYS
                else "merge"
            )
            join_keys = project(keys_df, _key=key_column).distinct().hint(join_strategy)
            rows = join_null_safe(
                derive(rows, _key=self._bucket_by), join_keys, ["_key"], "semi"
            )
        return _drop_tombstones_and_metadata(
            self._merged(rows) if len(_group_by_bucket(layers)) < len(layers) else rows
        ).drop(PART, BUCKET)

    def arrange(self, writes: DataFrame) -> DataFrame:
        """Range-partition ``writes`` to match the table's file layout and add the ``layout`` columns.

        Grouping by the layout and then upserting needs no further shuffle or sort, so a load shuffles
        only once. ``writes`` is evaluated twice, first for sampling, and should be cheap to compute.
        """
        layout_exprs = {PART: self._partition} | _bucketing_expressions(
            self._bucket_by, self._as_of(None)["buckets"]
        )
        # Recomputing the layout columns after the shuffle is cheaper than shuffling them.
        return derive(
            self._in_ranges(
                writes, [layout_exprs.get(name, name) for name in self.layout]
            ),
            **layout_exprs,
        )

    def combine(self, writes: DataFrame) -> DataFrame:
        """Reduce a batch of writes to one row per key using the merge rule, preserving any :meth:`arrange` layout."""
        keys = self.layout if _KEY_HASH_COLUMN in writes.columns else self.keys
        merge_exprs = {
            name: self._merge_rule(name) for name in writes.columns if name not in keys
        }
        return aggregate(
            derive(writes, **{BATCH_COLUMN: "0L"}), keys, **merge_exprs
        ).select(writes.columns)

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int,
        *,
        replacing: PartitionFilter = (),
        **notes: object,
    ) -> bool:
        """Upsert ``rows``, at most one per key. Skip the write and return False if this or a later batch is committed.

        Existing rows in the ``replacing`` partitions are dropped without being read.
        """
        versions = self.versions()
        if versions and versions[-1][0] >= batch_id:
            return False
        manifest = self._last_of(versions)
        dropped_layers = set(_filter_layers(manifest["layers"], replacing))
        retained_layers = [
            layer for layer in manifest["layers"] if layer not in dropped_layers
        ]
        arranged = _KEY_HASH_COLUMN in rows.columns
        rows = self._placed(rows, manifest, batch_id)
        if layers_to_compact := {
            layer
            for layers in _group_by_bucket(retained_layers)
            for layer in self._due(layers)
        }:
            buckets_to_compact = list(
                {f"{layer.part}/{layer.bucket}" for layer in layers_to_compact}
            )
            needs_compaction = concat_ws("/", PART, BUCKET).isin(buckets_to_compact)
            rows = union_by_name(
                rows.where(~needs_compaction),
                self._merged(
                    union_by_name(
                        rows.where(needs_compaction),
                        self._load(manifest, layers_to_compact),
                    )
                ),
            )
            retained_layers = [
                layer for layer in retained_layers if layer not in layers_to_compact
            ]
            # A tombstone can be dropped once its bucket has no older layers.
            retained_buckets = list(
                {f"{layer.part}/{layer.bucket}" for layer in retained_layers}
            )
            rows = rows.where(
                expr(f"{RETRACTED_COLUMN} IS NOT TRUE")
                | concat_ws("/", PART, BUCKET).isin(retained_buckets)
            )
        manifest = manifest | {
            "layers": retained_layers,
            "notes": manifest["notes"] | notes,
        }
        self._write(
            rows, (batch_id, 0), manifest, arranged=arranged and not layers_to_compact
        )
        # Retain the previous version until the next batch, in case this batch is retried.
        self._discard_own(*versions[-1:], (batch_id, 0))
        return True

    def overwrite(self, rows: DataFrame, batch_id: int) -> bool:
        """Like :meth:`upsert`, but replace the whole table with ``rows``."""
        return self.upsert(rows, batch_id, replacing=None)

    def rewrite(
        self,
        parts: PartitionFilter,
        change: Callable[[DataFrame], DataFrame],
        *,
        dropping: PartitionFilter = (),
        **notes: object,
    ) -> None:
        """Rewrite ``parts`` by applying ``change`` to their rows, and drop the ``dropping`` partitions without reading them."""
        versions = self.versions()
        manifest, (batch_id, rewrite_count) = self._last_of(versions), versions[-1]
        rewritten_layers, dropped_layers = (
            _filter_layers(manifest["layers"], part_filter)
            for part_filter in (parts, dropping)
        )
        writes = self._in_ranges(self._load(manifest, rewritten_layers), self.layout)
        rows = change(self._merged(writes).where(f"{RETRACTED_COLUMN} IS NOT TRUE"))
        removed_layers = {*rewritten_layers, *dropped_layers}
        retained_layers = [
            layer for layer in manifest["layers"] if layer not in removed_layers
        ]
        manifest = manifest | {
            "layers": retained_layers,
            "notes": manifest["notes"] | notes,
        }
        self._write(
            rows,
            (batch_id, rewrite_count + 1),
            manifest,
            arranged=bool(rewritten_layers),
        )
        self._discard_own((batch_id, rewrite_count + 1))

    def replace(
        self, parts: PartitionFilter, rows: DataFrame | None = None, **notes: object
    ) -> None:
        """Between batches, drop ``parts`` without reading them and write any replacement ``rows`` for them."""
        replacement_df = (
            None
            if rows is None
            else self._placed(rows, self._as_of(None), self.versions()[-1][0])
        )
        self.rewrite(
            (),
            lambda empty_df: union_by_name(empty_df, replacement_df),
            dropping=parts,
            **notes,
        )

    def superseded(self) -> list[str]:
        """List the directories the latest version no longer references. Those from earlier runs are left for the owner to delete."""
        referenced_dirs = {layer.folder for layer in self._as_of(None)["layers"]}
        stored_dirs = Folder(self.spark, self.path).sizes(
            f"version=*/{PART}=*/{BUCKET}=*"
        )
        return [
            f"{self.path}/{folder}"
            for folder in stored_dirs
            if folder not in referenced_dirs
        ]

    def _as_of(self, before: int | None) -> dict:
        return self._last_of(self.versions(before))

    def _last_of(self, versions: list[Version]) -> dict:
        if not versions:
            return {
                "columns": None,
                "buckets": self._buckets,
                "layers": [],
                "notes": {},
            }
        if versions[-1] not in self._contents:
            manifest = json.loads(
                Folder(
                    self.spark, f"{self.path}/{_version_dir_name(versions[-1])}"
                ).read_text("_contents.json")
            )
            self._contents[versions[-1]] = manifest | {
                "layers": [Layer(*layer) for layer in manifest["layers"]]
            }
        return self._contents[versions[-1]]

    def _due(self, layers: list[Layer]) -> list[Layer]:
        for start in range(len(layers) - self._merge_after + 1):
            if sum(layer.size for layer in layers[start + 1 :]) >= layers[start].size:
                return layers[start:]
        return []

    def _placed(self, rows: DataFrame, manifest: dict, batch_id: int) -> DataFrame:
        metadata_exprs = (
            {}
            if RETRACTED_COLUMN in rows.columns
            else {RETRACTED_COLUMN: "boolean(NULL)"}
        )
        metadata_exprs[BATCH_COLUMN] = f"{batch_id}L"
        if _KEY_HASH_COLUMN in rows.columns:
            return project(
                rows,
                f"* EXCEPT ({PART}, {_KEY_HASH_COLUMN}, {BUCKET})",
                PART,
                _KEY_HASH_COLUMN,
                BUCKET,
                **metadata_exprs,
            )
        # If Spark could constant-fold the partition column, it would drop the sort before the write.
        with_partition_df = with_expensive_column(rows, PART, self._partition)
        return derive(
            with_partition_df,
            **metadata_exprs,
            **_bucketing_expressions(self._bucket_by, manifest["buckets"]),
        )

    @staticmethod
    def _in_ranges(rows: DataFrame, range_exprs: Sequence[str]) -> DataFrame:
        """Range-partition large inputs, which colocates each key's writes but splits a skewed day or patient across tasks."""
        return (
            rows.coalesce(1)
            if is_small(rows)
            else rows.repartitionByRange(*map(expr, range_exprs))
        )

    def _merged_for_reading(self, writes: DataFrame) -> DataFrame:
        """Merge writes for a read, which needs no ordering. Like ranges, runs compress well in the shuffle and split a skewed patient."""
        if not self._run_by or is_small(writes):
            return self._merged(self._in_ranges(writes, self.layout))
        run_hash = f"xxhash64({_KEY_HASH_COLUMN}, {', '.join(self._run_by)})"
        return self._merged(
            derive(writes.repartition(expr(run_hash)), _run=run_hash), "_run"
        )

    def _merged(self, writes: DataFrame, *extra_keys: str) -> DataFrame:
        keys = [*self.layout, *extra_keys]
        merge_exprs = {
            name: self._merge_rule(name)
            for name in writes.columns
            if name not in (*keys, BATCH_COLUMN, RETRACTED_COLUMN)
        }
        tombstone_expr = f"IF(count({RETRACTED_COLUMN}) > 0, coalesce({last_write(RETRACTED_COLUMN)}, false), NULL)"
        return aggregate(
            writes,
            keys,
            **merge_exprs,
            **{RETRACTED_COLUMN: tombstone_expr, BATCH_COLUMN: f"max({BATCH_COLUMN})"},
        ).select(writes.columns)

    def _load(self, manifest: dict, layers: Collection[Layer]) -> DataFrame:
        if manifest["columns"] is None:
            raise ValueError(f"there is no table at {self.path}")
        schema = StructType.fromJson(manifest["columns"]).add("version", "string")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{layer.folder}" for layer in layers)
        ).drop("version")

    def _write(
        self, rows: DataFrame, version: Version, manifest: dict, *, arranged: bool
    ) -> None:
        output_df = rows
        if not arranged:
            # Rebalancing writes one file per small bucket and splits skewed buckets across tasks.
            output_df = (
                rows.coalesce(1)
                if is_small(rows)
                else rows.hint("rebalance", PART, BUCKET)
            )
        writer = output_df.sortWithinPartitions(self.layout).write.option(
            "parquet.page.row.count.limit", _PAGE_ROWS
        )
        with draft_for(
            self.spark, f"{self.path}/{_version_dir_name(version)}"
        ) as staging_path:
            # Bulk loads and rewrites benefit from stronger compression. Micro-batches keep the session's faster codec.
            writer.partitionBy(PART, BUCKET).parquet(
                staging_path, compression="zstd" if arranged else None
            )
            sizes = Folder(self.spark, staging_path).sizes(f"{PART}=*/{BUCKET}=*")
            bucket_matches = (
                (_BUCKET_PATH_PATTERN.fullmatch(bucket_path), size)
                for bucket_path, size in sizes.items()
            )
            new_layers = [
                Layer(
                    f"{_version_dir_name(version)}/{match[0]}",
                    match[1],
                    int(match[2]),
                    size,
                )
                for match, size in bucket_matches
            ]
            manifest = manifest | {
                "columns": rows.schema.jsonValue(),
                "layers": manifest["layers"] + new_layers,
            }
            Folder(self.spark, staging_path).write_text(
                "_contents.json", json.dumps(manifest)
            )
        self._contents[version] = manifest
        self._written_here |= {
            _version_dir_name(version),
            *(layer.folder for layer in new_layers),
        }

    def _discard_own(self, *retained_versions: Version) -> None:
        """Delete directories that no retained version references, but only those written by this instance."""
        self._contents = {
            version: self._contents[version] for version in retained_versions
        }
        referenced_dirs = {
            layer.folder
            for manifest in self._contents.values()
            for layer in manifest["layers"]
        }
        referenced_dirs |= {
            folder.partition("/")[0] for folder in referenced_dirs
        } | set(map(_version_dir_name, retained_versions))
        for folder in self._written_here - referenced_dirs:
            Folder(self.spark, f"{self.path}/{folder}").discard()
        self._written_here &= referenced_dirs


def _version_dir_name(version: Version) -> str:
    return f"version={version[0]}.{version[1]}"


def _bucketing_expressions(key: str, buckets: int) -> dict[str, str]:
    bucket_expr = (
        f"int(shiftright(shiftrightunsigned(xxhash64({key}), 32) * {buckets}, 32))"
    )
    return {_KEY_HASH_COLUMN: f"xxhash64({key})", BUCKET: bucket_expr}


def _filter_layers(layers: list[Layer], parts: PartitionFilter) -> list[Layer]:
    if parts is None:
        return layers
    return [
        layer
        for layer in layers
        if (parts(layer.part) if callable(parts) else layer.part in parts)
    ]


def _group_by_bucket(layers: list[Layer]) -> list[list[Layer]]:
    buckets = {}
    for layer in layers:
        buckets.setdefault((layer.part, layer.bucket), []).append(layer)
    return list(buckets.values())


def _split_broadcastable_buckets(
    buckets: list[list[Layer]],
) -> tuple[list[list[Layer]], list[list[Layer]]]:
    """Split buckets into those whose deltas fit the shared broadcast budget, least changed first, and the rest."""
    broadcast_buckets = []
    shuffle_buckets = []
    remaining_bytes = _MAX_BROADCAST_BYTES
    for layers in sorted(
        buckets, key=lambda layers: sum(layer.size for layer in layers) / layers[0].size
    ):
        if (delta_bytes := sum(layer.size for layer in layers[1:])) <= remaining_bytes:
            broadcast_buckets.append(layers)
            remaining_bytes -= delta_bytes
        else:
            shuffle_buckets.append(layers)
    return broadcast_buckets, shuffle_buckets


def _null_safe_in_sql(key: str, values: set) -> str:
    in_predicates = [is_in(key, values - {None})] if values - {None} else []
    return any_of(in_predicates + [f"{key} IS NULL"] * (None in values))


def _drop_tombstones_and_metadata(rows: DataFrame) -> DataFrame:
    internal_columns = (name for name in rows.columns if name.startswith("_"))
    return rows.where(f"{RETRACTED_COLUMN} IS NOT TRUE").drop(
        RETRACTED_COLUMN, BATCH_COLUMN, *internal_columns
    )
