"""A keyed Parquet table in which a merge rewrites only the buckets that contain changed keys.

Rows are bucketed by the leading bits of their key's hash. Buckets are numbered like the nodes of a binary heap, so an
oversized bucket splits on its next write without affecting the others (extendible hashing). Each version is a manifest
listing every bucket's folder. It is committed after the data, so readers only see complete versions, and unchanged
buckets are shared between versions.

Even a small delta touches every bucket if its keys are spread out. Large buckets therefore store small changes in a
merge-on-read patch: a file with a marker for each changed key, plus the new rows. A bucket is compacted only once its
patch grows too large. The total number of patched keys is bounded, so readers can apply patches without a shuffle.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from ironferry.sinks.stored import VersionedTable, scan_folders
from ironferry.sql import (
    collection_literal,
    constant_table,
    identifier,
    quote_identifiers,
)
from ironferry.storage import Storage
from ironferry.workspace import collect_bounded

INITIAL_BUCKETS = range(8, 16)
ROWS_SETTING = "spark.ironferry.bucket.rows"
BUCKET_ROWS = 1_000_000
# Minimum row count for a bucket to be patched, and the maximum fraction of its rows that a patch may cover.
PATCH_FROM_SETTING = "spark.ironferry.patch.from_rows"
PATCH_FROM_ROWS = 10_000
MAX_PATCH_FRACTION = 0.2
# Maximum number of keys across all patches of a table. Readers broadcast these keys.
PATCH_KEYS_SETTING = "spark.ironferry.patch.keys"
PATCH_KEYS = 1_000_000
MAX_BUCKETS = 2_000_000
BUCKET, IS_MARK = "key_bucket", "marks_key"
MANIFEST_SCHEMA = (
    "bucket int, folder string, rows bigint, patch string, marks bigint, label string"
)
NET_ROW_CHANGE = (
    "sum(CASE datalake_operation WHEN 'I' THEN 1 WHEN 'D' THEN -1 ELSE 0 END)"
)


class Bucket(NamedTuple):
    """A bucket's folder relative to the table (None if empty) and its approximate row count.

    Its ``patch``, if any, overrides the rows of at most ``marks`` keys.
    """

    folder: str | None = None
    rows: int = 0
    patch: str | None = None
    marks: int = 0


class Manifest(NamedTuple):
    """A table version and its buckets by ID. ``label`` is a writer-supplied description of the version's contents."""

    version: int = 0
    buckets: Mapping[int, Bucket] = dict.fromkeys(INITIAL_BUCKETS, Bucket())
    label: str | None = None


def _descendant_buckets(bucket_id: int, levels: int) -> range:
    return range(bucket_id << levels, (bucket_id + 1) << levels)


@dataclass(frozen=True)
class BucketedTable:
    """A hash-bucketed table in ``folder``. Buckets split above ``spark.ironferry.bucket.rows`` (default 1,000,000)."""

    spark: SparkSession
    folder: str
    schema: StructType | str
    keys: Sequence[str]
    _manifests: dict[int, Manifest] = field(
        default_factory=lambda: {0: Manifest()}, init=False, repr=False
    )

    @property
    def _log(self) -> VersionedTable:
        return VersionedTable(self.spark, self.folder, MANIFEST_SCHEMA)

    def manifest(self, as_of: int | None = None) -> Manifest:
        """Return the latest manifest, or the latest at or before version ``as_of``. Version 0 is the empty table."""
        commits = self._log.versions()
        version = max(
            (number for number in commits if as_of is None or number <= as_of),
            default=0,
        )
        if version not in self._manifests:
            rows = collect_bounded(
                scan_folders(self.spark, [commits[version]], MANIFEST_SCHEMA),
                MAX_BUCKETS,
                "buckets",
            )
            buckets = {
                row.bucket: Bucket(row.folder, row.rows, row.patch, row.marks or 0)
                for row in rows
            }
            self._manifests[version] = Manifest(version, buckets, rows[0].label)
        return self._manifests[version]

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest version, or as of the given version."""
        return self._scan(self.manifest(as_of).buckets.values())

    def merge(
        self,
        delta: DataFrame,
        apply_changes: Callable[[DataFrame], DataFrame],
        version: int | None = None,
        label: str | None = None,
    ) -> None:
        """Merge a delta with the key columns and ``datalake_operation``, committing ``version`` or the next version.

        ``apply_changes`` receives existing rows, including all that match the delta's keys, and returns their new
        state. It must not modify other keys. Only buckets affected by the delta are read or written.
        """
        current, affected = self.manifest(), {}
        counts_df = delta.groupBy(expr(self._bucket_of(current.buckets))).agg(
            expr(NET_ROW_CHANGE), expr("count(*)")
        )
        for bucket_id, net_rows, num_changes in collect_bounded(
            counts_df, MAX_BUCKETS, "buckets"
        ):
            bucket = current.buckets[bucket_id]
            affected[bucket_id] = bucket._replace(
                rows=bucket.rows + net_rows, marks=bucket.marks + num_changes
            )
        unchanged = {
            bucket_id: bucket
            for bucket_id, bucket in current.buckets.items()
            if bucket_id not in affected
        }
        patched = self._worth_patching(
            affected, marked_elsewhere=sum(b.marks for b in unchanged.values())
        )
        rewrite_sizes = {
            bucket_id: bucket.rows
            for bucket_id, bucket in affected.items()
            if bucket_id not in patched
        }
        existing_df = self._scan(affected[bucket_id] for bucket_id in rewrite_sizes)
        written = {}
        if patched:
            delta_keys_df = delta.where(
                f"{self._bucket_of(patched)} IS NOT NULL"
            ).select(*map(identifier, self.keys))
            patch_keys_df = (
                self._marked(patched.values()).union(delta_keys_df).distinct()
            )
            existing_df = existing_df.union(
                self._by_keys(self._scan(patched.values()), patch_keys_df, "semi")
            )
            merged_df = apply_changes(existing_df).unionByName(
                patch_keys_df.withColumn(IS_MARK, expr("true")),
                allowMissingColumns=True,
            )
            written = self._write(merged_df, rewrite_sizes, patched)
        elif rewrite_sizes:
            written = self._write(apply_changes(existing_df), rewrite_sizes, {})
        self._commit(
            Manifest(version or current.version + 1, unchanged | written, label)
        )

    def replace(
        self, df: DataFrame, expected_rows: int, label: str | None = None
    ) -> None:
        """Overwrite the table with ``df`` as the next version, deriving the bucket count from ``expected_rows``."""
        sizes = dict.fromkeys(INITIAL_BUCKETS, expected_rows // len(INITIAL_BUCKETS))
        self._commit(
            Manifest(self.manifest().version + 1, self._write(df, sizes, {}), label)
        )

    def _setting(self, name: str, default: int) -> int:
        return int(self.spark.conf.get(name, str(default)))

    def _worth_patching(
        self, affected: Mapping[int, Bucket], marked_elsewhere: int
    ) -> dict[int, Bucket]:
        """Select buckets to patch within the table's key budget, preferring the most post-merge rows per patched key."""
        min_rows = self._setting(PATCH_FROM_SETTING, PATCH_FROM_ROWS)
        max_rows = self._setting(ROWS_SETTING, BUCKET_ROWS)
        budget = self._setting(PATCH_KEYS_SETTING, PATCH_KEYS) - marked_elsewhere
        selected = {}
        for bucket_id, bucket in sorted(
            affected.items(), key=lambda item: (-item[1].rows / item[1].marks, item[0])
        ):
            if (
                self.keys
                and min_rows <= bucket.rows <= max_rows
                and bucket.marks <= min(MAX_PATCH_FRACTION * bucket.rows, budget)
            ):
                selected[bucket_id], budget = bucket, budget - bucket.marks
        return selected

    def _bucket_of(self, bucket_ids: Iterable[int]) -> str:
        """Build a SQL expression that maps a row's key to one of ``bucket_ids``, or NULL if none matches."""
        bits = max(bucket_ids).bit_length() - 1
        bucket_by_leaf = {
            leaf: bucket_id
            for bucket_id in bucket_ids
            for leaf in _descendant_buckets(
                bucket_id, bits + 1 - bucket_id.bit_length()
            )
        }
        directory = collection_literal(
            [bucket_by_leaf.get(leaf) for leaf in _descendant_buckets(1, bits)],
            "array<int>",
        )
        return f"{directory}[int(shiftrightunsigned(xxhash64({quote_identifiers(self.keys) or 0}), {64 - bits}))]"

    def _files(
        self, folders: Iterable[str | None], schema: StructType | str
    ) -> DataFrame:
        return scan_folders(
            self.spark,
            [f"{self.folder}/{folder}" for folder in folders if folder],
            schema,
        )

    def _patches(self, buckets: Iterable[Bucket]) -> DataFrame:
        base_schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        return self._files(
            (bucket.patch for bucket in buckets),
            StructType(list(base_schema)).add(IS_MARK, "boolean"),
        )

    def _marked(self, buckets: Iterable[Bucket]) -> DataFrame:
        return self._patches(buckets).where(IS_MARK).select(*map(identifier, self.keys))

    def _by_keys(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        join_condition = " AND ".join(
            f"held.{key} <=> marked.{key}" for key in map(identifier, self.keys)
        )
        return df.alias("held").join(
            keys_df.alias("marked").hint("broadcast"), expr(join_condition), how
        )

    def _scan(self, buckets: Iterable[Bucket]) -> DataFrame:
        buckets = list(buckets)
        df = self._files(
            (bucket.folder for bucket in buckets if not bucket.patch), self.schema
        )
        if patched := [bucket for bucket in buckets if bucket.patch]:
            base_df = self._files((bucket.folder for bucket in patched), self.schema)
            patch_df = self._patches(patched).where(f"{IS_MARK} IS NULL").drop(IS_MARK)
            df = df.union(self._by_keys(base_df, self._marked(patched), "anti")).union(
                patch_df
            )
        return df

    def _write(
        self, df: DataFrame, sizes: Mapping[int, int], patched: Mapping[int, Bucket]
    ) -> dict[int, Bucket]:
        """Rewrite the buckets in ``sizes``, splitting them by expected row count, and write patches for ``patched``."""
        max_rows, split_sizes = self._setting(ROWS_SETTING, BUCKET_ROWS), {}
        for bucket_id, size in sizes.items():
            levels = (max(size - 1, 0) // max_rows).bit_length()
            split_sizes |= dict.fromkeys(
                _descendant_buckets(bucket_id, levels), max(size, 0) >> levels
            )
        batch_dir = f"buckets/{uuid4().hex[:12]}"
        bucket_ids = [*split_sizes, *patched]
        bucket_col = expr(
            f"coalesce({self._bucket_of(bucket_ids)}, raise_error('a row has the key of another bucket'))"
        )
        bucketed_df = df.withColumn(BUCKET, bucket_col).repartition(
            len(bucket_ids), BUCKET
        )
        bucketed_df.write.parquet(
            f"{self.folder}/{batch_dir}", partitionBy=BUCKET, compression="snappy"
        )
        written_dirs = Storage(self.spark, self.folder).find(
            f"{self.folder}/{batch_dir}", f"{BUCKET}=*"
        )
        folders = {
            int(name.partition("=")[2]): f"{batch_dir}/{name}" for name in written_dirs
        }
        rewritten = {
            bucket_id: Bucket(folders.get(bucket_id), size)
            for bucket_id, size in split_sizes.items()
        }
        return rewritten | {
            bucket_id: bucket._replace(patch=folders[bucket_id])
            for bucket_id, bucket in patched.items()
        }

    def _commit(self, manifest: Manifest) -> None:
        rows = (
            {"bucket": bucket_id, "label": manifest.label} | bucket._asdict()
            for bucket_id, bucket in manifest.buckets.items()
        )
        self._log.commit(
            constant_table(self.spark, rows, MANIFEST_SCHEMA), manifest.version
        )
        self._manifests[manifest.version] = manifest
