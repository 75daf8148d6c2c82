"""A table of the latest record per key, where upsert cost scales with the size of the changes."""

import json
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tallyrank.operators.revisions import upsert_latest_records, get_latest_records
from tallyrank.sources.filesystem import HadoopPath
from tallyrank.sources.scratch import scratch_scope
from tallyrank.sources.sinks import store
from tallyrank.sources.versions import VersionedTable

BUCKET_ROWS = 1_000_000

_MANIFEST = "layers.json"


class _Layer(NamedTuple):
    folder: str
    rows: int
    buckets: int


class KeyedTable:
    """An LSM-style table of Parquet *layers* under ``root``, each with at most one row per key.

    Each run appends its changes as a layer and compacts it with preceding layers of up to twice its
    size. This keeps the layer count low and write amplification logarithmic. Each run also writes a
    manifest of active layers; a retention job may delete directories that the latest manifest does
    not reference.

    With ``bucket_by``, large layers are hash-bucketed on that column so that ``layers`` can prune
    most of their files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        version: Sequence[str],
        bucket_by: str | None = None,
        bucket_rows: int = BUCKET_ROWS,
    ):
        self.history = VersionedTable(spark, root)
        self._spark, self._root, self._keys, self._version = (
            spark,
            self.history.root,
            keys,
            version,
        )
        self._bucket_by = bucket_by
        self._bucket_rows = bucket_rows

    def upsert(self, label: str, changes: DataFrame) -> bool:
        """Upsert ``changes`` as the run ``label``. Return False if it is already committed.

        The row with the highest ``version`` values takes precedence, so late or replayed changes
        never overwrite newer data.
        """
        if self.history.find(label):
            return False
        with scratch_scope(self._spark), self.history.new_run(label) as run_dir:
            layers = self._manifest()[1] if self.history.latest() else []
            latest_df = store(
                get_latest_records(changes, self._keys, self._version),
                f"{run_dir}/changes",
            )
            relative_dir = run_dir.removeprefix(f"{self._root}/")
            to_compact = [_Layer(f"{relative_dir}/changes", latest_df.count(), 1)]
            while layers and layers[-1].rows <= 2 * sum(
                layer.rows for layer in to_compact
            ):
                to_compact.insert(0, layers.pop())
            layers.append(
                self._compact(to_compact, changes.schema, f"{relative_dir}/merged")
            )
            manifest = {"schema": changes.schema.jsonValue(), "layers": layers}
            HadoopPath(self._spark, f"{run_dir}/{_MANIFEST}").make_file(
                json.dumps(manifest).encode()
            )
        return True

    def read(self) -> DataFrame:
        """Return the latest record for each key."""
        return self._merge(self.layers())

    def layers(self, lookup_df: DataFrame | None = None) -> list[DataFrame]:
        """Return the layers, oldest first, pruned to the buckets of ``lookup_df`` if given."""
        schema, layers = self._manifest()
        return [self._open(layer, schema, lookup_df) for layer in layers]

    def _manifest(self) -> tuple[StructType, list[_Layer]]:
        latest = self.history.latest()
        if latest is None:
            raise FileNotFoundError(f"no run has been committed to {self._root}")
        manifest = json.loads(
            HadoopPath(self._spark, f"{latest.folder}/{_MANIFEST}").read()
        )
        return StructType.fromJson(manifest["schema"]), [
            _Layer(*layer) for layer in manifest["layers"]
        ]

    def _open(
        self, layer: _Layer, schema: StructType, lookup_df: DataFrame | None
    ) -> DataFrame:
        df = self._spark.read.schema(schema).parquet(f"{self._root}/{layer.folder}")
        if lookup_df is not None and layer.buckets > 1:
            target_buckets = (
                lookup_df.select(self._bucket(layer.buckets)).distinct().collect()
            )
            df = df.filter(col("__bucket").isin([row[0] for row in target_buckets]))
        return df.drop("__bucket")

    def _compact(
        self, layers: list[_Layer], schema: StructType, output_dir: str
    ) -> _Layer:
        """Compact ``layers`` into one layer, deriving the bucket count from their row counts."""
        total_rows = sum(layer.rows for layer in layers)
        num_buckets = max(total_rows // self._bucket_rows, 1) if self._bucket_by else 1
        if len(layers) == num_buckets == 1:
            return layers[0]
        merged_df = self._merge([self._open(layer, schema, None) for layer in layers])
        writer = merged_df.write
        if num_buckets > 1:
            bucketed_df = merged_df.withColumn("__bucket", self._bucket(num_buckets))
            writer = bucketed_df.hint("rebalance", "__bucket").write.partitionBy(
                "__bucket"
            )
        writer.parquet(f"{self._root}/{output_dir}")
        layer = _Layer(output_dir, total_rows, num_buckets)
        return layer._replace(rows=self._open(layer, schema, None).count())

    def _merge(self, layers: list[DataFrame]) -> DataFrame:
        base_df, *deltas = layers
        if not deltas:
            return base_df
        return upsert_latest_records(
            base_df, reduce(DataFrame.union, deltas), self._keys, self._version
        )

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self._bucket_by), lit(num_buckets))
