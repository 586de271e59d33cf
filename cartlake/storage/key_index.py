"""A sorted index of a table's keys, for frequent point lookups."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.storage.lake import Lake
from cartlake.storage.layout import cluster_by_keys

KEYS_PER_FILE = 5_000_000


class KeyIndex:
    """The distinct ``key`` values of table ``source``, stored as table ``name`` in the same layer.

    The index is rebuilt on the next lookup whenever the source version changes.
    """

    def __init__(
        self,
        lake: Lake,
        source: tuple[str, str],
        key: str,
        name: str,
        keys_per_file: int,
    ) -> None:
        self._lake = lake
        self._source = source
        self._key = key
        self._keys_per_file = keys_per_file
        self._index = lake.table(source[0], name)
        self._files: Column | None = None

    def around(self, df: DataFrame) -> DataFrame:
        """Read only the index files whose min/max range covers a key in ``df``."""
        self._follow_source()
        key = F.col(self._key)
        matching_files = F.filter(
            self._files, lambda file: key.between(file["low"], file["high"])
        )
        paths_df = (
            df.select(key)
            .distinct()
            .select(F.explode(matching_files["path"]))
            .distinct()
        )
        reader = self._lake.spark.read.schema(self._index.schema)
        return reader.parquet(*(unquote(path) for (path,) in paths_df.collect()))

    def _follow_source(self) -> None:
        source = self._lake.table(*self._source)
        index = self._index
        if index.state.get("source_version") != source.version:
            keys_df = source.read().select(self._key).dropna().distinct()
            num_files = source.read().count() // self._keys_per_file + 1
            index.replace(
                cluster_by_keys(keys_df, [self._key], num_files),
                {"source_version": source.version},
            )
            self._files = None
        if self._files is None:
            key_ranges = self._spans().collect()
            columns = [F.lit([row[i] for row in key_ranges]) for i in range(3)]
            key_type = index.schema[self._key].dataType.simpleString()
            self._files = F.arrays_zip(*columns).cast(
                f"array<struct<path: string, low: {key_type}, high: {key_type}>>"
            )

    def _spans(self) -> DataFrame:
        """Return each file's min and max key, taken from its first and last row.

        Aggregating all string keys by file would make Spark sort them, each with its file path.
        """
        keys_df = self._index.read().select(
            self._key, "_metadata.file_path", "_metadata.row_index"
        )
        last_index_df = keys_df.groupBy("file_path").agg(
            F.max("row_index").alias("last_index")
        )
        bounds_df = keys_df.join(F.broadcast(last_index_df), "file_path").filter(
            "row_index IN (0, last_index)"
        )
        return bounds_df.groupBy("file_path").agg(F.min(self._key), F.max(self._key))
