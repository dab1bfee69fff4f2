"""Versions of one large table that share what did not change.

The rows are dealt into hash buckets by a key. A new version writes only the buckets
that changed; its manifest entry points to them and, for all others, to the files of
earlier versions. So a change of a few keys costs a few buckets, every version reads as a
whole table, and readers see a version only once it is complete.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable

from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scan_catalog.sources.tree import resolve
from scan_catalog.sources.versions import VersionedTable


class BucketedTable(VersionedTable):
    """A versioned table of the given schema, dealt by ``key``, a column or an expression over its columns.

    One task writes one bucket, so ``n_buckets`` should leave each at some hundred
    megabytes. An existing table keeps the number it was made with. One writer at a time
    is assumed.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: Column, n_buckets: int = 32):
        super().__init__(spark, root)
        self.schema, self.key = schema, key
        newest = self.entry()
        self.n_buckets = newest["n_buckets"] if newest else n_buckets

    def bucket_of(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.n_buckets)).cast("int")

    def read(self, version: str | None = None, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """The named or newest version, or only some of its buckets; ``None`` when there is no version yet."""
        entry = self.entry(version)
        if entry is None:
            return None
        wanted = entry["buckets"] if buckets is None else {str(b) for b in buckets}
        paths = sorted(path for bucket, path in entry["buckets"].items() if bucket in wanted)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, df: DataFrame, name: str | None = None, buckets: Iterable[int] | None = None, **facts) -> str:
        """A new version: ``df`` holds all rows of the given ``buckets`` (all, if ``None``), the others stay as they are.

        ``facts`` are kept in the manifest entry.
        """
        entry = self.entry()
        parts = dict(entry["buckets"]) if entry and buckets is not None else {}
        rewritten = None if buckets is None else {str(b) for b in buckets}
        if rewritten is None or rewritten:
            path = self._new_folder()
            dealt = df.select(*self.schema.names).withColumn("__bucket", self.bucket_of(self.key)).repartition("__bucket")
            dealt.write.mode("errorifexists").partitionBy("__bucket").parquet(path)
            filesystem, base = resolve(path)
            folders = [i.base_name for i in filesystem.get_file_info(pafs.FileSelector(base)) if i.type == pafs.FileType.Directory]
            written = {f.rpartition("=")[2]: posixpath.join(path, f) for f in folders if f.startswith("__bucket=")}
            if rewritten is not None and not written.keys() <= rewritten:
                raise ValueError("the new rows belong to buckets that this version was to leave as they are")
            parts = {b: p for b, p in parts.items() if b not in rewritten} if rewritten is not None else {}
            parts |= written
        return self._record(name, n_buckets=self.n_buckets, buckets=parts, **facts)
