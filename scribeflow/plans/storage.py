"""Folder tables with all-or-nothing commits.

A table is a folder of parts.  Each part is written by one Spark job into its
own sub-folder, and Spark's committer writes ``_SUCCESS`` only after every
task's output has been moved into place, so a part without it is an aborted
write and readers skip it.  Parts carry a generation number: ``overwrite``
starts a new generation and ``append`` adds a part to the current one.  The
table is the union of the committed parts of the newest generation, so a job
that stops part way leaves the table exactly as it was, and a restart simply
writes again.  Paths go through Hadoop's FileSystem, so any shared storage the
cluster mounts works.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PART = re.compile(r"^g(\d{6})-p(\d{6})-([0-9a-f]{32})(?:-t([0-9A-Za-z_]+))?$")


class FolderTable:
    """A Parquet table stored as committed parts under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._folders: list[str] = []       # columns that each part has folders for
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def tokens(self) -> set[str]:
        """Tokens of committed parts of the newest generation (see ``append``)."""
        out = set()
        for p in self.parts():
            m = _PART.match(p.rsplit("/", 1)[-1])
            if m and m.group(4):
                out.add(m.group(4))
        return out

    def _committed(self) -> list[tuple[int, int, str]]:
        root = self._Path(self.path)
        if not self._fs.exists(root):
            return []
        out = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            m = _PART.match(name)
            if m and status.isDirectory() and self._fs.exists(self._Path(f"{self.path}/{name}/_SUCCESS")):
                out.append((int(m.group(1)), int(m.group(2)), f"{self.path}/{name}"))
        return sorted(out)

    def parts(self) -> list[str]:
        """Committed parts of the newest generation."""
        committed = self._committed()
        if not committed:
            return []
        gen = committed[-1][0]
        return [p for g, _, p in committed if g == gen]

    def exists(self) -> bool:
        return bool(self._committed())

    def read(self) -> DataFrame:
        parts = self.parts()
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*parts)

    def _write(self, df: DataFrame, gen: int, seq: int, token: str | None = None) -> str:
        target = f"{self.path}/g{gen:06d}-p{seq:06d}-{uuid.uuid4().hex}"
        if token:
            target += f"-t{token}"
        names = [f.name for f in self.schema.fields]
        df.select(*names, *self._folders).write.mode("errorifexists").partitionBy(*self._folders).parquet(target)
        return target

    def overwrite(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Replace the table's rows with ``df`` in one commit."""
        committed = self._committed()
        gen = committed[-1][0] + 1 if committed else 1
        self._write(df, gen, 0, token)
        return self.read()

    def append(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Add ``df``'s rows in one commit.

        With a ``token`` (letters, digits, '_'), an append whose token is already
        committed is skipped, so a retried batch is written at most once.
        """
        if token is not None and token in self.tokens():
            return self.read()
        committed = self._committed()
        gen = committed[-1][0] if committed else 1
        seq = max((s for g, s, _ in committed if g == gen), default=-1) + 1
        self._write(df, gen, seq, token)
        return self.read()


class KeyedTable(FolderTable):
    """A table whose rows are replaced by ``key``, at a cost that follows the update's size.

    Rows lie in ``buckets`` folders by a hash of their key.  An update writes a part with new
    versions of the buckets it touches and leaves all other files alone; readers take the
    newest version of each bucket.  So an update that stops part way changes nothing, and
    running it again gives the same table.  Null is a key like others; rows without any value
    are not kept.  The number of buckets is fixed when a table is first written.  Superseded
    versions stay on disk, for readers that still use them, until the storage expires them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, buckets: int = 64) -> None:
        super().__init__(spark, path, schema)
        self.key, self.buckets = key, buckets
        self._folders = [f"bucket_of_{buckets}"]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key).cast(self.schema[self.key].dataType)), F.lit(self.buckets)).cast("int")

    def _buckets_of(self, keys: DataFrame) -> list[int]:
        return sorted(n for n, in keys.select(self._bucket()).distinct().collect())

    def _versions(self) -> dict[int, str]:
        """The newest folder of each bucket."""
        newest = {}
        for part in self.parts():
            for status in self._fs.listStatus(self._Path(part)):
                name, _, number = status.getPath().getName().partition("=")
                if number and name != self._folders[0]:
                    raise ValueError(f"{self.path} was written with {name}, not {self._folders[0]}")
                if number:
                    newest[int(number)] = f"{part}/{name}={number}"
        return newest

    def _read(self, buckets: list[int] | None = None) -> DataFrame:
        paths = [path for n, path in self._versions().items() if buckets is None or n in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).dropna("all")

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """All rows, or those of ``keys``, for which only their buckets are read."""
        if keys is None:
            return self._read()
        return self._read(self._buckets_of(keys)).join(*self._same_key(keys), "left_semi")

    def _same_key(self, keys: DataFrame) -> tuple[DataFrame, Column]:
        return keys.select(F.col(self.key).alias("__key")), F.col(self.key).eqNullSafe(F.col("__key"))

    def _placed(self, rows: DataFrame, buckets: list[int]) -> DataFrame:
        """``rows`` with their bucket, and an empty row for each bucket, so that one left without rows is replaced too."""
        folder = self._folders[0]
        empty = self.spark.createDataFrame([(n,) for n in buckets], f"{folder} int")
        return (rows.select(*self.schema.names).withColumn(folder, self._bucket())
                .unionByName(empty, allowMissingColumns=True).hint("rebalance", folder))

    def overwrite(self, df: DataFrame, token: str | None = None) -> DataFrame:
        return super().overwrite(self._placed(df, list(range(self.buckets))), token)

    def append(self, df: DataFrame, token: str | None = None) -> DataFrame:
        raise NotImplementedError("rows of a keyed table are replaced")

    def replace(self, keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Remove the stored rows of ``keys`` and add ``rows``, whose keys are among them, in one commit."""
        buckets = self._buckets_of(keys)
        if buckets:
            kept = self._read(buckets).join(*self._same_key(keys), "left_anti")
            super().append(self._placed(kept.unionByName(rows.select(*self.schema.names)), buckets))
        return self.read()
