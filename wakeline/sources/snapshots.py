"""Tables of Parquet datasets that change in one step.

A commit writes its data files where no reader looks, lists all files of the new
version with their bounds, and makes the list visible by renaming its folder. So
readers see all of a commit or nothing of it, also when it replaces many
datasets or stops half-way, and a reader that has begun keeps its version.
Needs a file system on which a folder is renamed in one step.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.sources.tables import path_exists


class CommitConflict(RuntimeError):
    """Another commit was faster; its changes must be read before trying again."""


class SnapshotTable:
    """Rows of ``schema`` in one dataset for each value of ``key``.

    ``bounded`` names columns whose smallest and largest values are listed for
    every file, so that :meth:`read` can leave files out. Files hold at most
    ``rows_per_file`` rows, in the order of ``order``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: str, bounded: Sequence[str] = (),
        order: Sequence[Column] = (), rows_per_file: int = 5_000_000,
    ):
        self.spark, self.folder, self.key, self.bounded = spark, folder.rstrip("/"), key, list(bounded)
        self.schema: T.StructType = T.StructType.fromDDL(schema)
        self.order, self.rows_per_file = list(order), rows_per_file
        types = {field.name: field.dataType.simpleString() for field in self.schema}
        limits = "".join(f", least_{c} {types[c]}, most_{c} {types[c]}" for c in self.bounded)
        self.files_schema = f"dataset string, path string, n_rows bigint{limits}"

    def version(self) -> int:
        """The newest version; 0 before the first commit."""
        if not path_exists(self.spark, f"{self.folder}/versions"):
            return 0
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/versions")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        return max((int(status.getPath().getName()) for status in found), default=0)

    def files(self, version: int | None = None) -> DataFrame:
        """The data files of a version, the newest by default; a dataset without rows has no path."""
        version = self.version() if version is None else version
        if not version:
            return self.spark.createDataFrame([], self.files_schema)
        return self.spark.read.schema(self.files_schema).parquet(f"{self.folder}/versions/{version}/files")

    def applied(self, schema: str) -> DataFrame:
        """The ``applied`` rows of all commits, such as the deliveries that the table holds."""
        version = self.version()
        path = f"{self.folder}/versions/{version}/applied"
        if not version or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read(self, only: Column | None = None) -> DataFrame:
        """The rows of the newest version, from files whose entry in :meth:`files` meets ``only``."""
        files = self.files().filter("path is not null")
        paths = [f"{self.folder}/data/{row['path']}" for row in (files if only is None else files.filter(only)).select("path").collect()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame, datasets: Iterable[str] = (), applied: DataFrame | None = None) -> int:
        """Replaces every dataset that ``rows`` or ``datasets`` names, in one step, and returns the new version.

        A dataset in ``datasets`` without rows becomes empty. ``applied`` rows
        are added to those of earlier commits in the same step.
        """
        before, run = self.version(), uuid.uuid4().hex
        files = self._write(rows, run)
        named = self.spark.createDataFrame([(name,) for name in sorted(set(datasets))], "dataset string")
        empty = named.join(files, "dataset", "left_anti")
        listed = files.unionByName(empty, allowMissingColumns=True)
        kept = self.files(before).join(listed.select("dataset").distinct(), "dataset", "left_anti")
        staged = f"{self.folder}/staged/{run}"
        kept.unionByName(listed).coalesce(1).write.parquet(f"{staged}/files")
        if applied is not None:
            earlier = self.applied(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in applied.schema))
            earlier.unionByName(applied).coalesce(1).write.parquet(f"{staged}/applied")
        elif before and path_exists(self.spark, f"{self.folder}/versions/{before}/applied"):
            self.spark.read.parquet(f"{self.folder}/versions/{before}/applied").write.parquet(f"{staged}/applied")
        self._publish(staged, before + 1)
        return before + 1

    def _ordered(self, rows: DataFrame) -> DataFrame:
        """The rows by dataset and ``order``, whose expressions are computed once a row, not in every comparison."""
        order = {f"_order_{i}": column for i, column in enumerate(self.order)}
        rows = rows.withColumns(order).repartitionByRange("dataset", *order)
        return rows.sortWithinPartitions("dataset", *order).drop(*order)

    def _write(self, rows: DataFrame, run: str) -> DataFrame:
        """Writes the rows and lists their files."""
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        rows = self._ordered(rows.select(*columns, F.col(self.key).alias("dataset")))
        target = f"{self.folder}/data/{run}"
        rows.write.option("compression", "snappy").option("maxRecordsPerFile", self.rows_per_file).partitionBy("dataset").parquet(target)
        # File paths are percent-encoded, in which a plus sign stands for itself.
        path = F.url_decode(F.replace(F.substring_index("_metadata.file_path", f"/{run}/", -1), F.lit("+"), F.lit("%2B")))
        limits = [limit(c).alias(f"{name}_{c}") for c in self.bounded for name, limit in (("least", F.min), ("most", F.max))]
        found = self.spark.read.schema(self.schema).parquet(target).groupBy(
            F.col(self.key).alias("dataset"), F.concat(F.lit(f"{run}/"), path).alias("path")
        ).agg(F.count(F.lit(1)).alias("n_rows"), *limits)
        return self.spark.createDataFrame(found.collect(), self.files_schema)

    def _publish(self, staged: str, version: int) -> None:
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        hadoop = jvm.org.apache.hadoop.fs
        target = hadoop.Path(f"{self.folder}/versions/{version}")
        files = target.getFileSystem(conf)
        files.mkdirs(target.getParent())
        # Unlike the older call, this one never moves a folder into one that exists.
        context = hadoop.FileContext.getFileContext(files.getUri(), conf)
        none = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            context.rename(files.makeQualified(hadoop.Path(staged)), files.makeQualified(target), none)
        except Exception as error:
            if path_exists(self.spark, f"{self.folder}/versions/{version}"):
                raise CommitConflict(f"version {version} of {self.folder} was committed by someone else") from error
            raise
