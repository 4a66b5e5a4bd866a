"""Sets of Parquet tables that change together: versioned folders and one small record per commit.

A set is a folder.  Each run writes new rows to folders of its own below it and
then one record to ``commits``, which says where every table lies.  A record
counts once Spark has marked it complete, so readers see all tables as they
were before a run or all as they are after it, wherever the run may stop.
Rows that didn't change are not written again: a table can lie in several
folders, and a new version can keep the folders of the old one.

Of two runs that write to a set at once, the later commit fails.  Folders of stopped runs and of old
versions stay until somebody removes them; readers ignore them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT = "version long, tables map<string, array<string>>, marks map<string, string>"


class TableSet:
    """The tables of ``root`` as of its last commit, and the next version of them while it is written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        found = self._versions()
        last = None
        for version in found:
            if self._exists(f"commits/{version}/_SUCCESS"):
                last = spark.read.schema(COMMIT).parquet(f"{self.root}/commits/{version}").first()
                break
        self.version = last.version if last else 0
        self.tables: dict[str, list[str]] = dict(last.tables) if last else {}
        #: What writers note with a version, such as the last delivery in it.
        self.marks: dict[str, str] = dict(last.marks) if last else {}
        #: A commit that stopped halfway leaves its number unused.
        self._next = max([0, *found]) + 1
        self._folder = f"{self._next}-{uuid.uuid4().hex[:12]}"

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _exists(self, name: str) -> bool:
        path = self._path(name)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def _versions(self) -> list[int]:
        """The numbers of all commits, the newest first; reading one record then costs the same after any number."""
        if not self._exists("commits"):
            return []
        path = self._path("commits")
        folders = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(path)
        names = (folder.getPath().getName() for folder in folders)
        return sorted((int(name) for name in names if name.isdigit()), reverse=True)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """A table with what :meth:`replace` and :meth:`append` have written so far."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*(f"{self.root}/{folder}" for folder in self.tables[name]))

    def replace(self, name: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write the table anew for the next version; returns it as written."""
        self.tables[name] = [self._write(name, rows, partition_by)]
        return self.read(name, rows.schema)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Write more rows of the table for the next version; returns the whole table."""
        self.tables[name] = [*self.tables.get(name, ()), self._write(name, rows)]
        return self.read(name, rows.schema)

    def _write(self, name: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        folder = f"{self._folder}/{name}-{uuid.uuid4().hex[:8]}"
        rows.write.mode("errorifexists").parquet(f"{self.root}/{folder}", partitionBy=partition_by or None)
        return folder

    def commit(self) -> int:
        """Let readers see the new version; returns its number."""
        record = json.dumps({"version": self._next, "tables": self.tables, "marks": self.marks})
        row = self.spark.range(0, 1, 1, 1).select(F.from_json(F.lit(record), COMMIT).alias("record")).select("record.*")
        row.write.mode("errorifexists").parquet(f"{self.root}/commits/{self._next}")
        self.version, self._next = self._next, self._next + 1
        self._folder = f"{self._next}-{uuid.uuid4().hex[:12]}"
        return self.version
