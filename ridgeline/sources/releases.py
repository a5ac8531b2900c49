"""Several tables that change together.

A release store is a folder of table versions and one small pointer file. The
pointer lists, for every table, the folders that hold its rows. New versions
are written to new folders, and become visible all at once when the pointer is
replaced by a rename. A reader that has opened a release therefore never sees
tables of different releases, and a stop at any moment leaves the old release
or the new one, complete.

A table may be stored in parts, such as years. A release then replaces only
the parts it names; the folders of all others are listed again, not copied.

One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridgeline.sources.writers import hadoop_path

POINTER = "_live.json"
WHOLE = "all"


@dataclass(frozen=True)
class Part:
    """New rows for some parts of a table: the value of ``column`` names a row's part.

    All of ``replaced`` are replaced; those without new rows disappear.
    """

    rows: DataFrame
    column: str
    replaced: list[str]


@dataclass(frozen=True)
class Release:
    """The tables that were live when it was opened."""

    spark: SparkSession
    tables: dict[str, dict]

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """A table, or only some of its parts."""
        table = self.tables[name]
        folders = [folder for part, folder in table["parts"].items() if parts is None or part in parts]
        schema = StructType.fromJson(table["schema"])
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)


class ReleaseStore:
    """The releases below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._written: dict[str, set[str]] = {}

    def live(self) -> Release:
        """The current release; without tables before the first one."""
        fs, pointer = hadoop_path(self.spark, f"{self.root}/{POINTER}")
        if not fs.exists(pointer):
            return Release(self.spark, {})
        stream = fs.open(pointer)
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Release(self.spark, json.loads(text))

    def publish(self, tables: dict[str, DataFrame | Part]) -> Release:
        """Write new versions of ``tables`` and make them live together; tables not named stay as they are.

        If a table cannot be built, what was written is removed and the old
        release stays.
        """
        folder = f"{self.root}/{uuid.uuid4().hex}"
        listed = dict(self.live().tables)
        try:
            for name, new in tables.items():
                listed[name] = self._write(new, f"{folder}/{name}", listed.get(name))
        except BaseException:
            self._remove(folder)
            raise
        self._written[folder] = {part for table in listed.values() for part in table["parts"].values() if folder in part}
        self._switch(listed)
        return Release(self.spark, listed)

    def _write(self, new: DataFrame | Part, folder: str, old: dict | None) -> dict:
        if isinstance(new, DataFrame):
            new.write.parquet(folder)
            return {"schema": new.schema.jsonValue(), "parts": {WHOLE: folder}}
        rows = new.rows.withColumn("part", F.coalesce(F.col(new.column).cast("string"), F.lit("")))
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        fs, path = hadoop_path(self.spark, folder)
        parts = {part: kept for part, kept in (old or {"parts": {}})["parts"].items() if part not in new.replaced}
        for status in fs.listStatus(path):
            if status.isDirectory():
                value = unquote(status.getPath().getName().removeprefix("part="))
                parts["" if value == "__HIVE_DEFAULT_PARTITION__" else value] = status.getPath().toString()
        return {"schema": new.rows.schema.jsonValue(), "parts": parts}

    def _switch(self, tables: dict[str, dict]) -> None:
        """Replace the pointer in one step."""
        fs, pointer = hadoop_path(self.spark, f"{self.root}/{POINTER}")
        _, draft = hadoop_path(self.spark, f"{self.root}/_{uuid.uuid4().hex}.json")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(tables, sort_keys=True).encode()))
        stream.close()
        jvm = self.spark._jvm
        rename = jvm.org.apache.hadoop.fs.Options.Rename
        how = self.spark.sparkContext._gateway.new_array(rename, 1)
        how[0] = rename.OVERWRITE
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self.spark._jsc.hadoopConfiguration()).rename(fs.makeQualified(draft), fs.makeQualified(pointer), how)

    def retire(self) -> None:
        """Remove what this store wrote and the live release no longer lists.

        Call it once nobody reads the earlier releases any more. Folders that
        other runs wrote are left to their owners.
        """
        used = {folder for table in self.live().tables.values() for folder in table["parts"].values()}
        for folder, parts in self._written.items():
            for unused in parts - used if parts & used else [folder]:
                self._remove(unused)

    def _remove(self, folder: str) -> None:
        fs, path = hadoop_path(self.spark, folder)
        fs.delete(path, True)
