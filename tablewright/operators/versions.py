"""Tables that change in one step and keep their older versions.

Rows are written to a folder of their own, which no reader looks at. Then one small file appears that names the
folders, the schema and the time of the new version. Before it, readers see all old rows; after it, all new ones.
A write that fails removes its folder and leaves the table as it was.

    <table>/rows/<id>/              rows of one write
    <table>/versions/<n>-<time>     a version; the greatest n is the current one
    <table>/expired/<n>             a version that can't be read any more

A table has one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..workspace import names_in, publish_text, read_text, remove_own


class NoSuchVersion(LookupError):
    """There was no version at that time, or it has expired."""


class NewFields(ValueError):
    """Rows have fields that the table lacks, and adding fields isn't allowed."""


class TypeConflict(ValueError):
    """A field has another type than in the table."""


def merge_types(declared: T.DataType, incoming: T.DataType, add_fields: bool, path: str = "row") -> T.DataType:
    """``declared`` with the fields that only ``incoming`` has, at every level, as NULLABLE ones at the end.

    Fields match by exact name. ``incoming`` may lack some; other differences are refused.
    """
    if isinstance(declared, T.StructType) and isinstance(incoming, T.StructType):
        new = {f.name: f for f in incoming.fields}
        fields = [
            T.StructField(f.name, merge_types(f.dataType, new.pop(f.name).dataType, add_fields, f"{path}.{f.name}") if f.name in new else f.dataType, True, f.metadata)
            for f in declared.fields
        ]
        if new and not add_fields:
            raise NewFields(f"{path} has new fields: {', '.join(new)}")
        return T.StructType(fields + [T.StructField(f.name, f.dataType, True, f.metadata) for f in new.values()])
    if isinstance(declared, T.ArrayType) and isinstance(incoming, T.ArrayType):
        return T.ArrayType(merge_types(declared.elementType, incoming.elementType, add_fields, f"{path}[]"))
    if isinstance(declared, T.MapType) and isinstance(incoming, T.MapType) and declared.keyType == incoming.keyType:
        return T.MapType(declared.keyType, merge_types(declared.valueType, incoming.valueType, add_fields, f"{path}{{}}"))
    if declared != incoming:
        raise TypeConflict(f"{path} is {incoming.simpleString()}, in the table {declared.simpleString()}")
    return declared


@dataclass(frozen=True)
class Version:
    """``at``: when it was published, in epoch microseconds."""

    number: int
    at: int

    @property
    def file(self) -> str:
        return f"{self.number:010d}-{self.at}"


class VersionedTable:
    """The table in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._own_folders: set[str] = set()

    def versions(self) -> list[Version]:
        """All versions that can be read, oldest first."""
        names = (name.split("-") for name in names_in(self.spark, f"{self.path}/versions") if name[0].isdigit())
        expired = set(names_in(self.spark, f"{self.path}/expired"))
        return sorted((Version(int(n), int(at)) for n, at in names if str(int(n)) not in expired), key=lambda v: v.number)

    def _contents(self, version: Version) -> tuple[T.StructType, list[str]]:
        stored = json.loads(read_text(self.spark, f"{self.path}/versions/{version.file}"))
        return T.StructType.fromJson(stored["schema"]), stored["folders"]

    def _at(self, as_of: int | None) -> Version:
        """The version of an instant. One that has expired isn't replaced by an older one."""
        live = self.versions()
        names = (name.split("-") for name in names_in(self.spark, f"{self.path}/versions") if name[0].isdigit())
        known = [int(n) for n, at in names if as_of is None or int(at) <= as_of]
        found = [v for v in live if known and v.number == max(known)]
        if not found:
            raise NoSuchVersion(f"{self.path}: no version {'yet' if as_of is None else f'of {as_of}'}")
        return found[0]

    def read(self, as_of: int | None = None) -> DataFrame:
        """The current rows, or those at an instant (epoch microseconds). Rows written before a field was added
        have NULL there."""
        schema, folders = self._contents(self._at(as_of))
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/rows/{folder}" for folder in folders))

    def replace(self, rows: DataFrame, at: int | None = None, audit: Callable[[DataFrame], None] | None = None) -> Version:
        """Make ``rows`` the whole table, with their schema. ``audit`` may look at the written rows and raise to
        stop them."""
        return self._publish(rows, rows.schema, [], at, audit)

    def append(self, rows: DataFrame, at: int | None = None, add_fields: bool = False, audit: Callable[[DataFrame], None] | None = None) -> Version:
        """Add ``rows``. New columns and new nested fields join the table's schema if ``add_fields``, and are
        refused otherwise, before anything is written."""
        schema, folders = self._contents(self._at(None))
        return self._publish(rows, merge_types(schema, rows.schema, add_fields), folders, at, audit)

    def _publish(self, rows: DataFrame, schema: T.StructType, folders: list[str], at: int | None, audit: Callable | None) -> Version:
        known = [int(name.split("-")[0]) for name in names_in(self.spark, f"{self.path}/versions") if name[0].isdigit()]
        version = Version(max(known, default=0) + 1, time.time_ns() // 1000 if at is None else at)
        folder = uuid.uuid4().hex
        self._own_folders.add(folder)
        try:
            rows.write.parquet(f"{self.path}/rows/{folder}")
            if audit:
                audit(self.spark.read.schema(rows.schema).parquet(f"{self.path}/rows/{folder}"))
            contents = json.dumps({"schema": schema.jsonValue(), "folders": [*folders, folder]})
            publish_text(self.spark, f"{self.path}/versions/{version.file}", contents)
        except BaseException:
            if version not in self.versions():
                remove_own(self.spark, f"{self.path}/rows/{folder}", self.path)
            raise
        return version

    def expire(self, before: int) -> list[str]:
        """Give up versions that were replaced at ``before`` or earlier; the current one stays.

        Removes their rows where this object wrote them and no later version needs them. Returns the folders that
        others wrote, for their owner to remove.
        """
        versions = self.versions()
        old = [v for v, following in zip(versions, versions[1:], strict=False) if following.at <= before]
        needed = {folder for v in versions if v not in old for folder in self._contents(v)[1]}
        spare = {folder for v in old for folder in self._contents(v)[1]} - needed
        for v in old:
            publish_text(self.spark, f"{self.path}/expired/{v.number}", "")
        for folder in spare & self._own_folders:
            remove_own(self.spark, f"{self.path}/rows/{folder}", self.path)
        return sorted(f"{self.path}/rows/{folder}" for folder in spare - self._own_folders)
