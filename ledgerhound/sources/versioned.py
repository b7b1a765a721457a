"""Versioned, append-only table storage.

Each write goes to a new subfolder and is committed by creating an empty marker file with its name.
A job that fails mid-write therefore leaves the previous state readable. No data is ever deleted.
"""

import json
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerhound.sources.files import Location

FULL = "full"
CHANGES = "changes"

_MERGED = "after"
# Commit markers are grouped into folders by version range, so finding the latest avoids a full listing.
_MARKERS_PER_FOLDER = 256


def merged_version_kind(base_number: int) -> str:
    """Return the kind for a compacted version that supersedes all versions after ``base_number``."""
    return f"{_MERGED}{base_number}"


class Version(NamedTuple):
    """A committed version. ``FULL`` supersedes all versions up to its number; ``CHANGES`` is a delta on top of them."""

    number: int
    kind: str
    path: str

    @property
    def builds_on(self) -> int:
        """The highest version number that this version does not supersede."""
        if self.kind == CHANGES:
            return self.number - 1
        return 0 if self.kind == FULL else int(self.kind.removeprefix(_MERGED))


class VersionedFolder:
    """A folder of numbered, immutable versions. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def current(self) -> list[Version]:
        """Return the versions that make up the current state, oldest first. All others are safe to delete."""
        return list(self._newest_first())[::-1]

    def last_number(self) -> int:
        """Return the latest version number, or 0 if nothing has been committed."""
        return next((version.number for version in self._newest_first()), 0)

    def newest(self) -> Version:
        versions = self.current()
        if not versions:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}")
        return versions[-1]

    @contextmanager
    def new_version(self, kind: str = FULL, number: int | None = None) -> Iterator[str]:
        """Yield the output path for a new version, and commit it if the block succeeds."""
        number = number or self.last_number() + 1
        name = f"{number:012d}-{kind}-{uuid.uuid4().hex[:12]}"
        yield f"{self.path}/{name}"
        Location(
            self.spark,
            f"{self.path}/_committed/{number - number % _MARKERS_PER_FOLDER:012d}/{name}",
        ).touch()

    def _newest_first(self) -> Iterator[Version]:
        max_number = math.inf
        for folder in reversed(Location(self.spark, f"{self.path}/_committed").names()):
            if max_number and int(folder) <= max_number:
                # When two versions share a number, the full snapshot sorts last and so takes precedence.
                for name in reversed(
                    Location(self.spark, f"{self.path}/_committed/{folder}").names()
                ):
                    number, kind, _ = name.split("-")
                    if int(number) <= max_number:
                        version = Version(int(number), kind, f"{self.path}/{name}")
                        max_number = version.builds_on
                        yield version


class KeyedTable:
    """A merge-on-read Parquet table with one current row per non-null key.

    An upsert writes only the changed rows. After ``max_changes`` upserts the table is compacted
    into a full snapshot, which bounds the number of versions a reader has to merge.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_changes: int = 16
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.key = list(key)
        self.max_changes = max_changes

    @property
    def version(self) -> int:
        """The latest version number, or 0 before the first write."""
        return self.folder.last_number()

    def notes(self) -> dict:
        """Return the ``notes`` metadata stored with the latest version."""
        return self._description(self.folder.newest())["notes"]

    def replace(
        self, rows: DataFrame, version: int | None = None, notes: Mapping | None = None
    ) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(rows, FULL, self._checked(version), notes)

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        delete_condition: Column | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Upsert ``rows`` (one per key), deleting the keys of any that match ``delete_condition``."""
        versions = self.folder.current()
        is_deleted = F.lit(False) if delete_condition is None else delete_condition
        if not versions:
            self.replace(rows.filter(~is_deleted), version, notes)
            return
        version = version or versions[-1].number + 1
        changes_df = rows.withColumns(
            {"_removed": is_deleted, "_version": F.lit(version).cast("long")}
        )
        self._write(changes_df, CHANGES, self._checked(version), notes)
        if len(versions) > self.max_changes:
            self._write(self.read(), FULL, version, notes)

    def read(self) -> DataFrame:
        """Return the current rows by applying any deltas to the latest full snapshot."""
        snapshot, *deltas = self.folder.current() or [self.folder.newest()]
        base_df = self._read([snapshot])
        if not deltas:
            return base_df
        changes_df = self._read(deltas)
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        latest_df = changes_df.withColumn("_age", recency_rank).filter(
            "_age = 1 AND NOT _removed"
        )
        unchanged_df = base_df.join(changes_df.select(*self.key), self.key, "left_anti")
        return latest_df.select(*base_df.columns).unionByName(unchanged_df)

    def _checked(self, version: int | None) -> int | None:
        if version is not None and version <= self.version:
            raise ValueError(
                f"Cannot write version {version}: {self.folder.path} is already at version {self.version}"
            )
        return version

    def _read(self, versions: list[Version]) -> DataFrame:
        schema = StructType.fromJson(self._description(versions[-1])["schema"])
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )

    def _description(self, version: Version) -> dict:
        return json.loads(Location(self.spark, f"{version.path}/_table.json").read())

    def _write(
        self, rows: DataFrame, kind: str, version: int | None, notes: Mapping | None
    ) -> None:
        metadata = {"schema": rows.schema.jsonValue(), "notes": dict(notes or {})}
        with self.folder.new_version(kind, version) as path:
            rows.write.parquet(path)
            Location(self.spark, f"{path}/_table.json").write(
                json.dumps(metadata).encode()
            )
