"""Versioned Parquet tables with atomic commits and idempotent upserts."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lexikin.sources.files import HadoopFiles, generate_folder_name
from lexikin.sources.journal import Journal, folders_besides
from lexikin.sources.tables import read_parquet

PARTS_PER_MERGE = 8
SMALL_PART_BYTES = 1 << 26


class VersionedTable:
    """A single-writer table made of the Parquet folders (parts) in its latest journal entry.

    A failed write leaves the last committed version intact. Each entry also records the last
    sequence number applied per *source*, so replaying a change is a no-op.

    ``combine`` merges rows that share a key across parts, for example by summing counts. It is
    applied at read time (merge-on-read), so the cost of an upsert depends only on its own rows.
    Once ``PARTS_PER_MERGE`` parts hold the same number of upserts, they are compacted into one,
    which keeps both the part count and write amplification logarithmic. An oversized part, such
    as a base corpus among daily increments, is promoted to the next tier without being rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition_by: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.folder = folder
        self._combine = combine
        self._partition_by = list(partition_by)
        self._journal = Journal(spark, folder)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._journal.latest)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been stored in {self.folder}")
        return self._combine(self._scan(self._journal.latest["parts"]))

    def note(self) -> str | None:
        """Return the note committed by the last ``replace``."""
        return self._journal.latest.get("note")

    def has_applied(self, source: str, sequence_no: int = 0) -> bool:
        """Return whether ``sequence_no`` has already been applied for ``source``."""
        return self._journal.latest.get("applied", {}).get(source, -1) >= sequence_no

    def upsert(
        self, df: DataFrame, source: str | None = None, sequence_no: int = 0
    ) -> bool:
        """Merge rows into the table. Return False without writing if already applied."""
        if self.has_applied(source, sequence_no):
            return False
        retained, to_compact, upserts = self._journal.latest.get("parts", []), [], 1
        while (
            len(tier := [p for p in retained if p["upserts"] == upserts])
            >= PARTS_PER_MERGE - 1
        ):
            upserts *= PARTS_PER_MERGE
            total_bytes = SMALL_PART_BYTES + sum(part.get("bytes", 0) for part in tier)
            oversized = [
                part for part in tier if part.get("bytes", 0) > total_bytes / 2
            ]
            to_compact += [part for part in tier if part not in oversized]
            retained = [p for p in retained if p not in tier] + [
                p | {"upserts": upserts} for p in oversized
            ]
        if to_compact:
            df = self._combine(self._scan(to_compact).unionByName(df))
        applied = {} if source is None else {source: sequence_no}
        self._publish(df, upserts, retained, applied, self.note())
        return True

    def replace(self, df: DataFrame, note: str | None = None) -> None:
        """Atomically overwrite the table with ``df``."""
        self._publish(df, 0, [], {}, note)

    def superseded_folders(self) -> list[str]:
        """List part folders not in the current version. The caller is responsible for cleanup."""
        active_parts = [part["name"] for part in self._journal.latest.get("parts", [])]
        return folders_besides(self.spark, self.folder, "part", active_parts)

    def _publish(
        self,
        df: DataFrame,
        upserts: int,
        kept: list[dict],
        applied: dict,
        note: str | None,
    ) -> None:
        name = generate_folder_name("part")
        df.write.partitionBy(self._partition_by).parquet(f"{self.folder}/{name}")
        n_bytes = HadoopFiles(self.spark).size(f"{self.folder}/{name}")
        self._journal.append(
            {
                "parts": [*kept, {"name": name, "upserts": upserts, "bytes": n_bytes}],
                "note": note,
                "applied": self._journal.latest.get("applied", {}) | applied,
                "schema": df.schema.jsonValue(),
            }
        )

    def _scan(self, parts: list[dict]) -> DataFrame:
        schema = StructType.fromJson(self._journal.latest["schema"])
        part_dfs = [
            read_parquet(self.spark, f"{self.folder}/{part['name']}", schema)
            for part in parts
        ]
        return reduce(DataFrame.unionByName, part_dfs).selectExpr(*schema.names)
