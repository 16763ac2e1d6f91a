"""Publish results with atomic commits.

Each commit writes Parquet to a new directory and then adds a small JSON manifest listing the
directories that make up each table. Readers use the latest manifest, so they never see partial output
from a failed run, and the previous version stays readable until the new manifest is written.
Published files are never renamed or overwritten.

    <location>/_commits/00000002.json
    <location>/00000002-<random>/<table>/...

Each location supports only one writer at a time.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shoal.functions.sql import quote
from shoal.operators.joins import join_null_safe
from shoal.operators.ordering import top_rows
from shoal.session import run_concurrently, unique_folder_path
from shoal.sources.folders import RUN_ID, Folder

COMMITS_DIR = "_commits"

# Tiered compaction: this many upserts or appends are compacted into one part, then this many such parts, and so on.
# This keeps the part count low while rewriting each row only a logarithmic number of times.
COMPACTION_FAN_IN = 4


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with `rows`, optionally partitioned by `partition_by`.

    If `values` is given, only those partitions are overwritten.
    """

    rows: DataFrame
    partition_by: str | None = None
    values: Sequence[int | str] | None = None


@dataclass(frozen=True)
class Upsert:
    """Upsert `rows`, which must be unique by `key`, using merge-on-read."""

    rows: DataFrame
    key: Sequence[str]


@dataclass(frozen=True)
class Append:
    """Append `rows` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Summary:
    """Overwrite the table with `summarize` applied to the rows written to table `source` in the same commit."""

    source: str
    summarize: Callable[[DataFrame], DataFrame]


Change = Replace | Upsert | Append | Summary


class Store:
    """The published tables at one location, with metadata (`details`) about the runs that wrote them."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)
        self._folder = Folder(spark, location)
        self._record = {"version": 0, "details": {}, "tables": {}}
        if manifest_files := [
            name for name in self._folder.entries(COMMITS_DIR) if name.endswith(".json")
        ]:
            self._record = json.loads(
                self._folder.read_text(f"{COMMITS_DIR}/{manifest_files[-1]}")
            )

    @classmethod
    def at(cls, spark: SparkSession, location: str | None, job_name: str) -> "Store":
        """Open the store at `location`, or a new store in the shared directory if no location is given."""
        return cls(spark, location or unique_folder_path(spark, job_name))

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._record["version"]

    @property
    def details(self) -> dict:
        """The metadata merged across all commits, with the latest value for each key."""
        return self._record["details"]

    @property
    def tables(self) -> list[str]:
        """The names of the published tables."""
        return sorted(self._record["tables"])

    def paths(self, table: str) -> list[str]:
        """Return a table's Parquet directories, oldest first. A fully overwritten table has only one."""
        return [
            self._folder.path_of(f"{part['folder']}/{table}")
            for part in self._entry(table)["parts"]
        ]

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return _merge_parts(self._read_parts(table), self._entry(table).get("key"))

    def commit(self, changes: Mapping[str, Change | DataFrame], **details) -> None:
        """Apply changes to multiple tables atomically. A plain DataFrame overwrites its table."""
        version = self.version + 1
        details = json.loads(json.dumps({**self.details, **details}))
        data_dir = self._folder.create(f"{version:08d}")
        data_changes = {
            table: change
            for table, change in changes.items()
            if not isinstance(change, Summary)
        }
        try:
            write_results = run_concurrently(
                self.spark,
                *(
                    partial(self._write, data_dir, *change)
                    for change in data_changes.items()
                ),
            )
            entries = dict(zip(data_changes, write_results, strict=True))
            for table in changes.keys() - data_changes.keys():
                reader = self.spark.read.schema(
                    StructType.fromJson(entries[changes[table].source]["schema"])
                )
                source_df = reader.parquet(
                    self._folder.path_of(f"{data_dir}/{changes[table].source}")
                )
                entries[table] = self._write(
                    data_dir, table, changes[table].summarize(source_df)
                )
        except Exception:
            self._folder.remove_if_own(data_dir)
            raise
        manifest = {
            "version": version,
            "run": RUN_ID,
            "details": details,
            "tables": self._record["tables"] | entries,
        }
        self._folder.write_text(
            f"{COMMITS_DIR}/{version:08d}.json", json.dumps(manifest, indent=1)
        )
        self._record = manifest

    def superseded(self) -> list[str]:
        """List the data directories no longer referenced by any table, for use by a retention policy."""
        return [self._folder.path_of(name) for name in self._superseded_names()]

    def discard_own_superseded(self) -> None:
        """Delete superseded directories written by any `Store` instance in this run. Those of other runs are kept."""
        for name in self._superseded_names():
            self._folder.remove_if_own(name)

    def _superseded_names(self) -> list[str]:
        referenced_dirs = {
            part["folder"]
            for entry in self._record["tables"].values()
            for part in entry["parts"]
        }
        candidate_dirs = [
            name
            for name in self._folder.entries()
            if name[:8].isdigit() and int(name[:8]) <= self.version
        ]
        return [name for name in candidate_dirs if name not in referenced_dirs]

    def _entry(self, table: str) -> dict:
        if table not in self._record["tables"]:
            raise FileNotFoundError(f"No table {table} is published at {self.location}")
        return self._record["tables"][table]

    def _read_parts(self, table: str) -> list[DataFrame]:
        """Read the table's parts, oldest first, excluding partitions overwritten by later parts."""
        entry, part_dfs = self._entry(table), []
        schema = StructType.fromJson(entry["schema"])
        for part_number, path in enumerate(self.paths(table), start=1):
            df = (
                self.spark.read.schema(schema)
                .parquet(path)
                .selectExpr(*map(quote, schema.names))
            )
            if overwritten_partitions := [
                value
                for later_part in entry["parts"][part_number:]
                for value in later_part.get("values", [])
            ]:
                df = df.filter(
                    ~col(entry["partition_by"])
                    .isin(overwritten_partitions)
                    .eqNullSafe(True)
                )
            part_dfs.append(df)
        return part_dfs

    def _write(self, data_dir: str, table: str, change: Change | DataFrame) -> dict:
        """Write a new part for one table and return the table's entry for the next manifest."""
        change = Replace(change) if isinstance(change, DataFrame) else change
        parts = self._entry(table)["parts"] if table in self.tables else []
        path = self._folder.path_of(f"{data_dir}/{table}")
        if isinstance(change, Replace):
            entry = _write_replacement(change, parts, path)
        else:
            entry = self._write_addition(table, change, parts, path)
        entry["parts"][-1]["folder"] = data_dir
        return {**entry, "schema": change.rows.schema.jsonValue()}

    def _write_addition(
        self, table: str, change: Upsert | Append, parts: list[dict], path: str
    ) -> dict:
        key_columns = list(change.key) if isinstance(change, Upsert) else None
        retained_parts, commit_count = parts, 1
        while [
            part.get("commits") for part in retained_parts[1 - COMPACTION_FAN_IN :]
        ] == [commit_count] * (COMPACTION_FAN_IN - 1):
            retained_parts, commit_count = (
                retained_parts[: 1 - COMPACTION_FAN_IN],
                commit_count * COMPACTION_FAN_IN,
            )
        parts_to_compact = (
            self._read_parts(table)[len(retained_parts) :] if commit_count > 1 else []
        )
        _merge_parts([*parts_to_compact, change.rows], key_columns).write.parquet(path)
        return {
            "key": key_columns,
            "parts": [*retained_parts, {"commits": commit_count}],
        }


def _write_replacement(change: Replace, parts: list[dict], path: str) -> dict:
    if change.partition_by:
        # Rebalance so that small partitions get one file each while skewed partitions are still split.
        change.rows.hint("rebalance", change.partition_by).write.partitionBy(
            change.partition_by
        ).parquet(path)
    else:
        change.rows.write.parquet(path)
    if change.values is None:
        return {"partition_by": change.partition_by, "parts": [{}]}
    retained_parts = [
        part
        for part in parts
        if "values" not in part or set(part["values"]) - set(change.values)
    ]
    return {
        "partition_by": change.partition_by,
        "parts": [*retained_parts, {"values": list(change.values)}],
    }


def _merge_parts(
    parts: Sequence[DataFrame], key_columns: Sequence[str] | None
) -> DataFrame:
    """Union the parts, keeping only the latest row per key if `key_columns` is given."""
    if not key_columns or len(parts) == 1:
        return reduce(DataFrame.unionByName, parts)
    update_parts = [
        part.selectExpr("*", f"{part_number} AS _part")
        for part_number, part in enumerate(parts[1:])
    ]
    updates = reduce(DataFrame.unionByName, update_parts)
    latest_updates = (
        top_rows(updates, key_columns, "_part DESC", 1, "_rank")
        if len(update_parts) > 1
        else updates
    )
    unchanged_rows = join_null_safe(
        parts[0], updates.select(*map(quote, key_columns)), key_columns, "anti"
    )
    return unchanged_rows.unionByName(latest_updates.drop("_part", "_rank"))
