"""A versioned store for a job's output tables, which are committed atomically.

Spark writes every change to a new folder under ``data/``. A small JSON manifest under ``versions/``
then lists the folders that make up each table. Until the manifest appears, readers see the previous
version, so a job can safely stop at any point. Nothing is overwritten or deleted.
"""

import json
import uuid
from collections.abc import Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from articleflow import files

FOLDERS_PER_COMPACTION = 16
SMALL_FOLDER_BYTES = 1 << 30


@dataclass
class _Table:
    schema: dict
    file_format: str = "parquet"
    keys: list[str] = field(default_factory=list)
    # Maps each data folder, oldest first, to the number of writes it contains.
    folders: dict[str, int] = field(default_factory=dict)


class Store:
    """A snapshot of the latest version at a location, plus the changes staged through this object.

    Passing ``last_seen_version`` avoids listing all manifests, unless a newer version has been committed.
    """

    def __init__(self, spark: SparkSession, location: str, last_seen_version: int = 0):
        self.spark = spark
        self.location = location.rstrip("/")
        if last_seen_version and not files.exists(
            spark, self._version_file(last_seen_version + 1)
        ):
            manifest_path = self._version_file(last_seen_version)
        else:
            manifest_path = files.last_glob_match(
                spark, f"{self.location}/versions/*.json"
            )
        manifest = (
            json.loads(files.read_text(spark, manifest_path)) if manifest_path else {}
        )
        self.version: int = manifest.get("version", 0)
        self.properties: dict = manifest.get("properties", {})
        self._tables = {
            name: _Table(**metadata)
            for name, metadata in manifest.get("tables", {}).items()
        }
        # The last version not committed with ``tidy``, and the base snapshot for the staged changes.
        self._changed_at: int = manifest.get("changed_at", self.version)
        self._base = deepcopy(self._tables)

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def tables(self) -> list[str]:
        return list(self._tables)

    def folders(self, table: str) -> list[str]:
        """Return the paths of the table's current data folders, for external readers."""
        return [self._data(folder) for folder in self._tables[table].folders]

    def pattern(self, table: str) -> str:
        """Return ``folders`` as a single glob pattern for a streaming file source."""
        return self._data("{" + ",".join(self._tables[table].folders) + "}")

    def read(
        self, table: str, empty_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table. A missing table is empty if ``empty_schema`` is given, and raises ``LookupError`` otherwise."""
        if table not in self._tables:
            if empty_schema is None:
                raise LookupError(f"No table '{table}' is stored at {self.location}")
            return self._no_rows(empty_schema)
        metadata = self._tables[table]
        df = self._combined(metadata, list(metadata.folders))
        return (
            df.filter(~col("_removed")).drop("_write", "_removed")
            if metadata.keys
            else df
        )

    def contents(self, table: str) -> list[str]:
        """Return the table's folder names, which an incremental reader can later pass to ``changes``."""
        return list(self._tables[table].folders)

    def changes(
        self, table: str, seen_folders: Sequence[str]
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return the rows added to and removed from an unkeyed table since ``contents`` returned ``seen_folders``.

        Only the folders that differ are read; a row that was merely rewritten appears in both results. Returns
        ``None`` if a removed folder has been deleted from storage.
        """
        metadata = self._tables[table]
        added = sorted(metadata.folders.keys() - set(seen_folders))
        removed = sorted(set(seen_folders) - metadata.folders.keys())
        if not all(files.exists(self.spark, self._data(folder)) for folder in removed):
            return None
        schema = StructType.fromJson(metadata.schema)
        return self._scan(schema, metadata.file_format, added), self._scan(
            schema, metadata.file_format, removed
        )

    def declare(self, table: str, schema: str) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(table, _Table(StructType.fromDDL(schema).jsonValue()))

    def append(
        self, table: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Append rows to a table and return them as written. The ``text`` format takes one column, ``value``."""
        metadata = self._tables.setdefault(
            table, _Table(df.schema.jsonValue(), file_format)
        )
        expected_columns = {
            (column.name, column.dataType.simpleString())
            for column in StructType.fromJson(metadata.schema)
        }
        if missing_columns := expected_columns - set(df.dtypes):
            raise ValueError(
                f"The rows for table '{table}' lack the columns {sorted(missing_columns)}"
            )
        return self._write(metadata, df)

    def replace(
        self,
        table: str,
        df: DataFrame,
        file_format: str = "parquet",
        remarks: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table with ``df``, which may be derived from it, and return the rows as written.

        The columns named in ``remarks`` are returned too, but are excluded from the table's schema.
        """
        self._tables[table] = _Table(df.drop(*remarks).schema.jsonValue(), file_format)
        return self.append(table, df)

    def replace_split(
        self, tables: Sequence[str], df: DataFrame, target_table: Column
    ) -> None:
        """Overwrite several tables in one pass over ``df``, routing each row to its ``target_table``."""
        parent_folder = uuid.uuid4().hex
        writer = df.withColumn("table", target_table).write.options(
            **files.PARQUET_OPTIONS
        )
        writer.partitionBy("table").parquet(self._data(parent_folder))
        for table in tables:
            folder = f"{parent_folder}/table={table}"
            has_data = files.exists(self.spark, self._data(folder))
            self._tables[table] = _Table(
                df.schema.jsonValue(), folders={folder: 1} if has_data else {}
            )

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        remove: DataFrame | None = None,
    ) -> None:
        """Upsert one row per key, and delete the keys in ``remove``. Only the changes are written."""
        changes = df.withColumn("_removed", lit(False))
        if remove is not None:
            tombstones = remove.select(*keys, lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        sequence_number = (
            sum(self._tables[table].folders.values()) if table in self._tables else 0
        )
        self.append(table, changes.withColumn("_write", lit(sequence_number)))
        self._tables[table].keys = list(keys)

    def merge_small_folders(
        self,
        at_once: int = FOLDERS_PER_COMPACTION,
        small_bytes: int = SMALL_FOLDER_BYTES,
    ) -> None:
        """Compact each table's latest ``at_once`` folders whenever they are small and have equal write counts.

        Streams call this after every micro-batch so that small files do not accumulate. Large folders are skipped.
        """
        for metadata in self._tables.values():
            candidates = list(metadata.folders)[-at_once:]
            while (
                len(candidates) == at_once
                and len({metadata.folders[folder] for folder in candidates}) == 1
            ):
                if (
                    sum(
                        files.get_size_bytes(self.spark, self._data(folder))
                        for folder in candidates
                    )
                    > at_once * small_bytes
                ):
                    break
                write_count = sum(metadata.folders.pop(folder) for folder in candidates)
                self._write(metadata, self._combined(metadata, candidates), write_count)
                candidates = list(metadata.folders)[-at_once:]

    def commit(self, tidy: bool = False, **properties) -> None:
        """Commit all staged changes and the given properties as the next version.

        ``tidy`` marks a maintenance commit, which rewrites rows without adding any and sets no properties. It can
        run concurrently with one other writer: whichever commits second rebases onto the other's folders and retries.
        Any other concurrent commit is rejected, as is one that rewrote the same folders.
        """
        while True:
            version = self.version + 1
            merged_properties = self.properties | properties
            state = {
                "version": version,
                "changed_at": self._changed_at if tidy else version,
                "properties": merged_properties,
            }
            manifest_json = json.dumps(
                state
                | {
                    "tables": {
                        name: asdict(metadata)
                        for name, metadata in self._tables.items()
                    }
                }
            )
            temp_path = f"{self.location}/versions/{uuid.uuid4().hex}.draft"
            try:
                files.write_text_atomically(
                    self.spark, self._version_file(version), temp_path, manifest_json
                )
                break
            except FileExistsError:
                if not self._catch_up(Store(self.spark, self.location), tidy):
                    raise
        self.version, self.properties, self._changed_at = (
            version,
            merged_properties,
            state["changed_at"],
        )
        self._base = deepcopy(self._tables)

    def _catch_up(self, latest: "Store", tidy: bool) -> bool:
        """Rebase the staged changes onto a newer version. Return ``False`` if they conflict."""
        if not tidy and latest._changed_at != self._changed_at:
            return False
        for name, base in self._base.items():
            ours, theirs = self._tables[name].folders, latest._tables[name].folders
            if base.folders.keys() - ours.keys() - theirs.keys():
                return False
            removed = base.folders.keys() - (ours.keys() & theirs.keys())
            self._tables[name].folders = {
                folder: n
                for folder, n in (theirs | ours).items()
                if folder not in removed
            }
        self._tables, self.properties = (
            deepcopy(latest._tables) | self._tables,
            (latest if tidy else self).properties,
        )
        self.version, self._changed_at, self._base = (
            latest.version,
            latest._changed_at,
            latest._tables,
        )
        return True

    def unused(self) -> list[str]:
        """List paths orphaned by older versions and interrupted jobs. They can be deleted while the store is idle."""
        if not self.exists:
            raise LookupError(f"There is no store at {self.location}")
        referenced = {
            folder.partition("/")[0]
            for metadata in self._tables.values()
            for folder in metadata.folders
        }
        referenced.add(f"{self.version:012d}.json")
        existing_paths = files.matches(
            self.spark, f"{self.location}/{{data,versions}}/*"
        )
        return [
            path for path in existing_paths if path.rpartition("/")[2] not in referenced
        ]

    def _version_file(self, version: int) -> str:
        return f"{self.location}/versions/{version:012d}.json"

    def _data(self, folder: str) -> str:
        return f"{self.location}/data/{folder}"

    def _no_rows(self, schema: StructType | str) -> DataFrame:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins and unions with it.
        return self.spark.createDataFrame([], schema).limit(0)

    def _scan(
        self, schema: StructType, file_format: str, folders: list[str]
    ) -> DataFrame:
        if not folders:
            return self._no_rows(schema)
        return (
            self.spark.read.schema(schema)
            .format(file_format)
            .load([self._data(folder) for folder in folders])
        )

    def _write(
        self, metadata: _Table, df: DataFrame, write_count: int = 1
    ) -> DataFrame:
        folder = uuid.uuid4().hex
        df.write.format(metadata.file_format).options(**files.PARQUET_OPTIONS).save(
            self._data(folder)
        )
        metadata.folders[folder] = write_count
        return self._scan(df.schema, metadata.file_format, [folder])

    def _combined(self, metadata: _Table, folders: list[str]) -> DataFrame:
        """Read the given folders of a table. For a keyed table, keep only the latest row per key."""
        df = self._scan(
            StructType.fromJson(metadata.schema), metadata.file_format, folders
        )
        if not metadata.keys or len(folders) < 2:
            return df
        # Each key has at most one row per folder. Unlike an aggregate, the window allows column pruning.
        row_number = F.row_number().over(
            Window.partitionBy(*metadata.keys).orderBy(desc("_write"))
        )
        return df.withColumn("_age", row_number).filter(col("_age") == 1).drop("_age")


def publish_table(
    location: str, table: str, df: DataFrame, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite one table of a store, commit, and return the rows as written."""
    store = Store(df.sparkSession, location)
    written_df = store.replace(table, df, file_format)
    store.commit()
    return written_df
