"""A job's output directory, with atomic, exactly-once commits across tables.

An import must store its records, rejects and offset atomically, but a Spark write is atomic for at
most one table. Each transaction therefore writes its files to new ``commit=<id>`` directories,
then commits them all by publishing a single marker file::

    records/window_start=.../commit=00000003-5f0c1a7e/part-...
    quarantine/commit=00000003-5f0c1a7e/part-...
    commits/00000003.json

Once the marker is published, replaced directories and those left by aborted transactions are
moved from their tables to ``superseded``. Each table directory is then a plain dataset that any
tool can read. Data files are never overwritten or deleted.

The latest marker holds all the state needed to resume a job, so a long history does not slow down
opening a store or reading a table. A store supports one writer process at a time; a second writer
fails when it publishes its marker (see :meth:`lakepost.files.Location.publish`).
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, pmod, sha2, when
from pyspark.sql.types import StringType, StructType

from lakepost.errors import OptionError, require_positive
from lakepost.files import Location
from lakepost.formats import get_data_source
from lakepost.functions.sql_text import is_in
from lakepost.session import run_concurrently, get_shuffle_partitions, tuned

COMMIT = "commit"
SUPERSEDED = "superseded"

# Spark's placeholder for null partition values, and the characters it escapes as %XX in paths.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_PATH_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


@dataclass(frozen=True)
class TableOutput:
    """Rows to write to one table, with its partition columns (``folders``).

    By default, each partition gets one file, or more if its size requires. If ``files_per_folder``
    is set, each partition's rows are hashed across at most that many files.
    """

    rows: DataFrame
    folders: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    files_per_folder: int | None = None

    def gathered(self) -> DataFrame:
        """Repartition so that all rows of an output file are in the same task."""
        if self.files_per_folder is None:
            return self.rows.hint("rebalance", *self.folders)
        require_positive(files_per_folder=self.files_per_folder)
        n_tasks = max(
            self.files_per_folder, get_shuffle_partitions(self.rows.sparkSession)
        )
        base_partition_id = pmod(F.hash(*self.folders), lit(n_tasks))
        file_index = pmod(F.hash(*self.rows.columns), lit(self.files_per_folder))
        return self.rows.repartitionById(n_tasks, base_partition_id + file_index)


def sanitize_partition_value(value: Column) -> Column:
    """Make an untrusted string safe to use in a partition directory name.

    Values that are empty, too long for a file system or contain special characters are hashed.
    """
    is_safe = value.rlike(r"\A[A-Za-z0-9][\w.-]{0,99}\z")
    return when(is_safe, value).otherwise(concat(lit("~"), sha2(value, 256)))


def get_partition_paths(df: DataFrame, partition_cols: Sequence[str]) -> list[str]:
    """Return the distinct partition paths for ``df``, such as ``switch_date=20240401``."""

    def format_segment(col_name: str, value: str | None) -> str:
        escaped = _PATH_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", value or _NULL_PARTITION_VALUE
        )
        return f"{col_name}={escaped}"

    partitions_df = df.select(
        *(col(col_name).cast("string") for col_name in partition_cols)
    ).distinct()
    return sorted(
        "/".join(map(format_segment, partition_cols, row))
        for row in partitions_df.collect()
    )


@dataclass
class Commit:
    """A transaction's commit marker, with ``number`` as its sequence number in the store.

    It lists the ``tables`` written and the partitions ``replaced``. It also carries forward the
    ``layouts`` of all tables and ``note``, a small amount of metadata for later transactions.
    ``unfinished`` lists other transactions' uncommitted writes so that readers can skip them.
    """

    id: str = ""
    label: str = ""
    number: int = -1
    tables: list[str] = field(default_factory=list)
    replaced: dict[str, list[str]] = field(default_factory=dict)
    layouts: dict[str, dict[str, Any]] = field(default_factory=dict)
    note: dict[str, Any] = field(default_factory=dict)
    unfinished: dict[str, dict[str, int]] = field(default_factory=dict)
    """Partition depth, keyed by transaction ID and then by table."""


class Store:
    """The tables in one directory, and the progress of the job that writes them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._lock = threading.RLock()
        self._running: set[str] = set()
        self._last = self._find_last()
        self._is_complete = not self.n_commits or bool(
            self._id_on_file(self._last.label)
        )
        self._complete()

    @property
    def n_commits(self) -> int:
        return self._last.number + 1

    def history(self, start: int = 0) -> Iterator[Commit]:
        """Lazily iterate over commits, beginning at sequence number ``start``."""
        return map(self._read_marker, range(start, self.n_commits))

    def is_done(self, label: str) -> bool:
        """Return whether the transaction with this label has been committed."""
        return self._id_of(label) is not None

    def has_table(self, table: str) -> bool:
        """Return whether any committed transaction has written the table."""
        return table in self._last.layouts

    def noted(self, key: str, default: Any = None) -> Any:
        """Return the most recently committed metadata value for ``key``."""
        return self._last.note.get(key, default)

    def next_label(self, prefix: str) -> str:
        """Generate a new transaction label for an operation that may run repeatedly."""
        return f"{prefix}-{self.n_commits}"

    @contextmanager
    def transaction(self, label: str) -> Iterator[Transaction]:
        """Atomically commit all writes in the block, or none if the block fails.

        Transactions may run in concurrent threads if they write different tables and metadata keys.
        """
        with self._lock:
            if self.is_done(label):
                raise OptionError(
                    f"step {label!r} is already committed in {self.folder}"
                )
            commit = Commit(f"{self.n_commits:08d}-{uuid.uuid4().hex[:8]}", label)
            self._running.add(commit.id)
        try:
            yield Transaction(self, commit)
            self._publish(commit)
        finally:
            with self._lock:
                self._running.discard(commit.id)

    def read(self, table: str, folders: Iterable[str] | None = None) -> DataFrame:
        """Read a table's current rows. With ``folders``, list and scan only those partitions."""
        with self._lock:
            if self._marker(self.n_commits).exists():
                # Reopen the store: another process has committed and may have replaced data.
                return Store(self.spark, self.folder).read(table, folders)
            self._complete()
            last_commit = self._last
        is_committed = col(COMMIT) < f"{last_commit.number + 1:08d}"
        is_committed &= ~expr(is_in(COMMIT, last_commit.unfinished))
        return (
            self._scan(table, self._layout(table), folders)
            .filter(is_committed)
            .drop(COMMIT)
        )

    def written_by(self, table: str, *labels: str) -> DataFrame:
        """Read the rows that the given transactions wrote to a table, excluding replaced rows."""
        return self._scan_steps(
            table, self._layout(table), list(map(self._id_of, labels))
        )

    def _at(self, path: str) -> Location:
        return Location(self.spark, f"{self.folder}/{path}")

    def _marker(self, commit_number: int) -> Location:
        return self._at(f"commits/{commit_number:08d}.json")

    def _read_marker(self, commit_number: int) -> Commit:
        return Commit(**json.loads(self._marker(commit_number).read_text()))

    def _find_last(self) -> Commit:
        """Find the latest commit by binary search, relying on consecutive marker numbers."""
        upper_bound = 1
        while self._marker(upper_bound - 1).exists():
            upper_bound *= 2
        n_commits = bisect_left(
            range(upper_bound - 1),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._marker(n).exists(),
        )
        return self._read_marker(n_commits - 1) if n_commits else Commit()

    def _id_of(self, label: str) -> str | None:
        with self._lock:
            return (
                self._last.id if label == self._last.label else self._id_on_file(label)
            )

    def _id_on_file(self, label: str) -> str | None:
        matches = (
            self._at(f"{_label_path(label)}/*").matches() if self.n_commits else []
        )
        return matches[0].rpartition("/")[2] if matches else None

    def _layout(self, table: str) -> dict[str, Any]:
        if not self.has_table(table):
            raise OptionError(
                f"no commit in {self.folder} has written the table {table!r}"
            )
        return self._last.layouts[table]

    def _announce(self, txn_id: str, table: str, partition_depth: int) -> None:
        """Record a write intent, so the next commit can find the files if the write is aborted."""
        with self._lock:
            self._at(
                f"commits/writes/{self.n_commits:08d}/{txn_id}.{partition_depth}.{table}"
            ).touch()
            if self._marker(self.n_commits).exists():
                raise FileExistsError(f"another writer has committed to {self.folder}")

    def _publish(self, commit: Commit) -> None:
        with self._lock:
            self._complete()
            last_commit = self._last
            commit_number = self.n_commits
            unfinished = {txn_id: {} for txn_id in self._running}
            for path in self._at(f"commits/writes/{commit_number:08d}/*").matches():
                txn_id, partition_depth, table = path.rpartition("/")[2].split(".", 2)
                unfinished.setdefault(txn_id, {})[table] = int(partition_depth)
            for txn_id, table_depths in last_commit.unfinished.items():
                if txn_id in self._running or self._left_by(txn_id, table_depths):
                    unfinished.setdefault(txn_id, {}).update(table_depths)
            del unfinished[commit.id]

            layouts = last_commit.layouts | commit.layouts
            metadata = last_commit.note | commit.note
            commit = replace(
                commit,
                number=commit_number,
                layouts=layouts,
                note=metadata,
                unfinished=unfinished,
            )
            self._marker(commit_number).publish(json.dumps(asdict(commit)).encode())
            self._last, self._is_complete = commit, False
            self._complete()
            if self._running == {commit.id}:
                self._clear_away(unfinished)

    def _complete(self) -> None:
        """Move data replaced by the latest commit to ``superseded``. Retried if interrupted."""
        if self._is_complete:
            return
        commit = self._last

        def is_earlier_commit(txn_id: str) -> bool:
            is_other_commit = txn_id != commit.id and txn_id not in commit.unfinished
            return is_other_commit and txn_id < f"{commit.number + 1:08d}"

        for table, folders in commit.replaced.items():
            for folder in folders:
                for path in self._find(f"{table}/{folder}/{COMMIT}=*"):
                    if is_earlier_commit(path.rpartition("=")[2]):
                        self._at(path).move_to(f"{self.folder}/{SUPERSEDED}/{path}")
        self._at(f"{_label_path(commit.label)}/{commit.id}").touch()
        self._is_complete = True

    def _clear_away(self, aborted_txns: Mapping[str, Mapping[str, int]]) -> None:
        """Move the orphaned files of aborted transactions to ``superseded``."""
        for txn_id, table_depths in aborted_txns.items():
            for path in self._left_by(txn_id, table_depths):
                self._at(path).move_to(
                    f"{self.folder}/{SUPERSEDED}/by-{self._last.id}/{path}"
                )

    def _left_by(self, txn_id: str, table_depths: Mapping[str, int]) -> list[str]:
        """List a transaction's directories and any Spark ``_temporary`` directories in its tables."""
        return [
            path
            for table, partition_depth in table_depths.items()
            for pattern in (
                f"{'*=*/' * partition_depth}{COMMIT}={txn_id}",
                "_temporary",
            )
            for path in self._find(f"{table}/{pattern}")
        ]

    def _find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to the store root."""
        segments = [segment for segment in pattern.split("/") if segment]
        matches = self._at("/".join(segments)).matches()
        return ["/".join(path.split("/")[-len(segments) :]) for path in matches]

    def _scan(
        self,
        table: str,
        layout: Mapping[str, Any],
        folders: Iterable[str] | None = None,
    ) -> DataFrame:
        root = f"{self.folder}/{table}"
        paths = [root]
        if folders is not None:
            paths = [
                f"{root}/{folder}"
                for folder in folders
                if self._at(f"{table}/{folder}").exists()
            ]
        schema = StructType.fromJson(layout["schema"]).add(COMMIT, StringType())
        reader = self.spark.read.format(get_data_source(layout["format"])).schema(
            schema
        )
        with tuned(self.spark):
            return reader.load(paths, basePath=root)

    def _scan_steps(
        self, table: str, layout: Mapping[str, Any], txn_ids: Sequence[str]
    ) -> DataFrame:
        folders = (
            None if layout["folders"] else [f"{COMMIT}={txn_id}" for txn_id in txn_ids]
        )
        return (
            self._scan(table, layout, folders)
            .filter(is_in(COMMIT, txn_ids))
            .drop(COMMIT)
        )


class Transaction:
    """A group of writes that are invisible to readers until committed."""

    def __init__(self, store: Store, commit: Commit):
        self._store = store
        self._commit = commit
        self.label = commit.label
        self.name = f"{store.folder}/{commit.label}"
        self.note = commit.note

    def write(self, **outputs: DataFrame | TableOutput) -> None:
        """Append each output to the table named by its keyword. The writes run concurrently."""
        run_concurrently(
            self._store.spark, lambda item: self._write(*item), outputs.items()
        )

    def written(self, table: str) -> DataFrame:
        """Read back the rows that this transaction has written to a table."""
        return self._store._scan_steps(
            table, self._commit.layouts[table], [self._commit.id]
        )

    def replace(self, table: str, folders: Iterable[str] | None = None) -> None:
        """Replace a table's existing rows with this transaction's output on commit.

        With ``folders`` (see :func:`get_partition_paths`), only those partitions are replaced.
        """
        all_partitions = [
            "/".join("*=*" for _ in self._commit.layouts[table]["folders"])
        ]
        self._commit.replaced[table] = (
            all_partitions if folders is None else list(folders)
        )

    def _write(self, table: str, output: DataFrame | TableOutput) -> None:
        output = output if isinstance(output, TableOutput) else TableOutput(output)
        self._declare(table, output)
        self._store._announce(self._commit.id, table, len(output.folders))
        df = output.rows
        path = f"{self._store.folder}/{table}"
        partition_cols = []
        if output.folders:
            df = output.gathered().withColumn(COMMIT, lit(self._commit.id))
            partition_cols = [*output.folders, COMMIT]
        else:
            path = f"{path}/{COMMIT}={self._commit.id}"
        with tuned(df.sparkSession):
            writer = df.write.format(get_data_source(output.file_format)).options(
                **output.options
            )
            writer.partitionBy(*partition_cols).mode("append").save(path)
        self._commit.tables.append(table)

    def _declare(self, table: str, output: TableOutput) -> None:
        """Record the table's layout. The schema may evolve, but not the format or partitioning."""
        fixed_settings = {"format": output.file_format, "folders": list(output.folders)}
        existing_layout = (
            self._store._layout(table)
            if self._store.has_table(table)
            else fixed_settings
        )
        for setting, value in fixed_settings.items():
            if existing_layout[setting] != value:
                raise OptionError(
                    f"table {table!r} is written with {setting}={existing_layout[setting]}"
                )
        schema_json = output.rows.schema.toNullable().jsonValue()
        self._commit.layouts[table] = {**fixed_settings, "schema": schema_json}


def _label_path(label: str) -> str:
    return f"commits/labels/{quote(label, safe='')}"
