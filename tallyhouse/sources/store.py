"""A folder of tables that are written first and published afterwards, several at a time.

Overwriting a Parquet folder in place loses it if the job stops halfway. Here every write goes to
a new folder, and one small JSON file, renamed into place at the end, lists the folders that make
up each table:

    <root>/<table>/write=<number>/...
    <root>/_commits/<version>.json

Readers therefore see all of a job's writes or none. An upsert writes only the changed rows,
which reads lay over the older ones, so a load writes its batch and not the whole table. Writers
may overlap: the later commit is put behind the earlier one, and only a job whose decisions the
other has overtaken runs again. Nothing in a store is ever deleted or overwritten.
"""

import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta
from functools import partial, reduce, wraps
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from tallyhouse.operators.joins import fits_broadcast
from tallyhouse.operators.merge import latest_per_key, anti_join
from tallyhouse.schemas import Columns, to_ddl
from tallyhouse.scratch import Scratch
from tallyhouse.sources.buckets import DAY_COLUMN, read_bucketed, write_bucketed
from tallyhouse.sources.commits import Commit, CommitConflict, CommitLog, Folders
from tallyhouse.sources.files import Files

log = logging.getLogger(__name__)

WRITE_COLUMN = "write"
DELETED_COLUMN = "_deleted"
# This many change folders of like age are folded into one, so a row is rewritten only a few times.
FOLDERS_PER_FOLD = 8
CONCURRENT_WRITES = 8
MAX_ATTEMPTS = 10
MAX_JOB_DURATION = timedelta(days=2)


@dataclass(frozen=True)
class Table:
    """How a table is stored. Only a table with a `key` takes upserts.

    A table with a `time` is a large one whose key has no nulls. When written whole, it is divided
    by the days of that column and bucketed by its key.
    """

    name: str
    columns: Columns
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    time: str | None = None


def _pad_missing_columns(columns: Columns, present: Collection[str]) -> list[str]:
    """A select list of the columns, with typed nulls for those that are not present."""
    return [
        f"`{name}`" if name in present else f"CAST(NULL AS {data_type}) AS `{name}`"
        for name, data_type in columns.items()
    ]


class Snapshot:
    """The tables of a store as of one commit. Later commits do not change it."""

    def __init__(self, spark: SparkSession, root: str, commit: Commit):
        self.spark = spark
        self.root = root
        self.version = commit.version
        self.progress = dict(commit.progress)
        self._tables = dict(commit.tables)

    def has(self, table: Table) -> bool:
        """Whether the table was ever created."""
        return table.name in self._tables

    def is_fragmented(self, table: Table) -> bool:
        """Whether a table has upserts, or several appends, that reads must put together."""
        folders = self._folders(table)
        return bool(folders.changes) or len(folders.base) > 1

    def read(self, table: Table, days: Sequence[date] | None = None) -> DataFrame:
        """The rows of a table, or those of some days of its `time`. An unwritten table is empty."""
        folders = self._folders(table)
        changes = (
            self._scan_changes(table, list(folders.changes))
            if folders.changes
            else None
        )

        def unchanged(rows: DataFrame) -> DataFrame:
            if changes is None:
                return rows
            if not table.time:
                return anti_join(rows, changes, table.key)
            keys = changes.select(*table.key)
            # Neither way sorts the older rows, nor shuffles them if they are bucketed.
            strategy = "broadcast" if fits_broadcast(keys) else "shuffle_hash"
            return rows.join(keys.hint(strategy), list(table.key), "left_anti")

        parts = []
        if folders.adopted:
            present = {name: table.columns[name] for name in folders.adopted_columns}
            adopted = self.spark.read.schema(to_ddl(present)).parquet(folders.adopted)
            parts.append(
                unchanged(
                    adopted.selectExpr(*_pad_missing_columns(table.columns, present))
                )
            )
        if folders.n_buckets:
            path = f"{self.root}/{table.name}/{folders.base[0]}"
            base = read_bucketed(
                self.spark, path, table.columns, table.key, folders.n_buckets
            )
            parts.append(
                unchanged(
                    base if days is None else base.filter(col(DAY_COLUMN).isin(*days))
                )
            )
        elif folders.base:
            parts.append(unchanged(self._scan(table, table.columns, folders.base)))
        if folders.changes:
            parts.append(
                self._latest_changes(table, list(folders.changes)).filter(
                    ~col(DELETED_COLUMN)
                )
            )
        parts = [part.select(*table.columns) for part in parts] or [
            self._empty(table.columns)
        ]
        rows = reduce(DataFrame.union, parts)
        return (
            rows
            if days is None
            else rows.filter(col(table.time).cast("date").isin(*days))
        )

    def last_upsert(self, table: Table) -> DataFrame:
        """The rows that the latest upsert into a table wrote, unless it was replaced since."""
        changes = self._latest_changes(table, list(self._folders(table).changes)[-1:])
        return changes.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)

    def sources_of(self, derived: Table) -> "Snapshot | None":
        """The tables that a derived one was last computed from, as they were then."""
        tables = {
            name: Folders(**entry)
            for name, entry in self._folders(derived).sources.items()
        }
        return (
            Snapshot(self.spark, self.root, Commit(tables=tables)) if tables else None
        )

    def differs(self, earlier: "Snapshot", *tables: Table) -> bool:
        """Whether rows were written to any of the tables since an earlier snapshot."""
        return any(
            self._folders(table).stamp != earlier._folders(table).stamp
            for table in tables
        )

    def knows_changes(self, earlier: "Snapshot | None", *tables: Table) -> bool:
        """Whether all that was written to the tables since then is still there as upserts."""
        return earlier is not None and all(
            self._folders(table).base_stamp in (then.stamp, then.base_stamp)
            for table, then in zip(tables, map(earlier._folders, tables))
        )

    def changes_since(self, earlier: "Snapshot", table: Table) -> DataFrame:
        """The present rows of at least the keys that were upserted since then."""
        folders = list(self._folders(table).changes)
        seen = earlier._folders(table).changes
        first_new = next(
            (n for n, name in enumerate(folders) if name not in seen), len(folders)
        )
        return (
            self._latest_changes(table, folders[first_new:])
            .filter(~col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
        )

    def unused_folders(self) -> list[str]:
        """The superseded and abandoned writes, for a retention policy to dispose of."""
        files = Files(self.spark, self.root)
        written = files.matching(f"{self.root}/*/{WRITE_COLUMN}=*")
        paths = {path.rsplit("/", 1)[1]: path for path in written}
        unused = sorted(paths.keys() - _get_referenced_dirs(self._tables))
        oldest = int(unused[0].split("=")[1].split("-")[0]) if unused else self.version
        commits = map(CommitLog(files, self.root).read, range(oldest, self.version))
        superseded = {
            name for commit in commits for name in _get_referenced_dirs(commit.tables)
        }
        # A folder that was never published may belong to a job that is still running.
        return [
            paths[name]
            for name in unused
            if name in superseded or files.age(paths[name]) > MAX_JOB_DURATION
        ]

    def _folders(self, table: Table) -> Folders:
        return self._tables.get(table.name, Folders())

    def _scan(
        self, table: Table, columns: Columns, folders: Sequence[str]
    ) -> DataFrame:
        columns = {**columns, WRITE_COLUMN: "string"}
        if not folders:
            return self._empty(columns)
        home = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(to_ddl(columns)).options(
            basePath=home, **table.options
        )
        paths = [f"{home}/{folder}" for folder in folders]
        return reader.load(paths, table.file_format).selectExpr(
            *_pad_missing_columns(columns, columns)
        )

    def _empty(self, columns: Columns) -> DataFrame:
        return (
            self.spark.range(0)
            .selectExpr(*_pad_missing_columns(columns, []))
            .filter("false")
        )

    def _scan_changes(self, table: Table, folders: Sequence[str]) -> DataFrame:
        return self._scan(table, {**table.columns, DELETED_COLUMN: "boolean"}, folders)

    def _latest_changes(self, table: Table, folders: Sequence[str]) -> DataFrame:
        changes = self._scan_changes(table, folders)
        if len(folders) > 1:
            writes = lit(
                [folder.removeprefix(f"{WRITE_COLUMN}=") for folder in folders]
            )
            in_order = changes.withColumn(
                WRITE_COLUMN, array_position(writes, col(WRITE_COLUMN))
            )
            changes = latest_per_key(in_order, table.key, [WRITE_COLUMN])
        return changes.drop(WRITE_COLUMN)


class Transaction(Snapshot):
    """Writes that become visible together. It reads its own writes.

    Writes run side by side as separate Spark jobs, and reading a table waits for the writes to
    it. `progress` is saved with the commit, so a job can note how far it got. The commit conflicts
    with another writer's if that changed a table which this one replaces, or both reads and writes.
    """

    def __init__(
        self, spark: SparkSession, root: str, pool: ThreadPoolExecutor, scratch: Scratch
    ):
        self._log = CommitLog(Files(spark, root), root)
        self._start = self._log.latest()
        super().__init__(spark, root, self._start)
        self._pool = pool
        self._scratch = scratch
        self._writes: dict[str, list[Future]] = {}
        self._consulted: set[str] = set()

    def read(self, table: Table, days: Sequence[date] | None = None) -> DataFrame:
        """The rows of a table with this transaction's writes."""
        self._consulted.add(table.name)
        return super().read(table, days)

    def sources_of(self, derived: Table) -> Snapshot | None:
        """The tables that a derived one was last computed from, as they were then."""
        self._consulted.add(derived.name)
        return super().sources_of(derived)

    def pin(self, *tables: Table) -> Snapshot:
        """Tables as they are now, to derive another from. Others remain free to change them."""
        pinned = {table.name: self._folders(table) for table in tables}
        return Snapshot(self.spark, self.root, Commit(tables=pinned))

    def note_sources(self, derived: Table, pinned: Snapshot) -> None:
        """Record which rows a derived table now reflects."""
        sources = {name: asdict(folders) for name, folders in pinned._tables.items()}
        self._tables[derived.name] = replace(
            self._tables[derived.name], sources=sources
        )

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Compute rows once for use in several writes. They last until the transaction ends."""
        return self._scratch.materialize(rows)

    def create(self, table: Table) -> None:
        """Create an empty table unless it exists."""
        self._tables.setdefault(table.name, Folders())

    def adopt(self, table: Table, path: str, columns: Sequence[str]) -> None:
        """Start a table from existing Parquet files, which are neither copied nor changed.

        `columns` are those that the files have. The table's other columns are null.
        """
        path = Files(self.spark, path).absolute(path)
        stamp = uuid4().hex
        self._tables[table.name] = Folders(
            path, list(columns), stamp=stamp, base_stamp=stamp
        )

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Make the rows the whole content of a table."""
        self._write_whole(table, rows, uuid4().hex, {})

    def rewrite(self, table: Table, same_rows: DataFrame) -> None:
        """Store a table's own rows anew. What was derived from it, and from what, still holds."""
        folders = self._folders(table)
        self._write_whole(table, same_rows, folders.stamp, folders.sources)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Add rows to a table that has no key."""
        if table.key:
            raise ValueError(
                f"{table.name} has a key, so it takes upserts and not appends"
            )
        folders = self._tables.get(table.name, Folders())
        base = [*folders.base, self._write(table, rows.select(*table.columns))]
        self._tables[table.name] = replace(folders, base=base, stamp=base[-1])

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Insert rows, or replace those of equal key. No key may occur twice among them.

        A row whose optional column `DELETED` is true removes its key instead.
        """
        if not table.key:
            raise ValueError(f"{table.name} has no key to upsert on")
        deleted = (
            col(DELETED_COLUMN)
            if DELETED_COLUMN in rows.columns
            else lit(False).alias(DELETED_COLUMN)
        )
        folders = self._tables.get(table.name, Folders())
        # Only published folders are folded, so a fold can be given up without losing an upsert.
        earlier = folders.changes if table.name in self._writes else self._folded(table)
        written = self._write(table, rows.select(*table.columns, deleted))
        self._tables[table.name] = replace(
            folders, changes=earlier | {written: 0}, stamp=written
        )

    def _folded(self, table: Table) -> dict[str, int]:
        """A table's change folders, the newest joined into one if enough of them are alike."""
        changes = self._folders(table).changes
        levels = list(changes.values())
        level = max(
            (n for n in levels if levels.count(n) >= FOLDERS_PER_FOLD), default=None
        )
        if level is None:
            return changes
        recent = list(changes)[levels.index(level) :]
        older = {name: n for name, n in changes.items() if name not in recent}
        return older | {
            self._write(table, self._latest_changes(table, recent)): level + 1
        }

    def _folders(self, table: Table) -> Folders:
        self._await(table.name)
        return super()._folders(table)

    def _write_whole(
        self, table: Table, rows: DataFrame, stamp: str, sources: dict
    ) -> None:
        n_buckets = (
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            if table.time
            else 0
        )
        base = [self._write(table, rows.select(*table.columns), n_buckets)]
        self._tables[table.name] = Folders(
            base=base,
            n_buckets=n_buckets,
            stamp=stamp,
            base_stamp=stamp,
            sources=sources,
        )

    def _write(self, table: Table, rows: DataFrame, n_buckets: int = 0) -> str:
        folder = f"{WRITE_COLUMN}={self.version + 1:012d}-{uuid4().hex[:12]}"
        path = f"{self.root}/{table.name}/{folder}"
        if n_buckets:
            save = partial(write_bucketed, rows, path, table.time, table.key, n_buckets)
        else:
            writer = rows.write.options(**table.options).partitionBy(
                *table.partition_by
            )
            save = partial(writer.save, path, table.file_format)
        job = self._pool.submit(inheritable_thread_target(self.spark)(save))
        self._writes.setdefault(table.name, []).append(job)
        return folder

    def _await(self, table_name: str) -> None:
        for job in self._writes.get(table_name, []):
            job.result()

    def _commit(self) -> None:
        for table_name in self._writes:
            self._await(table_name)
        if Commit(self.version, self._tables, self.progress) != self._start:
            self._publish()

    def _publish(self) -> None:
        commit = own = Commit(self.version + 1, self._tables, self.progress)
        while not self._log.try_publish(commit):
            commit = own.after(self._log.latest(), self._start, self._consulted)
        written = sorted(self._writes)
        log.info(
            "published version %d of %s, writing %s", commit.version, self.root, written
        )


def retried(job: Callable) -> Callable:
    """Make a job start over when another writer has overtaken it."""

    @wraps(job)
    def run(*args, **kwargs):
        for _ in range(MAX_ATTEMPTS - 1):
            try:
                return job(*args, **kwargs)
            except CommitConflict as conflict:
                log.info("running %s again: %s", job.__name__, conflict)
        return job(*args, **kwargs)

    return run


@dataclass(frozen=True)
class Store:
    """The tables under one root folder."""

    spark: SparkSession
    root: str

    def snapshot(self) -> Snapshot:
        """All tables as they are now, consistent with each other."""
        commit = CommitLog(Files(self.spark, self.root), self.root).latest()
        return Snapshot(self.spark, self.root, commit)

    def read(self, table: Table) -> DataFrame:
        """One table as it is now."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Publish the writes of a `with` block if it ends without an error, and otherwise none."""
        with Scratch(self.spark) as scratch, ThreadPoolExecutor(
            CONCURRENT_WRITES
        ) as pool:
            transaction = Transaction(self.spark, self.root, pool, scratch)
            yield transaction
            transaction._commit()

    @retried
    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace a single table and return it as stored."""
        with self.transaction() as transaction:
            transaction.replace(table, rows)
        return transaction.read(table)

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert into a single table and return these rows as stored."""
        with self.transaction() as transaction:
            transaction.upsert(table, rows)
        return transaction.last_upsert(table)


def _get_referenced_dirs(tables: Mapping[str, Folders]) -> set[str]:
    """The folders that tables need, with those that their next patch compares against."""
    sources = [
        Folders(**entry)
        for table in tables.values()
        for entry in table.sources.values()
    ]
    needed = [*tables.values(), *sources]
    return {name for folders in needed for name in [*folders.base, *folders.changes]}
