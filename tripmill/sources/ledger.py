"""Append-only Parquet tables with atomic multi-table commits, at most one per key.

An entry is staged under ``drafts/`` and committed by renaming it to ``entries/<key>``. An
interrupted job leaves only a draft, which is invisible to readers, and a rerun skips any key that
is already committed. Nothing is overwritten or deleted. Like Spark's own streaming checkpoints,
this requires atomic renames and a single writer at a time.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripmill.runtime import create_small_dataframe
from tripmill.sources.files import Folder


class LedgerEntry(Folder):
    """A single commit: a directory with one subdirectory per table."""

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and return a DataFrame that reads the written files."""
        df.write.parquet((self / table).path)
        return self.read(table, df.schema)

    def write_records(
        self, table: str, records: Iterable[Mapping], schema: str
    ) -> None:
        """Write a few driver-side records to a single file. Missing fields become null."""
        struct_type = StructType.fromDDL(schema)
        rows = (
            [record.get(name) for name in struct_type.fieldNames()]
            for record in records
        )
        create_small_dataframe(self.spark, rows, struct_type).coalesce(1).write.parquet(
            (self / table).path
        )

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet((self / table).path)


class Ledger:
    """A directory of entries. Each table is the union of its data across all entries."""

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self._drafts = folder / "drafts"
        self._entries = folder / "entries"

    def __getitem__(self, key: str | int) -> LedgerEntry:
        """Return the committed entry for ``key``. Integer keys are zero-padded to sort in order."""
        name = f"{key:012d}" if isinstance(key, int) else f"run-{quote(key, safe='')}"
        return LedgerEntry(self.spark, (self._entries / name).path)

    def __contains__(self, key: str | int) -> bool:
        return self[key].exists()

    def __len__(self) -> int:
        return self._entries.count()

    @contextmanager
    def append(self, key: str | int) -> Iterator[LedgerEntry]:
        """Yield a draft entry and commit it as ``key`` if the block exits without an error."""
        draft = LedgerEntry(self.spark, (self._drafts / uuid.uuid4().hex).path)
        yield draft
        draft.rename(self[key])

    def append_next(self) -> AbstractContextManager[LedgerEntry]:
        """Append under the next key, for a ledger whose entries are numbered from 0."""
        return self.append(len(self))

    def newest(self) -> LedgerEntry:
        """Return the latest entry committed by ``append_next``."""
        if not (n_entries := len(self)):
            raise LookupError(f"nothing has been written to {self._entries.path}")
        return self[n_entries - 1]

    def pattern(self, table: str) -> str:
        """Return a glob that any Parquet reader can use to read ``table``."""
        return f"{self._entries.path}/*/{table}"

    def read(
        self,
        table: str,
        schema: StructType | str,
        keys: Iterable[str | int] | None = None,
    ) -> DataFrame:
        """Read ``table`` from all committed entries, or only from those in ``keys``."""
        if keys is None:
            paths = [self.pattern(table)] if len(self) else []
        else:
            paths = [(self[key] / table).path for key in keys]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)
