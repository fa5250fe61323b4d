"""The append-only trip store."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripmill.errors import RequestRejectedError
from tripmill.functions.parsing import PARSEABLE_TYPES
from tripmill.operators.subsets import in_range
from tripmill.schema import TRIP_SCHEMA
from tripmill.sources.files import Folder
from tripmill.sources.ledger import LedgerEntry, Ledger

logger = logging.getLogger(__name__)

_RESERVED_COLUMNS = {
    "row_id",
    "batch_id",
    "request_id",
    "record_no",
    "file_path",
    "row_no",
}


@dataclass(frozen=True)
class Totals:
    """A store's row count and its next row and batch ids."""

    n_rows: int = 0
    next_row_id: int = 0
    next_batch_id: int = 0

    def plus(self, df: DataFrame) -> "Totals":
        """Return the totals after appending ``df``."""
        [(n_added, *next_ids)] = df.selectExpr(
            "count(*)", "max(row_id) + 1", "max(batch_id) + 1"
        ).collect()
        if not n_added:
            return self
        if self.n_rows:
            next_ids = map(max, next_ids, (self.next_row_id, self.next_batch_id))
        return Totals(self.n_rows + n_added, *next_ids)


class TripStore:
    """Stores trips with a ``row_id`` in arrival order and the ``batch_id`` of their load.

    A store may be opened on top of an existing table of trips. That ``history`` is read in place
    and never modified, and new rows continue its id sequences.
    """

    def __init__(self, folder: Folder, history: DataFrame | None = None):
        self.spark = folder.spark
        self.ledger = Ledger(folder)
        self._history = history
        self._expected: StructType | None = None

    @property
    def schema(self) -> StructType:
        """The trip schema fixed by the first batch, or the expected schema until then."""
        return self._fixed_schema() or self._expected or TRIP_SCHEMA

    @property
    def stored_schema(self) -> StructType:
        id_fields = (StructField(name, LongType()) for name in ("row_id", "batch_id"))
        return StructType([*id_fields, *self.schema])

    def _fixed_schema(self) -> StructType | None:
        if self._history is not None:
            return TRIP_SCHEMA
        if not len(self.ledger) or not self.totals().n_rows:
            return None
        return StructType.fromJson(self.ledger.newest().read_json("schema"))

    def expect(self, schema: StructType | str) -> None:
        """Set the expected schema. If the store already has trips, it must match theirs exactly."""
        expected = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        expected = StructType(
            [StructField(field.name, field.dataType) for field in expected]
        )
        for column in expected:
            if (
                column.dataType not in PARSEABLE_TYPES
                or column.name.lower() in _RESERVED_COLUMNS
            ):
                raise RequestRejectedError(
                    "bad_schema", f"cannot store {column.simpleString()}"
                )
        if self._fixed_schema() not in (None, expected):
            raise RequestRejectedError(
                "bad_schema", f"the store has the columns {self.schema.toDDL()}"
            )
        self._expected = expected

    def trips(self) -> DataFrame:
        """Return all stored trips."""
        if self._history is None:
            return self.ledger.read("trips", self.stored_schema)
        if not len(self.ledger):
            return self._history
        return self._history.unionByName(self.ledger.read("trips", self.stored_schema))

    def row_range(self, start: int | None = None, end: int | None = None) -> DataFrame:
        """Return trips with ``start <= row_id < end``. The filter is pushed down to Parquet."""
        return self.trips().filter(in_range(start, end))

    def totals(self) -> Totals:
        """Return the current totals. Each append saves them, so only the history needs a scan."""
        if len(self.ledger):
            return Totals(**self.ledger.newest().read_json("totals"))
        return Totals() if self._history is None else Totals().plus(self._history)

    @contextmanager
    def appending(
        self, df: DataFrame, totals: Totals
    ) -> Iterator[tuple[LedgerEntry, DataFrame, int]]:
        """Append ``df`` atomically with anything the ``with`` block writes to the entry.

        Yield the entry, the written rows and their count. ``totals`` are those before the append.
        """
        input_types = {field.name: field.dataType for field in df.schema}
        mismatched = [
            field.name
            for field in self.stored_schema
            if input_types.get(field.name) != field.dataType
        ]
        if mismatched:
            raise RequestRejectedError(
                "bad_schema", f"absent or of another type: {', '.join(mismatched)}"
            )
        with self.ledger.append_next() as entry:
            written_df = entry.write("trips", df)
            new_totals = totals.plus(written_df)
            yield entry, written_df, new_totals.n_rows - totals.n_rows
            entry.write_json("schema", self.schema.jsonValue())
            entry.write_json("totals", asdict(new_totals))
        logger.info(
            "stored %d rows, making %d",
            new_totals.n_rows - totals.n_rows,
            new_totals.n_rows,
        )

    def add_new_rows(self, df: DataFrame) -> None:
        """Append rows with preassigned ids, dropping duplicate or already stored ``row_id``s."""
        totals = self.totals()
        [(min_id, max_id, has_duplicates)] = df.selectExpr(
            "min(row_id)", "max(row_id)", "count(*) > count(DISTINCT row_id)"
        ).collect()
        if has_duplicates:
            df = df.dropDuplicates(["row_id"])
        # Ids mostly increase, so the anti join against stored rows can usually be skipped.
        if totals.n_rows and min_id is not None and min_id < totals.next_row_id:
            existing_df = self.trips().filter(F.col("row_id").between(min_id, max_id))
            df = df.join(existing_df, "row_id", "left_anti")
        with self.appending(df, totals):
            pass
