"""A Parquet table with upserts by key, for aggregates that a stream keeps up to date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.sources.files import Folder
from tripmill.sources.ledger import Ledger

SNAPSHOT_INTERVAL = 32


class KeyedTable:
    """A merge-on-read table in which each update writes only the changed rows.

    Updates are numbered consecutively from 0. Periodically an update writes a full snapshot
    instead, so a reader never has to merge more than ``snapshot_every`` updates.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        self._ledger = Ledger(folder)
        self._schema = schema.toNullable().add("update_no", "long")
        self._keys = keys
        self._snapshot_every = snapshot_every

    def __contains__(self, update_no: int) -> bool:
        return update_no in self._ledger

    def upsert(self, update_no: int, changes: DataFrame) -> None:
        """Insert the rows in ``changes``, replacing existing rows with the same key."""
        df = changes.withColumn("update_no", F.lit(update_no).cast("long"))
        if update_no and update_no % self._snapshot_every == 0:
            df = self._newest(self._since_snapshot().unionByName(df))
        with self._ledger.append(update_no) as entry:
            entry.write("rows", df)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._since_snapshot()).drop("update_no")

    def _since_snapshot(self) -> DataFrame:
        n_updates = len(self._ledger)
        snapshot_no = (
            max(n_updates - 1, 0) // self._snapshot_every * self._snapshot_every
        )
        return self._ledger.read(
            "rows", self._schema, keys=range(snapshot_no, n_updates)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*df.columns), "update_no")
        return (
            df.groupBy(*self._keys).agg(latest_row.alias("newest")).select("newest.*")
        )
