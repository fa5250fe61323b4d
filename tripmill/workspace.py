"""Working directory for state shared between commands."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripmill.config import DEFAULT_RULES, DEFAULT_SEED, TripRules
from tripmill.models.registry import ModelRegistry
from tripmill.runtime import new_folder
from tripmill.sources.files import Folder
from tripmill.sources.ledger import Ledger
from tripmill.sources.store import TripStore


def new_run_id() -> str:
    """Generate a unique ID for a run that is not meant to be resumed."""
    return uuid.uuid4().hex


class Workspace:
    """Container for a trip store, a model registry, and ledgers of reports and results.

    If ``path`` is omitted, a new folder under ``spark.checkpoint.dir`` is used. Existing tables
    can seed the trip store (``history``) and the model registry (``earlier_models``).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        *,
        history: DataFrame | None = None,
        earlier_models: DataFrame | None = None,
        rules: TripRules = DEFAULT_RULES,
        seed: int = DEFAULT_SEED,
    ):
        self.spark = spark
        self.rules = rules
        self.seed = seed
        self.folder = Folder(spark, path or new_folder(spark, "workspace"))
        self.store = TripStore(self.folder / "store", history)
        self.registry = ModelRegistry(self.folder / "models", earlier_models)

    def ledger(self, name: str) -> Ledger:
        """Return the ledger in the subfolder ``name``."""
        return Ledger(self.folder / name)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of the result table ``name`` and read it back."""
        with self.ledger(name).append_next() as entry:
            entry.write(name, df)
        return self.ledger(name).newest().read(name, df.schema)

    def kept(self, name: str) -> DataFrame:
        """Read the latest version of a result table, such as ``features`` or ``quarantine``."""
        return self.ledger(name).newest().read(name)
