"""Run context shared by every step of a job: the target store, as-of time and run ID."""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomark.catalog import Table
from foliomark.settings import Settings
from foliomark.sources.store import Store
from foliomark.sources.tables import table_like


@dataclass(frozen=True)
class Run:
    """A single job run. Rerunning with the same ``run_id`` skips writes that were already committed."""

    store: Store
    settings: Settings
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def scratch(
        cls, spark: SparkSession, settings: Settings, base_dir: str | None = None
    ) -> "Run":
        """Create a run on a new scratch store in the session's shared directory."""
        return cls(Store.scratch(spark, base_dir), settings)

    @property
    def spark(self) -> SparkSession:
        """The store's Spark session."""
        return self.store.spark

    def label(self, step: str) -> str:
        """Return the label that identifies a step's writes in this run."""
        return f"{step}.{self.run_id}"

    def quarantine(
        self, step: str, dataset: str, rejected: DataFrame, rebalance: bool = True
    ) -> Table:
        """Append rejected rows, which must have a ``reason`` column, to ``quarantine_<step>_<dataset>``.

        Use ``rebalance`` when rejects are sparse, to avoid one small file per task. Without it, rows are
        written with their existing partitioning.
        """
        audit_columns = {
            "quarantine_run_id": F.lit(self.run_id),
            "quarantined_at": F.lit(self.settings.as_of),
        }
        df = rejected.withColumns(audit_columns)
        if rebalance:
            df = df.hint("rebalance")
        table = table_like(f"quarantine_{step}_{dataset}", df)
        self.store.append(table, df, self.label(step))
        return table

    def quarantined(self, step: str, dataset: str) -> DataFrame:
        """Return the ``reason`` for each row that a step quarantined in this run."""
        return self.store.rows_written(
            Table(f"quarantine_{step}_{dataset}", "reason string"), self.label(step)
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        table = table_like(name, df)
        self.store.write(table, df, "replace", self.label("publish"))
        return self.store.read(table)
