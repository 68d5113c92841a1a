"""Persist fitted models to a store so that later jobs can score new data."""

from dataclasses import fields
from functools import partial
from typing import ClassVar, Self

from foliomark.catalog import Table
from foliomark.sources.store import Store
from foliomark.workspace import run_concurrently


class StoredModel:
    """Base class for model dataclasses with one DataFrame field per entry in ``TABLES``."""

    TABLES: ClassVar[tuple[Table, ...]]

    def save(self, store: Store) -> Self:
        """Overwrite the stored model of this type and return the reloaded model."""
        table_dfs = zip(
            self.TABLES,
            (getattr(self, field.name) for field in fields(self)),
            strict=True,
        )
        run_concurrently(
            store.spark,
            *(partial(store.write, table, df, "replace") for table, df in table_dfs),
        )
        return self.load(store)

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load the most recently saved model of this type from the store."""
        if not all(map(store.exists, cls.TABLES)):
            raise FileNotFoundError(f"there is no {cls.__name__} in {store.root}")
        return cls(*map(store.read, cls.TABLES))
