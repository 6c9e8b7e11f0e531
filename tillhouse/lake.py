"""Directory layout of the data lake."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillhouse import storage
from tillhouse.sources import catalog


@dataclass(frozen=True)
class Lake:
    """A root directory split into zones, and the catalog database for its tables."""

    root: str
    database: str = "sales_lake"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in shared scratch storage that lasts until the application exits."""
        return cls(storage.create_scratch_dir(spark), f"scratch_{uuid.uuid4().hex}")

    def landing(self) -> str:
        """Return the path for unmodified input files, with one directory per source."""
        return f"{self.root}/raw/landing"

    def raw(self, name: str) -> str:
        """Return the path for a typed but uncleaned table."""
        return f"{self.root}/raw/{name}"

    def processed(self, name: str) -> str:
        """Return the path for a validated and enriched table."""
        return f"{self.root}/processed/{name}"

    def curated(self, name: str) -> str:
        """Return the path for ready-to-use aggregates, features or predictions."""
        return f"{self.root}/curated/{name}"

    def quarantine(self, name: str) -> str:
        """Return the path for rejected input and its rejection reasons."""
        return f"{self.root}/quarantine/{name}"

    def results(self, name: str) -> str:
        """Return the path for saved report results or run reports."""
        return f"{self.root}/results/{name}"

    def models(self, name: str) -> str:
        """Return the path for a trained model."""
        return f"{self.root}/models/{name}"

    def state(self, name: str) -> str:
        """Return the path for state that a stream or crawl persists between runs."""
        return f"{self.root}/state/{name}"

    def table(self, spark: SparkSession, name: str) -> str:
        """Return the qualified name of a table in this lake, creating the database if needed."""
        catalog.create_database(spark, self.database, f"{self.root}/catalog")
        return f"{self.database}.{name}"
