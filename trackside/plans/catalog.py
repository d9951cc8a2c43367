"""The standard table as a catalog table whose format has transactions and MERGE (Delta Lake, Iceberg)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.feeds import TRAINS
from trackside.operators.flatten import KEY_DATES, OFFSET, PARTITION, POSITION
from trackside.operators.standardize import KEY


class CatalogTable:
    """A table by its catalog name; the format finds the files that a merge touches by itself."""

    partition_by: list[str] = []

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def replace(self, rows: DataFrame) -> None:
        rows.writeTo(self.name).createOrReplace()

    def create_or_merge(self, batch: DataFrame, newer_wins: bool = False, key: str = KEY) -> None:
        """Create the table from a standardized batch, or merge it by ``key``.

        Matched rows are replaced whole, with ``newer_wins`` only by a newer row (message time, then topic
        position); new keys are inserted; nothing is deleted.
        """
        batch = batch.drop(KEY_DATES)
        if not self.exists():
            batch.writeTo(self.name).create()
            return
        merge = batch.alias("source").mergeInto(self.name, F.expr(f"{self.name}.`{key}` = source.`{key}`"))
        merge.whenMatched(self._newer() if newer_wins else None).updateAll().whenNotMatched().insertAll().merge()

    def _newer(self) -> F.Column:
        order = [TRAINS.time_column, PARTITION, OFFSET, POSITION]
        incoming, stored = (F.expr(f"struct({', '.join(f'{side}.`{c}`' for c in order)})") for side in ("source", self.name))
        return incoming > stored
