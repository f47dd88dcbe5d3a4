"""A folder of Parquet tables, one ``<name>.parquet`` each, used as input to the built-in queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from packlane.model import CUSTOMERS, EMPLOYEES, ENTITIES, EVENTS, ORDERS, Entity
from packlane.operators.versions import loaded_through
from packlane.quality import cleaning
from packlane.sources.stage import RecordStage
from packlane.sources.warehouse import TABLES


@dataclass(frozen=True)
class RawFolder:
    """Reader for the five raw tables, ``stage_records`` and ``employee_role_map``.

    If ``through`` is set, raw rows loaded after that date are excluded.
    """

    spark: SparkSession
    path: str
    through: date | None = None

    def raw(self, entity: Entity) -> DataFrame:
        df = self._read(entity.raw_table)
        return loaded_through(df, self.through) if self.through else df

    def all_raw(self) -> dict[Entity, DataFrame]:
        return {entity: self.raw(entity) for entity in ENTITIES}

    def clean(self, entity: Entity, *columns: str) -> DataFrame:
        """Return the clean table, computed on read. Pass the needed ``columns`` for column pruning."""
        return cleaning.clean(
            self.raw(entity), entity.narrowed(*columns) if columns else entity
        )

    def scans(self) -> DataFrame:
        """Return clean events without their remarks, which no report uses."""
        return self.clean(EVENTS, "event_type")

    def ids(self, entity: Entity) -> DataFrame:
        """Return the clean table's keys. Without rules, these are just the distinct raw keys."""
        if entity.rules:
            return self.clean(entity, *entity.key).select(*entity.key)
        return self.raw(entity).select(*entity.key).distinct()

    def valid_orders(self, *columns: str) -> DataFrame:
        return cleaning.valid_orders(self.clean(ORDERS, *columns), self.ids(CUSTOMERS))

    def valid_events(self, *columns: str) -> DataFrame:
        orders = self.valid_orders("order_date")
        return cleaning.valid_events(
            self.clean(EVENTS, *columns), orders, self.ids(EMPLOYEES)
        )

    def final_scans(self) -> DataFrame:
        """Return validated events that don't precede their order date, without their remarks."""
        return cleaning.filter_valid_event_times(self.valid_events("event_type"))

    def role_map(self) -> DataFrame:
        return self._read("employee_role_map")

    def stage(self) -> RecordStage:
        return RecordStage(self.spark, self._location("stage_records"))

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLES[table].schema).parquet(
            self._location(table)
        )

    def _location(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"
