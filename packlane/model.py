"""Schemas, keys and validation rules for the five business entities, plus the two dimensions."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from packlane.functions.times import parse_shift

LOAD_DATE = "load_date"

# The steps every order must complete, in sequence, and all valid scan event types.
REQUIRED_STEPS = ("pick", "pack", "qc", "ship")
EVENT_TYPES = ("pick", "pack", "qc", "ship", "rework", "qc_failed")

# Sort columns for the events within an order, nulls last.
EVENT_ORDER = ("event_time", "event_id")


@dataclass(frozen=True)
class ValidationRule:
    """A SQL condition that a clean row must satisfy. A null result counts as a violation."""

    reason: str
    condition: str
    reads: tuple[str, ...]

    def is_broken(self) -> Column:
        return F.expr(f"({self.condition}) IS NOT TRUE")


@dataclass(frozen=True)
class Entity:
    """A record type that source systems deliver in recurring loads.

    Raw tables are append-only, so a correction arrives as a new row with the same ``key``. The
    ``recency`` column determines the latest version, which is clean if it passes all ``rules``.
    ``types`` maps the columns, in table order, to their Spark SQL types.
    """

    name: str
    types: dict[str, str] = field(hash=False)
    key: tuple[str, ...]
    recency: str
    rules: tuple[ValidationRule, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    @property
    def raw_schema(self) -> str:
        return f"{self.schema}, {LOAD_DATE} date"

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def clean_table(self) -> str:
        return f"{self.name}_clean"

    @property
    def feed_table(self) -> str:
        return f"{self.name}_changes"

    @property
    def withdrawn_table(self) -> str:
        return f"withdrawn_{self.name}"

    @property
    def file_suffix(self) -> str:
        return f"{self.name}_master.csv"

    def broken_rule(self) -> Column:
        """Return the reason code of the first rule a row violates, or null for a clean row."""
        reasons = [F.when(rule.is_broken(), rule.reason) for rule in self.rules]
        return F.coalesce(*reasons, F.lit(None).cast("string"))

    def is_clean(self) -> Column:
        """Return whether a row passes all rules. The result is never null."""
        conditions = " AND ".join(f"({rule.condition})" for rule in self.rules)
        return F.expr(f"({conditions or 'TRUE'}) IS TRUE")

    def row_if_clean(self) -> Column:
        """Return all columns as a struct, or null if the row violates a rule."""
        return F.when(self.is_clean(), F.expr(f"struct({', '.join(self.columns)})"))

    def narrowed(self, *required_cols: str) -> Entity:
        """Return a copy pruned to the columns needed to resolve the latest ``required_cols`` values.

        Ties between versions are broken column by column in table order, which prevents Catalyst
        from pruning any of them. Columns after the last referenced one only break ties between
        rows that already match on all required columns, so they need not be read or shuffled.
        """
        dedup_cols = {*self.key, self.recency}
        referenced_cols = {
            *required_cols,
            *(name for rule in self.rules for name in rule.reads),
        } - dedup_cols
        last_idx = max(
            (self.columns.index(name) for name in referenced_cols), default=-1
        )
        selected_cols = dedup_cols.union(self.columns[: last_idx + 1])
        return replace(
            self,
            types={
                name: self.types[name] for name in self.types if name in selected_cols
            },
        )


@dataclass(frozen=True)
class Dimension:
    """A Type 2 slowly changing dimension (SCD) built from an entity.

    It stores the entity's ``attributes``, and a change to a ``tracked`` one creates a new version.
    Attributes listed in ``shift_times`` arrive as strings and are stored as timestamps.
    """

    entity: Entity
    surrogate_key: str
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]
    shift_times: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"dim_{self.entity.name}"

    @property
    def key(self) -> str:
        (name,) = self.entity.key
        return name

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.attributes]

    @property
    def schema(self) -> str:
        types = self.entity.types | dict.fromkeys(self.shift_times, "timestamp_ntz")
        columns_ddl = ", ".join(f"{name} {types[name]}" for name in self.columns)
        validity_ddl = "start_date date, end_date date, current_flag string"
        return f"{self.surrogate_key} bigint, {columns_ddl}, {validity_ddl}"

    def values(self) -> list[Column]:
        """Return expressions that derive the stored key and attribute values from a clean row."""
        return [
            (
                parse_shift(F.col(name)).alias(name)
                if name in self.shift_times
                else F.col(name)
            )
            for name in self.columns
        ]


CUSTOMERS = Entity(
    name="customers",
    types={
        "customer_id": "bigint",
        "customer_name": "string",
        "email": "string",
        "phone": "decimal(38,0)",
        "city": "string",
        "state": "string",
        "segment": "string",
        "registration_date": "string",
    },
    key=("customer_id",),
    recency="registration_date",
)

EMPLOYEES = Entity(
    name="employees",
    types={
        "employee_id": "bigint",
        "name": "string",
        "role": "string",
        "shift_start": "string",
        "shift_end": "string",
        "hub_id": "bigint",
        "join_date": "string",
        "status": "string",
    },
    key=("employee_id",),
    recency="join_date",
)

ORDERS = Entity(
    name="orders",
    types={
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "promised_ship_date": "date",
        "order_value": "decimal(10,2)",
        "item_count": "int",
        "order_channel": "string",
        "priority_flag": "int",
        "status": "string",
    },
    key=("order_id",),
    recency="order_date",
    rules=(
        ValidationRule("BAD_ITEM_COUNT", "item_count >= 1", ("item_count",)),
        ValidationRule("BAD_VALUE", "order_value >= 0", ("order_value",)),
        ValidationRule(
            "BAD_DATES",
            "promised_ship_date >= order_date",
            ("promised_ship_date", "order_date"),
        ),
    ),
)

INVENTORY = Entity(
    name="inventory",
    types={
        "inventory_id": "bigint",
        "sku_id": "bigint",
        "sku_name": "string",
        "category": "string",
        "on_hand_qty": "int",
        "reserved_qty": "int",
        "reorder_level": "int",
        "last_restock_date": "date",
        "warehouse_id": "bigint",
    },
    key=("warehouse_id", "sku_id"),
    recency="last_restock_date",
    rules=(
        ValidationRule("BAD_STOCK", "on_hand_qty >= 0", ("on_hand_qty",)),
        ValidationRule("BAD_RESERVATION", "reserved_qty >= 0", ("reserved_qty",)),
    ),
)

EVENTS = Entity(
    name="events",
    types={
        "event_id": "bigint",
        "order_id": "bigint",
        "employee_id": "bigint",
        "event_type": "string",
        "event_time": "timestamp_ntz",
        "remarks": "string",
    },
    key=("event_id",),
    recency="event_time",
    rules=(
        ValidationRule("BAD_TYPE", f"event_type IN {EVENT_TYPES}", ("event_type",)),
    ),
)

ENTITIES = (CUSTOMERS, EMPLOYEES, ORDERS, INVENTORY, EVENTS)

DIM_CUSTOMERS = Dimension(
    entity=CUSTOMERS,
    surrogate_key="customer_sk",
    attributes=("customer_name", "email", "phone", "segment", "city", "state"),
    tracked=("segment", "city", "state", "email", "phone"),
)

DIM_EMPLOYEES = Dimension(
    entity=EMPLOYEES,
    surrogate_key="employee_sk",
    attributes=("name", "role", "shift_start", "shift_end", "hub_id"),
    tracked=("role", "shift_start", "shift_end", "hub_id"),
    shift_times=("shift_start", "shift_end"),
)

DIMENSIONS = (DIM_CUSTOMERS, DIM_EMPLOYEES)
