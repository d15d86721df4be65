"""Declared input tables, a Parquet loader and an up-front schema check.

Each input is one Parquet dataset named after the table inside a folder.  The
declared types are what every operator assumes; :func:`check_schemas` stops a
job when a declared column of a table it uses is missing or has another type.  Timestamps may be stored with or without time zone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

B = T.LongType()
I = T.IntegerType()
S = T.StringType()
M = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "contributions": _schema(
        ("contribution_id", B), ("contributor_id", B), ("amount", M), ("received_at", TS),
        ("canceled_at", TS), ("program_id", I), ("payment_type_id", I), ("created_at", TS),
    ),
    "attributions": _schema(("contribution_id", B), ("attributed_id", B), ("suppressed_at", TS)),
    "contribution_codes": _schema(("contribution_id", B), ("code", B)),
    "contacts": _schema(("contact_id", B), ("contact_mode", I), ("official_name", S)),
    "contact_units": _schema(("contact_id", B), ("unit_id", B)),
    "units": _schema(
        ("unit_id", B), ("unit_type", S), ("state", S), ("chapter", S), ("subchapter", S),
        ("short_name", S), ("status_code", I),
    ),
    "unit_rollup": _schema(("unit_id", B), ("root_id", B)),
    "status_codes": _schema(("status_code", I), ("status", S)),
    "root_contacts": _schema(("contact_id", B), ("state", S), ("official_name", S), ("root_id", B)),
    "locals": _schema(("local_id", B), ("unit_id", B), ("local_name", S), ("customer_ref", S)),
    "observations": _schema(
        ("observation_id", B), ("local_id", B), ("quantity", B), ("obs_year", I), ("obs_month", I),
    ),
    "observation_flags": _schema(("observation_id", B), ("flag_id", I)),
}

INPUT_TABLES: tuple[str, ...] = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """Raised when an input lacks a declared column or holds it under another type."""


def type_name(t: T.DataType) -> str:
    """Spark's SQL name of a type, with both timestamp flavours called ``timestamp``."""
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return t.simpleString()


def table_path(folder: str, name: str) -> str:
    single = os.path.join(folder, f"{name}.parquet")
    return single if os.path.exists(single) or "://" in folder else os.path.join(folder, name)


class Tables:
    """Lazily loaded inputs of one folder; each table is read once per instance.

    A table is compared with its declared schema when it is first used, so a job fails
    with :class:`SchemaMismatch` instead of reading a missing column as NULL.
    """

    def __init__(self, spark: SparkSession, folder: str, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._checked: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            reader = self.spark.read
            if name in SCHEMAS:
                self.check([name])
                reader = reader.schema(SCHEMAS[name])
            self._frames[name] = reader.parquet(table_path(self.folder, name))
        return self._frames[name]

    def stored_schema(self, name: str) -> T.StructType:
        """The schema the files hold, read from their footers."""
        return self.spark.read.parquet(table_path(self.folder, name)).schema

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are swapped, e.g. a filtered contributions."""
        merged = {n: self[n] for n in self._frames}
        merged.update(frames)
        replaced = Tables(self.spark, self.folder, merged)
        replaced._checked = set(self._checked)
        return replaced

    def check(self, names=INPUT_TABLES) -> "Tables":
        """Raise :class:`SchemaMismatch` unless the named inputs hold their declared columns."""
        check_schemas({n: self.stored_schema(n) for n in names if n not in self._checked})
        self._checked.update(names)
        return self


def load_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def schema_rows(schemas: dict[str, T.StructType]) -> list[tuple[str, str, str | None, str | None, bool]]:
    """(table, column, expected type, found type, ok) for declared and found columns.

    Types are Spark's SQL names; a declared ``timestamp`` accepts a stored
    ``timestamp`` or ``timestamp_ntz``.
    """
    rows = []
    for table, schema in schemas.items():
        declared = {f.name: type_name(f.dataType) for f in SCHEMAS.get(table, T.StructType()).fields}
        found = {f.name: f.dataType for f in schema.fields}
        for col in list(declared) + [c for c in found if c not in declared]:
            exp, got = declared.get(col), found.get(col)
            ok = exp is not None and got is not None and exp == type_name(got)
            rows.append((table, col, exp, None if got is None else got.simpleString(), ok))
    return rows


def check_schemas(schemas: dict[str, T.StructType]) -> None:
    bad = [r for r in schema_rows(schemas) if r[2] is not None and not r[4]]
    if bad:
        detail = ", ".join(f"{t}.{c}: expected {e}, found {g}" for t, c, e, g, _ in bad)
        raise SchemaMismatch(f"input schema check failed: {detail}")
