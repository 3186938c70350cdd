"""Input tables with declared schemas, checked on read.

Each table is read from `<base>/<name>.parquet`.  Required columns must be
present with a compatible type, or the job fails before any work is done;
optional columns that are missing are added as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaError(ValueError):
    """An input table lacks a required column or holds it with the wrong type."""


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


S, D, L, TS, DT = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    "merged_data": _schema(
        ("ID", L), ("StationID", S), ("DateSampled", S), ("Parameter", S), ("Result", D),
        ("Qualifier", S), ("Unit", S), ("Usability", S), ("LoadedAt", TS), ("Comments", S),
    ),
    "merged_sites": _schema(("StationID", S), ("StationType", S), ("StationName", S)),
    "au_information": _schema(("StationID", S), ("AU", S), ("WS_SQMI", D), ("ORW", S)),
    "qc_failures": _schema(("Pollutant_Pairs", S), ("Decision", S), ("Notes", S)),
    "prior_listings": _schema(("AU", S), ("Pollutant", S), ("Category", S), ("ListingCycle", S)),
    "assessment_cycles": _schema(("cycle", S), ("por_start", DT), ("por_end", DT)),
}

REQUIRED: dict[str, tuple[str, ...]] = {
    "merged_data": ("ID", "StationID", "DateSampled", "Parameter", "Result", "Usability", "LoadedAt"),
    "merged_sites": ("StationID", "StationType"),
    "au_information": ("StationID", "AU", "WS_SQMI", "ORW"),
    "qc_failures": ("Pollutant_Pairs",),
    "prior_listings": ("AU", "Pollutant"),
    "assessment_cycles": ("cycle", "por_start", "por_end"),
}

# The legacy pre-joined table is bound by position: columns 1, 3 and 7 are the
# unit, the month-first date text and the ORW flag, whatever their names.
LEGACY_POSITIONS = {0: "AU", 2: "CollectionDate", 6: "ORW"}
LEGACY_SCHEMA = _schema(
    ("AU", S), ("SiteID", S), ("CollectionDate", S), ("ParameterName", S), ("ResultValue", D),
    ("SiteType", S), ("ORW", S), ("WS_SQMI", D), ("RecordID", L),
)

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _compatible(actual: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, (T.DoubleType, T.LongType)):
        return isinstance(actual, _NUMERIC)
    if isinstance(wanted, T.StringType):
        return isinstance(actual, (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType, *_NUMERIC))
    if isinstance(wanted, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    if isinstance(wanted, T.DateType):
        return isinstance(actual, (T.DateType, T.TimestampType, T.TimestampNTZType))
    return actual == wanted


def conform(df: DataFrame, schema: T.StructType, required: tuple[str, ...], name: str) -> DataFrame:
    """Check required columns and cast every declared column to its type."""
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in present]
    if missing:
        raise SchemaError(f"{name}: missing required column(s) {missing}")
    columns = []
    for field in schema.fields:
        if field.name in present:
            if not _compatible(present[field.name], field.dataType):
                raise SchemaError(
                    f"{name}.{field.name}: expected {field.dataType.simpleString()}, "
                    f"found {present[field.name].simpleString()}"
                )
            column = F.col(field.name)
            if present[field.name] != field.dataType:
                column = column.cast(field.dataType)
            columns.append(column.alias(field.name))
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*columns)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    df = spark.read.parquet(table_path(base, name))
    return conform(df, SCHEMAS[name], REQUIRED[name], name)


def bind_legacy(df: DataFrame) -> DataFrame:
    """Rename the positional columns of the legacy layout and conform the rest."""
    if len(df.columns) < max(LEGACY_POSITIONS) + 1:
        raise SchemaError(f"legacy table: expected at least {max(LEGACY_POSITIONS) + 1} columns")
    names = [LEGACY_POSITIONS.get(i, c) for i, c in enumerate(df.columns)]
    bound = df.toDF(*names)
    return conform(bound, LEGACY_SCHEMA, ("AU", "CollectionDate", "ORW", "ParameterName", "ResultValue"), "legacy")


def read_legacy(spark: SparkSession, base: str, name: str = "bact_data_legacy") -> DataFrame:
    return bind_legacy(spark.read.parquet(table_path(base, name)))
