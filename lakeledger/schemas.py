"""Ledger schemas, DBF payload layouts and the default routing map.

The three ledgers are append-only control tables shared by every source:

* ``discovered_files``: one row per file a discovery run recorded;
* ``curated_files``: one row per conversion attempt;
* ``warehouse_datasets``: one row per load attempt.

Attempts carry no number or timestamp, so "done" always means "some attempt
succeeded", never "the latest attempt succeeded".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

DISCOVERED_FILES = "discovered_files"
CURATED_FILES = "curated_files"
WAREHOUSE_DATASETS = "warehouse_datasets"
LEDGER_NAMES = (DISCOVERED_FILES, CURATED_FILES, WAREHOUSE_DATASETS)

DISCOVERED_FILES_SCHEMA = T.StructType([
    T.StructField("file_uri", T.StringType(), False),
    T.StructField("source", T.StringType(), False),
    T.StructField("discovery_date", T.DateType(), False),
])

CURATED_FILES_SCHEMA = T.StructType([
    T.StructField("source_file_uri", T.StringType(), False),
    T.StructField("parquet_file_uri", T.StringType(), True),
    T.StructField("source", T.StringType(), False),
    T.StructField("converted_date", T.DateType(), True),
    T.StructField("success", T.BooleanType(), False),
    T.StructField("error_message", T.StringType(), True),
])

WAREHOUSE_DATASETS_SCHEMA = T.StructType([
    T.StructField("parquet_file_uri", T.StringType(), False),
    T.StructField("source", T.StringType(), False),
    T.StructField("success", T.BooleanType(), False),
    T.StructField("dataset", T.StringType(), True),
    T.StructField("table", T.StringType(), True),
    T.StructField("entries_count", T.LongType(), True),
    T.StructField("load_date", T.DateType(), True),
    T.StructField("error_message", T.StringType(), True),
])

LEDGER_SCHEMAS = {
    DISCOVERED_FILES: DISCOVERED_FILES_SCHEMA,
    CURATED_FILES: CURATED_FILES_SCHEMA,
    WAREHOUSE_DATASETS: WAREHOUSE_DATASETS_SCHEMA,
}


def required_columns(schema: T.StructType) -> list[str]:
    """Columns that a ledger row must fill (declared NOT NULL)."""
    return [f.name for f in schema.fields if not f.nullable]


ROUTES_SCHEMA = T.StructType([
    T.StructField("source", T.StringType(), False),
    T.StructField("prefix", T.StringType(), False),
    T.StructField("dataset", T.StringType(), False),
    T.StructField("table", T.StringType(), False),
])

# The routing map: files of a source whose base name starts with the prefix
# load into dataset.table.
DEFAULT_ROUTES = [
    ("SIA", "PA", "informacoes_ambulatoriais", "producao_ambulatorial"),
    ("SUS", "ST", "sus", "estabelecimentos"),
]

SOURCE_DIRS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType(), False),
    T.StructField("raw_dir", T.StringType(), False),
    T.StructField("curated_dir", T.StringType(), False),
    T.StructField("batch_size", T.LongType(), False),
])


@dataclass(frozen=True)
class Field:
    """One DBF field descriptor: name, type letter, width and decimals."""

    name: str
    type: str
    width: int
    decimals: int = 0


@dataclass(frozen=True)
class Layout:
    """An ordered DBF field list."""

    fields: tuple[Field, ...]

    @property
    def record_length(self) -> int:
        return 1 + sum(f.width for f in self.fields)

    @property
    def signature(self) -> str:
        """``NAME:T:W:D`` per field, joined by commas (see ``layout_signature``)."""
        return ",".join(f"{f.name}:{f.type}:{f.width}:{f.decimals}" for f in self.fields)

    def offsets(self) -> list[int]:
        """1-based byte position of each field inside a record (flag byte is 0)."""
        out, pos = [], 1
        for f in self.fields:
            out.append(pos)
            pos += f.width
        return out


# Outpatient production records (prefix PA, source SIA).
PA_LAYOUT = Layout((
    Field("FACILITY", "C", 7),
    Field("MUNICIP", "C", 6),
    Field("COMPET", "C", 6),
    Field("PROC", "C", 10),
    Field("CID", "C", 4),
    Field("AGE", "N", 3),
    Field("SEX", "C", 1),
    Field("QTY_PRES", "N", 8),
    Field("QTY_APPR", "N", 8),
    Field("VAL_APPR", "N", 12, 2),
    Field("DT_PROC", "D", 8),
    Field("URGENT", "L", 1),
))

# Facility registry records (prefix ST, source SUS).
ST_LAYOUT = Layout((
    Field("FACILITY", "C", 7),
    Field("NAME", "C", 40),
    Field("MUNICIP", "C", 6),
    Field("KIND", "N", 2),
    Field("BEDS", "N", 4),
    Field("OPENED", "D", 8),
    Field("ACTIVE", "L", 1),
    Field("LAT", "N", 10, 6),
))

# Layout each warehouse table accepts.
TABLE_LAYOUTS = {
    ("informacoes_ambulatoriais", "producao_ambulatorial"): PA_LAYOUT,
    ("sus", "estabelecimentos"): ST_LAYOUT,
}

SUPPORTED_FIELD_TYPES = ("C", "N", "F", "D", "L")


def spark_type(field: Field) -> T.DataType:
    """Spark type a DBF field decodes to."""
    if field.type == "C":
        return T.StringType()
    if field.type == "N":
        if field.decimals == 0 and field.width <= 18:
            return T.LongType()
        if field.decimals > 37 or field.width > 39:  # more digits than a decimal holds
            return T.StringType()
        return T.DecimalType(min(max(field.width, field.decimals + 1), 38), field.decimals)
    if field.type == "F":
        return T.DoubleType()
    if field.type == "D":
        return T.DateType()
    if field.type == "L":
        return T.BooleanType()
    raise ValueError(f"unsupported DBF field type {field.type!r}")


def layout_schema(layout: Layout) -> T.StructType:
    return T.StructType([T.StructField(f.name, spark_type(f), True) for f in layout.fields])

# Source a report runs for when none is named: the first one in the routing map.
DEFAULT_SOURCE = DEFAULT_ROUTES[0][0]
