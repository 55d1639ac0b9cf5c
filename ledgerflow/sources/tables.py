"""Declared schemas of the input tables and typed scans over them.

Money is decimal(11,2), times are zone-free microsecond timestamps and ids are bigint.
Scanning with a declared schema skips inference and lets Spark push filters and column
pruning into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(11, 2)
TOTAL = T.DecimalType(18, 2)
TS = T.TimestampNTZType()
LONG = T.LongType()
STR = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_FIELDS = (
    ("customer_id", LONG), ("seller_id", LONG), ("ordered_at", TS), ("total", MONEY),
    ("discount", MONEY), ("freight", MONEY), ("address", STR), ("status", STR),
)
ADMINISTRATION_FIELDS = (
    ("prescription_id", LONG), ("given_at", TS), ("given_by", STR),
    ("dose_given", MONEY),
)
ORDER_IMAGE = _struct(*ORDER_FIELDS)
ADMINISTRATION_IMAGE = _struct(*ADMINISTRATION_FIELDS)
ADMISSION_FIELDS = (
    ("patient_id", LONG), ("patient_name", STR), ("doctor_id", LONG), ("room_id", LONG), ("bed_id", LONG),
    ("reason", STR), ("status", STR), ("admitted_at", TS), ("discharged_at", TS), ("left_at", TS),
)


def change_schema(key: str, image: T.StructType) -> T.StructType:
    """Schema of a change frame: one row per change with before and after images."""
    return T.StructType([
        T.StructField("seq", LONG, True),
        T.StructField("op", STR, True),
        T.StructField("changed_at", TS, True),
        T.StructField(key, LONG, True),
        T.StructField("before", image, True),
        T.StructField("after", image, True),
    ])


SCHEMAS: dict[str, T.StructType] = {
    "staff": _struct(
        ("employee_id", LONG), ("employee_name", STR), ("role_id", LONG), ("role_name", STR),
        ("region_id", LONG), ("manager_id", LONG), ("salary", MONEY), ("hired_at", TS)),
    "customer_accounts": _struct(("customer_id", LONG), ("trade_name", STR), ("region_id", LONG)),
    "sales_orders": _struct(("order_id", LONG), *ORDER_FIELDS),
    "order_changes": change_schema("order_id", ORDER_IMAGE),
    "physicians": _struct(
        ("doctor_id", LONG), ("doctor_name", STR), ("contract_type", STR), ("register", STR),
        ("specialty_id", LONG)),
    "specialties": _struct(("specialty_id", LONG), ("specialty_name", STR), ("service_rate", MONEY)),
    "beds": _struct(("room_id", LONG), ("bed_id", LONG), ("bed_type", STR), ("daily_rate", MONEY)),
    "admissions": _struct(("admission_id", LONG), *ADMISSION_FIELDS),
    "admission_changes": change_schema("admission_id", _struct(*ADMISSION_FIELDS)),
    "prescriptions": _struct(
        ("prescription_id", LONG), ("admission_id", LONG), ("medication_id", LONG),
        ("medication_name", STR), ("dose_cost", MONEY), ("dosage", MONEY)),
    "administrations": _struct(("administration_id", LONG), *ADMINISTRATION_FIELDS),
    "administration_changes": change_schema("administration_id", ADMINISTRATION_IMAGE),
    "exams": _struct(
        ("exam_id", LONG), ("admission_id", LONG), ("exam_type_id", LONG), ("exam_type", STR),
        ("exam_cost", MONEY), ("examined_at", TS), ("finding", STR)),
}

# Columns whose equal values mark identical copies of one row, per table. Tables with a
# unique first column need no de-duplication and are absent.
COPY_KEYS: dict[str, list[str]] = {
    "sales_orders": ["order_id"],
    "order_changes": ["seq"],
    "admissions": ["admission_id"],
    "administrations": ["administration_id"],
    "administration_changes": ["seq"],
    "admission_changes": ["seq"],
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` below ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, distinct: bool = False) -> DataFrame:
    """Scan table ``name`` under ``data_dir`` with its declared schema.

    With ``distinct=True`` identical copies are collapsed on the table's copy key.

    Copies are identical rows, so two ways give the same rows. ``dropDuplicates(key)``
    keeps column pruning (columns unused downstream drop out of the scan) and hashes only
    the key, but string or struct columns it keeps force a sort-based aggregate. A plain
    ``distinct()`` over the columns that flow on stays a hash aggregate. Jobs use the first
    before narrow aggregates and the second where whole rows flow on.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if distinct and name in COPY_KEYS:
        df = df.dropDuplicates(COPY_KEYS[name])
    return df
