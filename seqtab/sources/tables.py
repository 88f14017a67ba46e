"""Typed readers for the project's tables.

Each reader takes the folder that holds ``<name>.parquet`` and checks the
stored schema against a fixed one: a missing or retyped column is an error,
extra columns are ignored, and the columns come back in the fixed order so
that later projections prune the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FASTQ_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SEQUENCE_INDEX = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

STAGED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified", T.TimestampNTZType()),
    T.StructField("replication", T.IntegerType()),
    T.StructField("owner", T.StringType()),
])

# Encounter table columns in stored order, with their Spark types.
_INT = T.IntegerType()
_STR = T.StringType()
ENCOUNTER_COLUMNS = [
    ("encounter_id", T.LongType()), ("patient_nbr", T.LongType()),
    ("race", _STR), ("gender", _STR), ("age", _STR), ("weight", _STR),
    ("admission_type_id", _INT), ("discharge_disposition_id", _INT),
    ("admission_source_id", _INT), ("time_in_hospital", _INT),
    ("payer_code", _STR), ("medical_specialty", _STR),
    ("num_lab_procedures", _INT), ("num_procedures", _INT),
    ("num_medications", _INT), ("number_outpatient", _INT),
    ("number_emergency", _INT), ("number_inpatient", _INT),
    ("diag_1", _STR), ("diag_2", _STR), ("diag_3", _STR),
    ("number_diagnoses", _INT), ("max_glu_serum", _STR), ("a1c_result", _STR),
    ("metformin", _STR), ("repaglinide", _STR), ("nateglinide", _STR),
    ("chlorpropamide", _STR), ("glimepiride", _STR), ("acetohexamide", _STR),
    ("glipizide", _STR), ("glyburide", _STR), ("tolbutamide", _STR),
    ("pioglitazone", _STR), ("rosiglitazone", _STR), ("acarbose", _STR),
    ("miglitol", _STR), ("troglitazone", _STR), ("tolazamide", _STR),
    ("examide", _STR), ("citoglipton", _STR), ("insulin", _STR),
    ("glyburide_metformin", _STR), ("glipizide_metformin", _STR),
    ("glimepiride_pioglitazone", _STR), ("metformin_rosiglitazone", _STR),
    ("metformin_pioglitazone", _STR), ("change", _STR), ("diabetes_med", _STR),
    ("readmitted", _STR),
]
ENCOUNTERS = T.StructType([T.StructField(n, t) for n, t in ENCOUNTER_COLUMNS])


class SchemaMismatch(ValueError):
    """The stored table lacks a required column or stores it with another type."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Check ``df`` against ``schema`` and project it to that column order."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, conformed to ``schema`` when given."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return conform(df, schema) if schema is not None else df


def fastq_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fastq_lines", FASTQ_LINES)


def sequence_index(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sequence_index", SEQUENCE_INDEX)


def staged_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_files", STAGED_FILES)


def encounters(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "encounters", ENCOUNTERS)
