"""Cleaning and column roles for a labelled table with a patient group.

The encounter table marks missing text as ``'?'``, stores some category codes
as integers, and repeats whole rows from a re-run extract. Roles are read
from the schema: string features are categorical and integer features are
numeric, after the identifier, group, label and named constant columns are
set aside.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker the encounter extract uses for a missing value.
MISSING_TOKEN = "?"

# Readmission classes in sorted order; a label's code is its position here.
CLASSES = ("<30", ">30", "NO")

ROW_ID = "encounter_id"
GROUP = "patient_nbr"
TARGET = "readmitted"
# Columns known to hold a single value, left out of the features.
CONSTANT_COLUMNS = ("examide", "citoglipton")


@dataclass(frozen=True)
class Roles:
    """Feature columns by role, each list in table order."""

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    @property
    def features(self) -> tuple[str, ...]:
        return self.categorical + self.numeric


def feature_roles(schema: T.StructType, exclude: Sequence[str] = (
        ROW_ID, GROUP, TARGET) + CONSTANT_COLUMNS) -> Roles:
    """Categorical (string) and numeric (integral) features of a schema.

    ``exclude`` is compared case-insensitively.
    """
    drop = {c.lower() for c in exclude}
    cat, num = [], []
    for f in schema.fields:
        if f.name.lower() in drop:
            continue
        if isinstance(f.dataType, T.StringType):
            cat.append(f.name)
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType,
                                     T.FloatType, T.DoubleType)):
            num.append(f.name)
    return Roles(tuple(cat), tuple(num))


def sentinel_to_null(df: DataFrame, token: str = MISSING_TOKEN) -> DataFrame:
    """Turn string cells exactly equal to ``token`` into nulls; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == token, F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def label_code(target: str = TARGET, classes: Sequence[str] = CLASSES) -> Column:
    """0-based position of the target text in ``classes``; -1 for anything else or null."""
    pos = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(target))
    return F.coalesce(pos.cast("int") - 1, F.lit(-1))


def column_roles(df: DataFrame) -> DataFrame:
    """(column, role) for every feature column."""
    roles = feature_roles(df.schema)
    rows = [(c, "categorical") for c in roles.categorical] + [(c, "numeric") for c in roles.numeric]
    return df.sparkSession.createDataFrame(rows, "column string, role string")


def load_encounters(raw: DataFrame) -> DataFrame:
    """Cleaned table: ``group``, ``label`` and the features in table order."""
    roles = feature_roles(raw.schema)
    clean = sentinel_to_null(raw)
    return clean.select(F.col(GROUP).alias("group"), label_code().alias("label"),
                        *[c for c in raw.columns if c in set(roles.features)])


def labelled(df: DataFrame) -> DataFrame:
    """Rows whose label is one of the classes."""
    return df.where(F.col("label") >= 0)


def encode_label(raw: DataFrame) -> DataFrame:
    """encounter_id, readmitted and its code, one row per distinct encounter."""
    return (raw.select(ROW_ID, TARGET).dropDuplicates([ROW_ID])
               .select(ROW_ID, TARGET, label_code().alias("label")))


def first_encounters(raw: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` smallest distinct encounter ids with patient, label text and code."""
    one = raw.select(ROW_ID, GROUP, TARGET).dropDuplicates([ROW_ID])
    return (one.orderBy(ROW_ID).limit(n)
               .select(ROW_ID, GROUP, TARGET, label_code().alias("label")))


def encode_group_ids(raw: DataFrame, group: str = GROUP) -> DataFrame:
    """Patients renumbered 0..G-1 in ascending order, with their row counts.

    The ranking runs on the distinct patients only, through a range-partitioned
    global rank rather than one unpartitioned window.
    """
    from seqtab.operators.positions import global_rank
    per = raw.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = global_rank(per, [F.col(group)], out="_r")
    return ranked.select(group, (F.col("_r") - 1).cast("int").alias("group_code"), "n_rows")


def long_form(df: DataFrame, columns: Sequence[str], value_type: str = "string",
              keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., column, value) rows, one per input row and listed column."""
    return (df.select(*keep, *[F.col(c).cast(value_type).alias(c) for c in columns])
              .unpivot(list(keep), list(columns), "column", "value"))


def uninformative_columns(raw: DataFrame) -> DataFrame:
    """Columns with at most one distinct value, or as many as there are distinct rows.

    Distinct values per column come from one long-form aggregation: values
    are deduplicated per column, then counted. Distinct rows are counted by
    two hashes of the whole row, so that no column has to be shuffled for them.
    Together they have 96 bits: that any two among ten billion different rows
    agree in both has a chance below one in a billion.
    """
    clean = sentinel_to_null(raw)
    cols = clean.columns
    # Hash functions pass over nulls, so which cells are null is hashed as well.
    cells = [*cols, *[F.isnull(c) for c in cols]]
    row_hashes = clean.select(F.xxhash64(*cells).alias("h1"), F.hash(*cells).alias("h2"))
    distinct_rows = row_hashes.distinct().agg(F.count(F.lit(1)).alias("R")).scalar()
    lf = long_form(clean, cols).where(F.col("value").isNotNull())
    nd = lf.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = clean.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    joined = (names.join(nd, "column", "left")
                   .select("column", F.coalesce("n_distinct", F.lit(0)).cast("long")
                           .alias("n_distinct")))
    reason = (F.when(F.col("n_distinct") <= 1, "constant")
               .when(F.col("n_distinct") == distinct_rows, "row_id"))
    return (joined.select("column", "n_distinct", reason.alias("reason"))
                  .where(F.col("reason").isNotNull()))


def column_profile(raw: DataFrame) -> DataFrame:
    """Per column: Spark type name, non-null cells and rows, after cleaning."""
    clean = sentinel_to_null(raw)
    exprs = [F.count(F.col(c)).alias(c) for c in clean.columns]
    counts = clean.agg(F.count(F.lit(1)).alias("_rows"), *exprs)
    types = {f.name: f.dataType.simpleString() for f in clean.schema.fields}
    stacked = counts.unpivot(["_rows"], clean.columns, "column", "non_null")
    type_map = F.create_map(*[x for c in clean.columns for x in (F.lit(c), F.lit(types[c]))])
    return stacked.select("column", F.element_at(type_map, F.col("column")).alias("data_type"),
                          F.col("non_null").cast("long").alias("non_null"),
                          F.col("_rows").cast("long").alias("rows"))
