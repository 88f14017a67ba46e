"""Encounter-table queries, each a function of (spark, folder).

They share one preparation: '?' becomes null, string features
are categorical, integer features numeric, the patient is the group and the
readmission class the label. DuckDB reference queries (``*_SQL``) state the
deterministic results for the test suite.
"""

from __future__ import annotations

import logging
import math
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtab.operators import features as feat
from seqtab.operators import folds, metrics, models, prepare, profile
from seqtab.operators.evaluate import cross_validate, evaluate_candidates
from seqtab.session import scratch_dir
from seqtab.sources import tables
from seqtab.sources.tables import ENCOUNTER_COLUMNS

_log = logging.getLogger("seqtab")

# The four numeric features of the pair plot, in plot order.
PAIR_FEATURES = ("time_in_hospital", "num_lab_procedures", "num_medications", "number_diagnoses")

N_FOLDS = 3
SEED = 1


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.encounters(spark, folder)


def _roles() -> prepare.Roles:
    return prepare.feature_roles(tables.ENCOUNTERS)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.sentinel_to_null(_raw(spark, folder))


_ROLES = prepare.feature_roles(tables.ENCOUNTERS)
_STRINGS = [n for n, t in ENCOUNTER_COLUMNS if t.simpleString() == "string"]
_CLEAN_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {n} = '?' THEN NULL ELSE {n} END AS {n}" if n in _STRINGS else n
    for n, _ in ENCOUNTER_COLUMNS) + " FROM encounters"
_LABEL_SQL = ("CASE readmitted WHEN '<30' THEN 0 WHEN '>30' THEN 1 WHEN 'NO' THEN 2 "
              "ELSE -1 END")


def _unpivot_sql(cols, value_type: str = "VARCHAR", keep: str = "") -> str:
    parts = [f"SELECT {keep}'{c}' AS \"column\", CAST({c} AS {value_type}) AS value FROM clean"
             for c in cols]
    return " UNION ALL ".join(parts)


# ---------------------------------------------------------------- cleaning and roles

def sentinel_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """All columns, '?' in text columns turned into null."""
    return _clean(spark, folder)


SENTINEL_TO_NULL_SQL = _CLEAN_SQL


def load_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned features with the patient group and the encoded label."""
    return prepare.load_encounters(_raw(spark, folder))


LOAD_ENCOUNTERS_SQL = (f"SELECT patient_nbr AS \"group\", {_LABEL_SQL} AS label, "
                       + ", ".join(n for n, _ in ENCOUNTER_COLUMNS if n in _ROLES.features)
                       + f" FROM ({_CLEAN_SQL})")


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Feature columns with their role."""
    return prepare.column_roles(_raw(spark, folder))


COLUMN_ROLES_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS \"column\", 'categorical' AS role" for c in _ROLES.categorical]
    + [f"SELECT '{c}' AS \"column\", 'numeric' AS role" for c in _ROLES.numeric])


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, non-null count and row count of every column after cleaning."""
    return prepare.column_profile(_raw(spark, folder))


COLUMN_PROFILE_SQL = f"WITH clean AS ({_CLEAN_SQL}) " + " UNION ALL ".join(
    f"SELECT '{n}' AS \"column\", '{t.simpleString()}' AS data_type, count({n}) AS non_null, "
    f"count(*) AS rows FROM clean" for n, t in ENCOUNTER_COLUMNS)


def uninformative_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Constant and row-identifier columns."""
    return prepare.uninformative_columns(_raw(spark, folder))


UNINFORMATIVE_COLUMNS_SQL = (
    f"WITH clean AS ({_CLEAN_SQL}), r AS (SELECT count(*) AS R FROM (SELECT DISTINCT * FROM clean)), "
    "d AS (" + " UNION ALL ".join(
        f"SELECT '{n}' AS \"column\", count(DISTINCT {n}) AS n_distinct FROM clean"
        for n, _ in ENCOUNTER_COLUMNS) + ") "
    "SELECT \"column\", n_distinct, CASE WHEN n_distinct <= 1 THEN 'constant' "
    "ELSE 'row_id' END AS reason FROM d, r WHERE n_distinct <= 1 OR n_distinct = R")


def encode_label(spark: SparkSession, folder: str) -> DataFrame:
    """Label code of every distinct encounter."""
    return prepare.encode_label(_raw(spark, folder))


ENCODE_LABEL_SQL = (f"SELECT DISTINCT encounter_id, readmitted, {_LABEL_SQL} AS label "
                    "FROM encounters")


def encode_group_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Patients renumbered 0..G-1 with their row counts."""
    return prepare.encode_group_ids(_raw(spark, folder))


ENCODE_GROUP_IDS_SQL = """
SELECT patient_nbr, CAST(dense_rank() OVER (ORDER BY patient_nbr) - 1 AS INTEGER) AS group_code,
       count(*) AS n_rows
FROM encounters GROUP BY patient_nbr
"""


def first_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Preview of the first 30 encounters."""
    return prepare.first_encounters(_raw(spark, folder))


FIRST_ENCOUNTERS_SQL = (f"SELECT DISTINCT encounter_id, patient_nbr, readmitted, "
                        f"{_LABEL_SQL} AS label FROM encounters ORDER BY encounter_id LIMIT 30")


# ---------------------------------------------------------------- profiles

def category_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every category of every categorical feature."""
    return profile.value_counts(_clean(spark, folder), _roles().categorical)


_CAT_LONG_SQL = f"WITH clean AS ({_CLEAN_SQL}), lf AS ({_unpivot_sql(_ROLES.categorical)}) "
_NUM_LONG_SQL = f"WITH clean AS ({_CLEAN_SQL}), lf AS ({_unpivot_sql(_ROLES.numeric, 'DOUBLE')}) "

CATEGORY_VALUE_COUNTS_SQL = (_CAT_LONG_SQL + "SELECT \"column\", value, count(*) AS n FROM lf "
                             "WHERE value IS NOT NULL GROUP BY 1, 2")


def category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct categories per categorical feature."""
    return profile.cardinality(_clean(spark, folder), _roles().categorical)


CATEGORY_CARDINALITY_SQL = (_CAT_LONG_SQL + "SELECT \"column\", count(DISTINCT value) AS "
                            "n_categories FROM lf GROUP BY 1")


def approx_category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct categories per categorical feature."""
    return profile.approx_cardinality(_clean(spark, folder), _roles().categorical)


def encoded_width(spark: SparkSession, folder: str) -> DataFrame:
    """Model inputs produced by each feature after imputation and one-hot encoding."""
    r = _roles()
    return profile.encoded_width(_clean(spark, folder), r.categorical, r.numeric)


ENCODED_WIDTH_SQL = (
    f"WITH clean AS ({_CLEAN_SQL}) " + " UNION ALL ".join(
        [f"SELECT '{c}' AS \"column\", 'categorical' AS role, "
         f"CAST(count(DISTINCT {c}) AS INTEGER) AS width FROM clean" for c in _ROLES.categorical]
        + [f"SELECT '{c}' AS \"column\", 'numeric' AS role, "
           f"CAST(CASE WHEN count({c}) > 0 THEN 1 ELSE 0 END AS INTEGER) AS width FROM clean"
           for c in _ROLES.numeric]))


def histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width bins of every numeric feature."""
    return profile.histograms(_clean(spark, folder), _roles().numeric)


_EDGES_SQL = """
e AS (SELECT "column", CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM lf WHERE value IS NOT NULL GROUP BY 1)
"""


def _bin_sql(v: str, lo: str, hi: str) -> str:
    g = f"least(greatest(CAST(floor(({v} - {lo}) * (10.0 / ({hi} - {lo}))) AS INTEGER), 0), 9)"
    edge = (lambda i: f"(CASE WHEN ({i}) = 10 THEN {hi} ELSE ({i}) * (({hi} - {lo}) / 10) + {lo} END)")
    g1 = f"(CASE WHEN {v} < {edge(g)} THEN {g} - 1 ELSE {g} END)"
    g2 = f"(CASE WHEN {v} >= {edge(g1 + ' + 1')} AND {g1} <> 9 THEN {g1} + 1 ELSE {g1} END)"
    return f"least(greatest({g2}, 0), 9)"


HISTOGRAMS_SQL = (_NUM_LONG_SQL + ", " + _EDGES_SQL + f"""
, c AS (SELECT "column", {_bin_sql('value', 'lo', 'hi')} AS bin, count(*) AS n
        FROM lf JOIN e USING ("column") WHERE value IS NOT NULL GROUP BY 1, 2),
g AS (SELECT "column", lo, hi, CAST(unnest(generate_series(0, 9)) AS INTEGER) AS bin FROM e)
SELECT g."column", g.bin, CASE WHEN g.bin = 10 THEN hi ELSE g.bin * ((hi - lo) / 10) + lo END AS lo,
       CASE WHEN g.bin + 1 = 10 THEN hi ELSE (g.bin + 1) * ((hi - lo) / 10) + lo END AS hi,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON g."column" = c."column" AND g.bin = c.bin
""")


def pair_bins_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Binned joint counts of the pair-plot features per class."""
    return profile.pair_bins_by_class(_clean(spark, folder), PAIR_FEATURES, "readmitted")


def _pair_sql() -> str:
    feats = PAIR_FEATURES
    lf = _unpivot_sql(feats, "DOUBLE")
    edges = ", ".join(
        f"max(CASE WHEN \"column\" = '{f}' THEN lo END) AS {f}_lo, "
        f"max(CASE WHEN \"column\" = '{f}' THEN hi END) AS {f}_hi" for f in feats)
    parts = []
    for i, x in enumerate(feats):
        for y in feats[i + 1:]:
            parts.append(
                f"SELECT '{x}' AS x_column, '{y}' AS y_column, readmitted AS outcome, "
                f"{_bin_sql(x, x + '_lo', x + '_hi')} AS x_bin, "
                f"{_bin_sql(y, y + '_lo', y + '_hi')} AS y_bin "
                f"FROM clean, w WHERE {x} IS NOT NULL AND {y} IS NOT NULL AND readmitted IS NOT NULL")
    return (f"WITH clean AS ({_CLEAN_SQL}), lf AS ({lf}), " + _EDGES_SQL
            + f", w AS (SELECT {edges} FROM e), cells AS ({' UNION ALL '.join(parts)}) "
            "SELECT x_column, y_column, outcome, x_bin, y_bin, count(*) AS n FROM cells "
            "GROUP BY 1, 2, 3, 4, 5")


PAIR_BINS_BY_CLASS_SQL = _pair_sql()


def outcome_association(spark: SparkSession, folder: str) -> DataFrame:
    """Strength of association between readmission and every feature, over labelled encounters."""
    loaded = prepare.labelled(prepare.load_encounters(_raw(spark, folder)))
    return profile.outcome_association(loaded, _ROLES.features, "label", len(prepare.CLASSES))


OUTCOME_ASSOCIATION_SQL = f"""
WITH v AS (SELECT "column", value, label FROM (
             SELECT {_LABEL_SQL} AS label, {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _ROLES.features)}
             FROM ({_CLEAN_SQL}))
           UNPIVOT (value FOR "column" IN ({", ".join(_ROLES.features)})) WHERE label >= 0),
o AS (SELECT "column", value, label, count(*) AS o FROM v GROUP BY ALL),
x AS (SELECT "column", value, sum(o) AS r FROM o GROUP BY ALL),
y AS (SELECT "column", label, sum(o) AS c FROM o GROUP BY ALL),
t AS (SELECT "column", count(*) AS n, count(DISTINCT value) AS r, count(DISTINCT label) AS c FROM v GROUP BY 1),
e AS (SELECT "column", t.n, t.r, t.c, sum((coalesce(o, 0) - x.r * y.c / t.n) ** 2 / (x.r * y.c / t.n)) AS chi2
      FROM x JOIN y USING ("column") LEFT JOIN o USING ("column", value, label) JOIN t USING ("column") GROUP BY ALL)
SELECT "column", n AS n_rows, r AS n_values, chi2,
       sqrt(greatest(0, chi2 / n - (r - 1) * (c - 1) / nullif(n - 1, 0))
            / nullif(least((r - 1) * (n - r) / nullif(n - 1, 0), (c - 1) * (n - c) / nullif(n - 1, 0)), 0)) AS strength
FROM e
"""


def density_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class Gaussian kernel density of the pair-plot features on a 200-point grid."""
    return profile.density_by_class(_clean(spark, folder), PAIR_FEATURES, "readmitted")


DENSITY_BY_CLASS_SQL = (
    f"WITH clean AS ({_CLEAN_SQL}), lf AS ({_unpivot_sql(PAIR_FEATURES, 'DOUBLE', 'readmitted AS outcome, ')}), "
    """v AS (SELECT * FROM lf WHERE value IS NOT NULL AND outcome IS NOT NULL),
t AS (SELECT "column", count(*) AS total_n FROM v GROUP BY 1),
s AS (SELECT "column", outcome, count(*) AS n, stddev_samp(value) AS sd, min(value) AS mn, max(value) AS mx
      FROM v GROUP BY 1, 2),
h AS (SELECT s.*, t.total_n, sd * pow(n, -0.2) AS h FROM s JOIN t USING ("column") WHERE n >= 2 AND sd > 0),
g AS (SELECT "column", outcome, h, total_n, CAST(unnest(generate_series(0, 199)) AS INTEGER) AS point,
             mn - 3 * h AS a, mx + 3 * h AS b FROM h),
gx AS (SELECT *, a + point * (b - a) / 199 AS x FROM g)
SELECT gx."column", gx.outcome, point, x,
       sum(exp(-0.5 * ((x - value) / gx.h) * ((x - value) / gx.h))) / (gx.total_n * gx.h * sqrt(2 * pi())) AS density
FROM gx JOIN v ON gx."column" = v."column" AND gx.outcome = v.outcome
GROUP BY gx."column", gx.outcome, point, x, gx.h, gx.total_n
""")


# ---------------------------------------------------------------- rule-based scores

def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """One-vs-rest AUC per class of the inpatient-visit count, and their mean."""
    raw = _raw(spark, folder)
    scored = raw.where(F.col("readmitted").isin(*prepare.CLASSES)
                       & F.col("number_inpatient").isNotNull())
    aucs = metrics.one_vs_rest_auc(scored, prepare.CLASSES, label="readmitted",
                                   score="number_inpatient")
    return metrics.with_macro(aucs, prepare.CLASSES)


def _auc_sql(c: str) -> str:
    return f"""SELECT '{c}' AS class_label,
  CASE WHEN sum(p) > 0 AND sum(ng) > 0 THEN sum(p * (nb + ng / 2.0)) / (sum(p) * sum(ng)) END AS auc
FROM (SELECT s, p, ng, coalesce(sum(ng) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
      FROM (SELECT number_inpatient AS s, count(*) FILTER (WHERE readmitted = '{c}') AS p,
                   count(*) FILTER (WHERE readmitted <> '{c}') AS ng
            FROM sc GROUP BY 1))"""


ROC_AUC_SQL = ("WITH sc AS (SELECT * FROM encounters WHERE readmitted IN ('<30', '>30', 'NO') "
               "AND number_inpatient IS NOT NULL), a AS ("
               + " UNION ALL ".join(_auc_sql(c) for c in prepare.CLASSES)
               + ") SELECT * FROM a UNION ALL SELECT 'macro', CASE WHEN count(auc) = 3 "
               "THEN avg(auc) END FROM a")


def rule_prediction() -> F.Column:
    """'<30' for 3+ inpatient visits, '>30' for 1-2, else 'NO' (null counts as 0)."""
    v = F.coalesce(F.col("number_inpatient"), F.lit(0))
    return F.when(v >= 3, "<30").when(v >= 1, ">30").otherwise("NO")


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the inpatient-visit rule on rows with a known class."""
    raw = _raw(spark, folder).where(F.col("readmitted").isin(*prepare.CLASSES))
    return metrics.accuracy_table(raw.withColumn("_pred", rule_prediction()),
                                  label="readmitted", prediction="_pred")


ACCURACY_SQL = """
SELECT count(*) AS n_scored, count(*) FILTER (WHERE p = readmitted) AS n_correct,
       count(*) FILTER (WHERE p = readmitted) / count(*) AS accuracy
FROM (SELECT readmitted, CASE WHEN coalesce(number_inpatient, 0) >= 3 THEN '<30'
                              WHEN coalesce(number_inpatient, 0) >= 1 THEN '>30' ELSE 'NO' END AS p
      FROM encounters WHERE readmitted IN ('<30', '>30', 'NO'))
"""


# ---------------------------------------------------------------- fitted statistics

def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Fill value (mode, ties to the smallest) of each categorical feature."""
    vc = profile.value_counts(_clean(spark, folder), _roles().categorical)
    top = vc.groupBy("column").agg(F.max("n").alias("_m"))
    return (vc.join(top, "column").where(F.col("n") == F.col("_m"))
              .groupBy("column").agg(F.min("value").alias("fill_value"), F.first("n").alias("n")))


IMPUTE_MODE_SQL = (CATEGORY_VALUE_COUNTS_SQL.replace("SELECT \"column\", value, count(*) AS n FROM lf",
                                                     ", vc AS (SELECT \"column\", value, count(*) AS n FROM lf", 1)
                   + ") SELECT \"column\", min(value) AS fill_value, max(n) AS n FROM vc "
                   "WHERE (\"column\", n) IN (SELECT \"column\", max(n) FROM vc GROUP BY 1) GROUP BY 1")


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Fill value (mean of non-null values) of each numeric feature."""
    lf = prepare.long_form(_clean(spark, folder), _roles().numeric, "double")
    return (lf.where(F.col("value").isNotNull()).groupBy("column")
              .agg(F.avg("value").alias("fill_value")))


IMPUTE_MEAN_SQL = (_NUM_LONG_SQL + "SELECT \"column\", avg(value) AS fill_value FROM lf "
                   "WHERE value IS NOT NULL GROUP BY 1")


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Slot of every category: its rank among the column's categories in byte order."""
    from pyspark.sql import Window
    vc = profile.value_counts(_clean(spark, folder), _roles().categorical)
    w = Window.partitionBy("column").orderBy("value")
    return vc.select("column", F.col("value").alias("category"),
                     (F.row_number().over(w) - 1).cast("int").alias("slot"))


def one_hot_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters encoded by the strict encoder: a category unseen in fitting fails the job.

    Fitted on all encounters; returns group, label and one vector per row.
    """
    from seqtab.operators.features import EncounterFeatures
    clean = prepare.load_encounters(_raw(spark, folder))
    roles = _roles()
    fitted = EncounterFeatures(roles.categorical, (), encoder="one_hot_strict", scaler="none").fit(clean)
    return fitted.transform(clean).select("group", "label", "features")


ONE_HOT_SQL = (_CAT_LONG_SQL + "SELECT \"column\", value AS category, CAST(row_number() OVER "
               "(PARTITION BY \"column\" ORDER BY value) - 1 AS INTEGER) AS slot FROM "
               "(SELECT DISTINCT \"column\", value FROM lf WHERE value IS NOT NULL)")


def _numeric_fit(clean: DataFrame, numeric) -> DataFrame:
    lf = prepare.long_form(clean, numeric, "double")
    agg = lf.groupBy("column").agg(F.count(F.lit(1)).alias("_rows"), F.count("value").alias("_n"),
                                   F.avg("value").alias("mean"), F.var_pop("value").alias("_v"))
    sd = F.sqrt(F.col("_v") * F.col("_n") / F.col("_rows"))
    return (agg.where(F.col("_n") > 0)
               .select("column", "mean", F.when(sd > 0, sd).otherwise(F.lit(1.0)).alias("scale")))


def scale_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of each mean-imputed numeric feature."""
    return _numeric_fit(_clean(spark, folder), _roles().numeric)


SCALE_STANDARD_SQL = (_NUM_LONG_SQL + """
, m AS (SELECT "column", avg(value) AS mean FROM lf GROUP BY 1),
i AS (SELECT lf."column", coalesce(value, mean) AS x FROM lf JOIN m USING ("column"))
SELECT "column", avg(x) AS mean,
       CASE WHEN stddev_pop(x) > 0 THEN stddev_pop(x) ELSE 1.0 END AS scale
FROM i GROUP BY 1 HAVING count(*) FILTER (WHERE x IS NOT NULL) > 0 AND avg(x) IS NOT NULL
""")


def normalize_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each encounter's mean-imputed numeric values scaled to unit length."""
    clean = _clean(spark, folder)
    num = list(_roles().numeric)
    means = clean.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in num]).first()
    one = clean.select("encounter_id", *num).dropDuplicates(["encounter_id"])
    num = [c for c in num if means[c] is not None]
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(means[c])) for c in num]
    norm = F.sqrt(sum((x * x for x in filled), F.lit(0.0)))
    vals = one.select("encounter_id", norm.alias("_norm"), *[x.alias(c) for x, c in zip(filled, num)])
    lf = vals.unpivot(["encounter_id", "_norm"], num, "column", "value")
    return lf.select("encounter_id", "column",
                     F.when(F.col("_norm") > 0, F.col("value") / F.col("_norm"))
                      .otherwise(F.col("value")).alias("value"))


NORMALIZE_ROWS_SQL = (
    f"WITH clean AS ({_CLEAN_SQL}), lf AS ({_unpivot_sql(_ROLES.numeric, 'DOUBLE', 'encounter_id, ')}), "
    """m AS (SELECT "column", avg(value) AS m FROM lf GROUP BY 1),
i AS (SELECT DISTINCT encounter_id, lf."column", coalesce(value, m) AS x FROM lf JOIN m USING ("column")),
n AS (SELECT encounter_id, sqrt(sum(x * x)) AS nrm FROM i GROUP BY 1)
SELECT encounter_id, "column", CASE WHEN nrm > 0 THEN x / nrm ELSE x END AS value
FROM i JOIN n USING (encounter_id)
""")


def power_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum-likelihood Yeo-Johnson lambda per numeric feature, with the transformed mean and deviation."""
    clean = _clean(spark, folder)
    num = list(_roles().numeric)
    stats = feat.numeric_stats(clean, num)
    fit = feat.power_lambdas(clean, num, stats)
    rows = [(c, fit[c]["lambda"], fit[c]["mean"], fit[c]["std"]) for c in num if c in fit]
    return spark.createDataFrame(rows, "column string, lambda double, mean double, std double")


def target_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed class share of every category, one value per class."""
    clean = prepare.load_encounters(_raw(spark, folder))
    lab = prepare.labelled(clean)
    cats = list(_roles().categorical)
    k = len(prepare.CLASSES)
    counts = {r["label"]: r["n"] for r in
              lab.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    prior = [counts.get(i, 0) / total if total else 0.0 for i in range(k)]
    lf = prepare.long_form(lab, cats, keep=["label"]).where(F.col("value").isNotNull())
    per = lf.groupBy("column", "value").pivot("label", list(range(k))).agg(F.count(F.lit(1)))
    per = per.select("column", "value", *[F.coalesce(F.col(str(i)), F.lit(0)).alias(f"_n{i}")
                                          for i in range(k)])
    n = sum((F.col(f"_n{i}") for i in range(k)), F.lit(0))
    j = per.withColumn("n", n.cast("long"))
    w = 1.0 / (1.0 + F.exp(-(F.col("n") - 1.0)))
    cells = F.array(*[F.struct(F.lit(i).alias("class_code"),
                               (w * F.col(f"_n{i}") / F.col("n") + (1 - w) * F.lit(prior[i]))
                               .alias("encoded")) for i in range(k)])
    return (j.select("column", F.col("value").alias("category"), "n", F.explode(cells).alias("e"))
             .select("column", "category", F.col("e.class_code").cast("int").alias("class_code"),
                     "n", F.col("e.encoded").alias("encoded")))


TARGET_ENCODE_SQL = (
    f"WITH clean AS (SELECT *, {_LABEL_SQL} AS label FROM ({_CLEAN_SQL})), "
    f"lab AS (SELECT * FROM clean WHERE label >= 0), "
    f"lf AS ({_unpivot_sql(_ROLES.categorical, 'VARCHAR', 'label, ').replace('FROM clean', 'FROM lab')}), "
    """pr AS (SELECT label AS class_code, count(*) / (SELECT count(*) FROM lab) AS prior FROM lab GROUP BY 1),
cls AS (SELECT * FROM (VALUES (0), (1), (2)) t(class_code)),
cv AS (SELECT "column", value, count(*) AS n FROM lf WHERE value IS NOT NULL GROUP BY 1, 2),
cc AS (SELECT "column", value, label AS class_code, count(*) AS k FROM lf WHERE value IS NOT NULL GROUP BY 1, 2, 3)
SELECT cv."column", cv.value AS category, CAST(cls.class_code AS INTEGER) AS class_code, cv.n,
       (1 / (1 + exp(-(cv.n - 1)))) * coalesce(cc.k, 0) / cv.n
         + (1 - 1 / (1 + exp(-(cv.n - 1)))) * coalesce(pr.prior, 0) AS encoded
FROM cv CROSS JOIN cls
LEFT JOIN cc ON cc."column" = cv."column" AND cc.value = cv.value AND cc.class_code = cls.class_code
LEFT JOIN pr ON pr.class_code = cls.class_code
""")


# ---------------------------------------------------------------- feature vectors

def _feature_vectors(spark: SparkSession, folder: str, scaler: str) -> DataFrame:
    raw = _raw(spark, folder)
    clean = prepare.sentinel_to_null(raw)
    r = _roles()
    chain = feat.EncounterFeatures(r.categorical, r.numeric, encoder="one_hot", scaler=scaler)
    model = chain.fit(clean)
    vec = model.transform(clean.dropDuplicates(["encounter_id"]))
    entries = feat.layout_entries(vec, "encounter_id", model)
    return entries if entries is not None else feat.vector_entries(vec, "encounter_id")


def _features_sql(scaler: str) -> str:
    """Reference SQL for the non-zero feature entries of the one-hot preparation."""
    cats = list(_ROLES.categorical)
    nums = list(_ROLES.numeric)
    order = ", ".join(f"('{c}', {i})" for i, c in enumerate(cats))
    norder = ", ".join(f"('{c}', {i})" for i, c in enumerate(nums))
    d_cat = " UNION ALL ".join(
        f"SELECT encounter_id, '{c}' AS \"column\", {c} AS value FROM d" for c in cats)
    d_num = " UNION ALL ".join(
        f"SELECT encounter_id, '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value FROM d"
        for c in nums)
    x = "coalesce(dn.value, nm.mean)"
    value = x if scaler == "none" else f"({x} - nm.mean) / nm.scale"
    return f"""
WITH clean AS ({_CLEAN_SQL}),
lf AS ({_unpivot_sql(cats)}),
nl AS ({_unpivot_sql(nums, 'DOUBLE')}),
vc AS (SELECT "column", value, count(*) AS n FROM lf WHERE value IS NOT NULL GROUP BY 1, 2),
md AS (SELECT "column", min(value) AS mode FROM vc
       WHERE ("column", n) IN (SELECT "column", max(n) FROM vc GROUP BY 1) GROUP BY 1),
voc AS (SELECT "column", value, row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS slot
        FROM vc),
o AS (SELECT * FROM (VALUES {order}) t("column", ord)),
w AS (SELECT o."column", o.ord, count(voc.value) AS width FROM o LEFT JOIN voc USING ("column")
      GROUP BY 1, 2),
off AS (SELECT "column", coalesce(sum(width) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING
                                                   AND 1 PRECEDING), 0) AS off FROM w),
tot AS (SELECT sum(width) AS t FROM w),
no AS (SELECT * FROM (VALUES {norder}) t("column", ord)),
nm0 AS (SELECT "column", avg(value) AS mean, count(value) AS k, count(*) AS r, var_pop(value) AS v
        FROM nl GROUP BY 1),
nm AS (SELECT nm0."column", mean,
              CASE WHEN coalesce(v, 0) * k / r > 0 THEN sqrt(v * k / r) ELSE 1.0 END AS scale,
              row_number() OVER (ORDER BY no.ord) - 1 AS j
       FROM nm0 JOIN no USING ("column") WHERE k > 0),
d AS (SELECT DISTINCT ON (encounter_id) * FROM clean),
dc AS ({d_cat}),
dn AS ({d_num}),
cat AS (SELECT dc.encounter_id, CAST(off.off + voc.slot AS INTEGER) AS feature, 1.0 AS value
        FROM dc JOIN md USING ("column")
        JOIN voc ON voc."column" = dc."column" AND voc.value = coalesce(dc.value, md.mode)
        JOIN off ON off."column" = dc."column"),
num AS (SELECT dn.encounter_id, CAST(tot.t + nm.j AS INTEGER) AS feature, {value} AS value
        FROM dn JOIN nm USING ("column") CROSS JOIN tot)
SELECT * FROM cat UNION ALL SELECT * FROM num WHERE value <> 0
"""


def simple_features(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero entries of the minimal preparation's feature vector per encounter."""
    return _feature_vectors(spark, folder, "none")


def flexible_features(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero entries of the default flexible preparation (standardised numbers)."""
    return _feature_vectors(spark, folder, "standard")


SIMPLE_FEATURES_SQL = _features_sql("none")
FLEXIBLE_FEATURES_SQL = _features_sql("standard")


# ---------------------------------------------------------------- folds

def group_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Patients dealt to three folds balanced by rows."""
    return folds.group_kfold(_raw(spark, folder), "patient_nbr", N_FOLDS)


def stratified_group_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Patients dealt to three seeded folds balancing the classes."""
    loaded = _raw(spark, folder).select("patient_nbr", prepare.label_code().alias("label"))
    return folds.stratified_group_kfold(loaded, "patient_nbr", "label", N_FOLDS, SEED)


def shuffled_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters dealt to three seeded row-level folds."""
    return folds.shuffled_kfold(_raw(spark, folder), "encounter_id", N_FOLDS, SEED)


# ---------------------------------------------------------------- models

def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    clean = prepare.sentinel_to_null(raw).withColumn("label", prepare.label_code())
    return clean.where(F.col("label") >= 0)


def _predictions(model, data: DataFrame, with_probs: bool = True) -> DataFrame:
    one = data.dropDuplicates(["encounter_id"])
    pred = model.transform(one)
    if with_probs:
        pred = models.with_probabilities(pred)
        return pred.select("encounter_id", "label", "prediction", "p_0", "p_1", "p_2")
    return pred.select("encounter_id", "label", F.col("prediction").cast("int"))


def fit_and_predict(spark: SparkSession, folder: str, classifier: str, scaler: str,
                    encoder: str, with_probs: bool = True, save_to: str | None = None):
    data = _labelled(spark, folder).cache()
    r = _roles()
    chain = feat.EncounterFeatures(r.categorical, r.numeric, encoder=encoder, scaler=scaler)
    model = models.fit_chain(chain, models.classifier(classifier, data.count()), data)
    if save_to:
        model.write().save(save_to)
    return model, _predictions(model, data, with_probs)


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Minimal preparation and a deep Gini tree, fitted on labelled rows; predictions.

    The fitted preparation and tree are saved together as one pipeline under
    the session's checkpoint folder, and the tree's input width is logged.
    """
    path = scratch_dir(spark, "decision-tree-model")
    model, pred = fit_and_predict(spark, folder, "decision_tree", "none", "one_hot", save_to=path)
    tree = model.stages[-1]
    _log.info("decision tree trained on %d features; model saved to %s", tree.numFeatures, path)
    return pred


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """L2-penalised multinomial logistic regression on the flexible preparation."""
    return fit_and_predict(spark, folder, "logistic_regression", "standard", "one_hot")[1]


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 100-tree forest on the flexible preparation."""
    return fit_and_predict(spark, folder, "random_forest", "standard", "one_hot")[1]


def rbf_svm(spark: SparkSession, folder: str) -> DataFrame:
    """RBF-kernel SVM (random Fourier features, one vs rest) on the flexible preparation."""
    return fit_and_predict(spark, folder, "rbf_svm", "standard", "one_hot", with_probs=False)[1]


def predict_unlabelled_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission predicted for the encounters whose outcome is not known.

    The flexible preparation and a logistic regression are fitted on the labelled rows and saved
    as one model under the checkpoint folder; the saved model then scores the other encounters.
    """
    path, r, data = scratch_dir(spark, "readmission-model"), _roles(), _labelled(spark, folder)
    chain = feat.EncounterFeatures(r.categorical, r.numeric, encoder="one_hot", scaler="standard")
    models.fit_chain(chain, models.classifier("logistic_regression", data.count()), data).write().save(path)
    others = prepare.sentinel_to_null(_raw(spark, folder)).withColumn("label", prepare.label_code()).where("label < 0")
    scored = _predictions(PipelineModel.load(path), others)
    return scored.select("encounter_id", F.col("prediction").cast("int"), "p_0", "p_1", "p_2")


# ---------------------------------------------------------------- cross-validation

def _with_folds(spark: SparkSession, folder: str, fold_table: DataFrame, key: str) -> DataFrame:
    return _labelled(spark, folder).join(fold_table.select(key, "fold"), key)


def _grouped_cv(spark: SparkSession, folder: str, classifier: str) -> DataFrame:
    raw = _raw(spark, folder)
    fold_table = folds.group_kfold(raw, "patient_nbr", N_FOLDS).cache()
    rows_per_fold = {r["fold"]: r["n"] for r in
                     fold_table.groupBy("fold").agg(F.sum("n_rows").alias("n")).collect()}
    data = _with_folds(spark, folder, fold_table, "patient_nbr").cache()
    r = _roles()
    chain = feat.EncounterFeatures(r.categorical, r.numeric, encoder="one_hot", scaler="standard")
    res = cross_validate(data, N_FOLDS, chain, lambda n: models.classifier(classifier, n))
    out = [(x["fold"], int(rows_per_fold.get(x["fold"], 0)), x["n_scored"], x["score"]) for x in res]
    return spark.createDataFrame(out, "fold int, n_rows bigint, n_scored bigint, accuracy double")


def grouped_cv_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy per patient-grouped fold of the flexible chain with a tree."""
    return _grouped_cv(spark, folder, "decision_tree")


def grouped_cv_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy per patient-grouped fold of the flexible chain with logistic regression."""
    return _grouped_cv(spark, folder, "logistic_regression")


COMPARED_CLASSIFIERS = ("logistic_regression", "rbf_svm", "random_forest")


def _compared(name: str):
    """A function from the number of training rows to the classifier; only held-out predictions are needed."""
    return models.held_out_forest if name == "random_forest" else partial(models.classifier, name)


def _stratified_data(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    loaded = raw.select("patient_nbr", prepare.label_code().alias("label"))
    fold_table = folds.stratified_group_kfold(loaded, "patient_nbr", "label", N_FOLDS, SEED)
    return _with_folds(spark, folder, fold_table, "patient_nbr").cache()


def _mean_score(folds_: list[dict]) -> float | None:
    """The mean over all folds; null when one of them has no score."""
    scores = [x["score"] for x in folds_]
    return sum(scores) / len(scores) if scores and None not in scores else None


def _grid(spark: SparkSession, data: DataFrame, option: str, values, encoder_of, scaler_of):
    r = _roles()
    preparations = [feat.EncounterFeatures(r.categorical, r.numeric, encoder=encoder_of(v), scaler=scaler_of(v)) for v in values]
    results = evaluate_candidates(data, N_FOLDS, preparations, [_compared(name) for name in COMPARED_CLASSIFIERS])
    out = []
    for value, by_classifier in zip(values, results):
        for name, res in zip(COMPARED_CLASSIFIERS, by_classifier):
            score = _mean_score(res)
            out.append((name, value, None if score is None else round(score, 3)))
    return spark.createDataFrame(out, f"classifier string, {option} string, accuracy double")


def compare_scalers(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of three classifiers under four numeric scalings, shared folds."""
    data = _stratified_data(spark, folder)
    return _grid(spark, data, "scaler", feat.SCALERS, lambda v: "one_hot", lambda v: v)


def compare_encoders(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of three classifiers with one-hot versus target encoding."""
    data = _stratified_data(spark, folder)
    return _grid(spark, data, "encoder", ("one_hot", "target"), lambda v: v, lambda v: "standard")


GRID_TREES = (100, 1500)
GRID_SHARES = (0.05, 0.1)


def grid_search_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Forest size and feature share chosen by three-fold macro one-vs-rest AUC."""
    raw = _raw(spark, folder)
    fold_table = folds.shuffled_kfold(raw, "encounter_id", N_FOLDS, SEED)
    data = _with_folds(spark, folder, fold_table, "encounter_id").cache()
    r = _roles()
    chain = feat.EncounterFeatures(r.categorical, r.numeric, encoder="one_hot", scaler="standard")
    points = [(t, sh) for t in GRID_TREES for sh in GRID_SHARES]
    forests = [partial(models.held_out_forest, n_trees=t, feature_share=sh, seed=SEED) for t, sh in points]
    results = evaluate_candidates(data, N_FOLDS, [chain], forests, metric="auc")[0]
    rows = []
    for (trees, share), res in zip(points, results):
        rows.append((trees, share, _mean_score(res)))
    valid = [x for x in rows if x[2] is not None and not math.isnan(x[2])]
    best = max(valid, key=lambda x: (x[2], -x[0], -x[1])) if valid else None
    out = [(t, s, a, best is not None and (t, s) == best[:2]) for t, s, a in rows]
    return spark.createDataFrame(out, "n_trees int, feature_share double, auc double, best boolean")
