"""Sequence index and staging folder: choose read files and reconcile them with what is staged.

The sequence index is a tab-separated text file with one line per listed read
file. It is handled as lines first (a term filter and a URL pattern, which is
how a population's files are picked for download) and, for reporting, parsed
with a fixed schema of 26 fields; malformed lines go to a quarantine instead
of failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqtab.functions.dna import base_name, drop_trailing_cr, run_id_of

# Loose pattern for a read-file URL: 'ftp', then non-space characters, then
# any one character and 'gz' (so '.tgz' names and comma-joined URLs match whole).
URL_PATTERN = r"(?s)ftp\S+.gz"

# Number of tab-separated fields of a well-formed index line.
INDEX_FIELDS = 26

# 1-based positions of the parsed fields in an index line.
FIELD_FASTQ_FILE = 1
FIELD_MD5 = 2
FIELD_RUN_ID = 3
FIELD_STUDY_NAME = 5
FIELD_SUBMISSION_DATE = 8
FIELD_POPULATION = 11
FIELD_LIBRARY_LAYOUT = 19
FIELD_PAIRED_FASTQ = 20
FIELD_WITHDRAWN = 21
FIELD_READ_COUNT = 24
FIELD_BASE_COUNT = 25


def term_lines(index: DataFrame, term: str, line: str = "line") -> DataFrame:
    """Rows whose line contains ``term`` anywhere, case-sensitively."""
    return index.where(F.col(line).contains(term))


def first_url(line, pattern: str = URL_PATTERN) -> Column:
    """The first match of ``pattern`` in the line, or null."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_substr(c, F.lit(pattern))


def extract_urls(index: DataFrame, pattern: str = URL_PATTERN) -> DataFrame:
    """line_no and the first read-file URL of every index line (null when none)."""
    return index.select("line_no", first_url("line", pattern).alias("url"))


def sample_selection(index: DataFrame, term: str, pattern: str = URL_PATTERN) -> DataFrame:
    """Index lines of one population with their read-file URL (null when the line has none)."""
    return extract_urls(term_lines(index, term), pattern)


def _fields(index: DataFrame) -> DataFrame:
    """Data lines split into fields, with skipped lines (empty, comment, header) removed."""
    text = drop_trailing_cr("line")
    split = index.select("line_no", "line", text.alias("_text"))
    split = split.where((F.col("_text") != "") & ~F.col("_text").startswith("#"))
    split = split.withColumn("_f", F.split("_text", "\t", -1))
    return (split.where(F.col("_f")[0] != "FASTQ_FILE")
                 .withColumn("n_fields", F.size("_f").cast("int")))


def _field(i: int) -> Column:
    return F.col("_f")[i - 1]


def _text_or_null(i: int) -> Column:
    v = _field(i)
    return F.when(v != "", v)


def _whole_number(i: int) -> Column:
    v = _field(i)
    return F.when(v.rlike(r"^-?[0-9]+$"), v.try_cast("long"))


def _date(i: int) -> Column:
    v = _field(i)
    ok = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") | v.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$")
    return F.when(ok, F.try_to_date(F.translate(v, "/", "-"), "yyyy-MM-dd"))


def parse_index(index: DataFrame) -> DataFrame:
    """Typed columns of every well-formed data line (26 fields)."""
    w = _field(FIELD_WITHDRAWN)
    return (_fields(index).where(F.col("n_fields") == INDEX_FIELDS)
            .select("line_no",
                    _text_or_null(FIELD_FASTQ_FILE).alias("fastq_file"),
                    _text_or_null(FIELD_MD5).alias("md5"),
                    _text_or_null(FIELD_RUN_ID).alias("run_id"),
                    _text_or_null(FIELD_STUDY_NAME).alias("study_name"),
                    _text_or_null(FIELD_POPULATION).alias("population"),
                    _text_or_null(FIELD_LIBRARY_LAYOUT).alias("library_layout"),
                    _text_or_null(FIELD_PAIRED_FASTQ).alias("paired_fastq"),
                    _date(FIELD_SUBMISSION_DATE).alias("submission_date"),
                    F.when(w == "1", F.lit(True)).when(w == "0", F.lit(False)).alias("withdrawn"),
                    _whole_number(FIELD_READ_COUNT).alias("read_count"),
                    _whole_number(FIELD_BASE_COUNT).alias("base_count")))


def index_quarantine(index: DataFrame) -> DataFrame:
    """Data lines with the wrong number of fields, kept raw."""
    return (_fields(index).where(F.col("n_fields") != INDEX_FIELDS)
                          .select("line_no", "n_fields", "line"))


def _population_word(study_name: Column) -> Column:
    return F.upper(F.split(study_name, " ", -1)[0])


def valid_index_fields(index: DataFrame) -> DataFrame:
    """Raw fields of well-formed lines plus the population taken from the study name."""
    return (_fields(index).where(F.col("n_fields") == INDEX_FIELDS)
            .select("line_no", "_f",
                    _population_word(_field(FIELD_STUDY_NAME)).alias("population")))


def population_file_counts(index: DataFrame) -> DataFrame:
    """Per population: index lines, distinct files, distinct runs and withdrawn lines."""
    f = valid_index_fields(index)
    file = _field(FIELD_FASTQ_FILE)
    return f.groupBy("population").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.when(file != "", file)).alias("n_files"),
        F.count_distinct(_field(FIELD_RUN_ID)).alias("n_runs"),
        F.count(F.when(_field(FIELD_WITHDRAWN) == "1", 1)).alias("n_withdrawn"))


def file_populations(index: DataFrame, unknown: str = "UNKNOWN") -> DataFrame:
    """file name -> population, or ``unknown`` when the index names several.

    The file name is the text after the last '/' of the FASTQ_FILE field.
    """
    f = valid_index_fields(index).select(
        base_name(_field(FIELD_FASTQ_FILE)).alias("file"), "population")
    per = f.groupBy("file").agg(F.count_distinct("population").alias("_k"),
                                F.min("population").alias("_p"))
    return per.select("file", F.when(F.col("_k") == 1, F.col("_p"))
                               .otherwise(F.lit(unknown)).alias("population"))


def withdrawn_files(index: DataFrame, lines: DataFrame) -> DataFrame:
    """The files of ``lines`` whose run any well-formed index line calls withdrawn."""
    runs = parse_index(index).where("withdrawn").select("run_id")
    files = lines.select("file").distinct().withColumn("run_id", run_id_of("file"))
    return files.join(runs, "run_id", "left_semi").select("file")


def verify_staged_reads(index: DataFrame, lines: DataFrame, records: DataFrame) -> DataFrame:
    """Valid records of every staged file against the read count that its index entry claims.

    Of several entries for a file, the last one counts. ``status`` is 'complete', 'incomplete'
    or 'excess', 'no_claim' when the entry gives no count, and 'unlisted' without an entry.
    """
    url = F.col("fastq_file")
    claims = (parse_index(index).where(url.contains("/")).groupBy(base_name(url).alias("file"))
              .agg(F.max_by(F.struct("read_count"), "line_no").alias("_entry")))
    counted = records.groupBy("file").agg(F.count(F.lit(1)).alias("_n"))
    n, claimed = F.coalesce("_n", F.lit(0)).cast("long"), F.col("_entry.read_count")
    status = (F.when(F.col("_entry").isNull(), "unlisted").when(claimed.isNull(), "no_claim")
              .when(n < claimed, "incomplete").when(n > claimed, "excess").otherwise("complete"))
    return (lines.select("file").distinct().join(counted, "file", "left").join(claims, "file", "left")
            .select("file", n.alias("n_records"), claimed.alias("read_count"), status.alias("status")))


def file_kind(name: Column) -> Column:
    """'reads', 'partial', 'checksum' or 'other' from a file name's ending."""
    return (F.when(name.endswith(".fastq.gz"), "reads")
             .when(name.endswith("._COPYING_"), "partial")
             .when(name.endswith(".md5"), "checksum")
             .otherwise("other"))


def staged_file_listing(listing: DataFrame) -> DataFrame:
    """Every staged entry (path, length) with its base name and kind."""
    name = base_name("path")
    return listing.select("path", name.alias("name"), "length", file_kind(name).alias("kind"))


def list_folder(spark, folder: str) -> DataFrame:
    """Every file under ``folder`` (recursively) with its size, time, copies and owner.

    This is a metadata listing through the Hadoop file system, as a shell
    listing would do: no file is opened. Spark's own file sources are not
    used because they hide unfinished copies ('._COPYING_') and names
    starting with '_' or '.', which a staging report must show. The result
    has one row per file, so its size follows the number of files.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    files = fs.listFiles(root, True)
    rows = []
    while files.hasNext():
        st = files.next()
        rows.append((st.getPath().toString(), int(st.getLen()),
                     dt.datetime.fromtimestamp(st.getModificationTime() / 1000.0, dt.timezone.utc)
                     .replace(tzinfo=None),
                     int(st.getReplication()), st.getOwner() or None))
    return spark.createDataFrame(rows, "path string, length bigint, modified timestamp_ntz, "
                                       "replication int, owner string")


def staging_reconciliation(selection: DataFrame, listing: DataFrame) -> DataFrame:
    """Selected names against staged read names: 'staged', 'to_fetch' or 'unexpected'."""
    selected = (selection.where(F.col("url").isNotNull())
                         .select(base_name("url").alias("file")).distinct()
                         .withColumn("selected", F.lit(True)))
    staged = (staged_file_listing(listing).where(F.col("kind") == "reads")
                                          .select(F.col("name").alias("file")).distinct()
                                          .withColumn("staged", F.lit(True)))
    both = selected.join(staged, "file", "full_outer")
    sel = F.coalesce("selected", F.lit(False))
    stg = F.coalesce("staged", F.lit(False))
    status = F.when(sel & stg, "staged").when(sel, "to_fetch").otherwise("unexpected")
    return both.select("file", sel.alias("selected"), stg.alias("staged"), status.alias("status"))
