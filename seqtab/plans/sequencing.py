"""Sequencing queries over the staged tables, each a function of (spark, folder).

``folder`` holds the project's tables as ``<name>.parquet``. Each query
returns a lazy DataFrame. Where plain SQL can state the same result, a
DuckDB reference query over views named like the tables sits next to it
(``*_SQL``); the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqtab.functions.dna import DNA_ALPHABET, canonical
from seqtab.operators import fastq, heavy, index, kmers, long_kmers, positions
from seqtab.operators.partitioning import spread
from seqtab.session import scratch_dir
from seqtab.sources import tables

# Population searched for by the sample-selection job.
SELECTION_TERM = "Vardeni"

_ACCEPTED = "regexp_full_match(line, '[ACGTN]*')"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.fastq_lines(spark, folder)


def _spread_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(_lines(spark, folder), ["file", "line_no"])


# ---------------------------------------------------------------- accepted lines

def accepted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines made only of A, C, G, T and N, unchanged."""
    return kmers.accepted_lines(_lines(spark, folder))


ACCEPTED_LINES_SQL = f"SELECT file, line_no, line FROM fastq_lines WHERE {_ACCEPTED}"


# ---------------------------------------------------------------- 3-mers, real lengths

def kmer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled 3-mer counts over all accepted lines, each with its real length."""
    return kmers.kmer_totals(_spread_lines(spark, folder), k=3)


KMER_COUNTS_SQL = f"""
SELECT substring(line, p, 3) AS kmer, count(*) AS n
FROM (SELECT line, unnest(generate_series(1, length(line) - 2)) AS p
      FROM fastq_lines WHERE {_ACCEPTED} AND length(line) >= 3)
GROUP BY 1
"""


def kmer_counts_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """3-mer counts with each k-mer merged with its reverse complement, named by the smaller."""
    return (kmer_counts(spark, folder).groupBy(canonical("kmer").alias("kmer"))
            .agg(F.sum("n").alias("n")))


KMER_COUNTS_CANONICAL_SQL = f"""
SELECT least(kmer, translate(reverse(kmer), 'ACGT', 'TGCA')) AS kmer, CAST(sum(n) AS BIGINT) AS n
FROM ({KMER_COUNTS_SQL}) GROUP BY 1
"""


def kmer_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every 3-letter window of every accepted line with its 1-based position."""
    return kmers.kmer_windows(kmers.accepted_lines(_spread_lines(spark, folder)), k=3)


KMER_WINDOWS_SQL = f"""
SELECT file, line_no, CAST(p AS INTEGER) AS pos, substring(line, p, 3) AS kmer
FROM (SELECT file, line_no, line, unnest(generate_series(1, length(line) - 2)) AS p
      FROM fastq_lines WHERE {_ACCEPTED} AND length(line) >= 3)
"""


def kmer_counts_per_read(spark: SparkSession, folder: str) -> DataFrame:
    """3-mer counts within each accepted line."""
    return kmers.kmer_counts_per_read(kmers.accepted_lines(_spread_lines(spark, folder)), k=3)


KMER_COUNTS_PER_READ_SQL = f"""
SELECT file, line_no, substring(line, p, 3) AS kmer, count(*) AS n
FROM (SELECT file, line_no, line, unnest(generate_series(1, length(line) - 2)) AS p
      FROM fastq_lines WHERE {_ACCEPTED} AND length(line) >= 3)
GROUP BY 1, 2, 3
"""


# Largest ranking done in one ordered window; beyond it ranks are range-partitioned.
SINGLE_TASK_RANK_LIMIT = 1_000_000


def kmer_ranking(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Pooled k-mer counts ranked by count (descending), then k-mer.

    The table has at most |alphabet|^k rows (125 for 3-mers), a bound known
    before running, so a small one is ranked in one ordered window; a larger
    key space goes through the range-partitioned global rank.
    """
    counts = kmers.kmer_totals(_spread_lines(spark, folder), k=k)
    order = [F.col("n").desc(), F.col("kmer").asc()]
    if len(DNA_ALPHABET) ** k <= SINGLE_TASK_RANK_LIMIT:
        ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(*order))
                                   .cast("int"))
    else:
        ranked = positions.global_rank(counts, order).withColumn("rank", F.col("rank").cast("int"))
    return ranked.select("rank", "kmer", "n")


KMER_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, kmer) AS INTEGER) AS rank, kmer, n
FROM ({KMER_COUNTS_SQL})
"""


def kmer_counts_by_population(spark: SparkSession, folder: str) -> DataFrame:
    """3-mer counts per population, each file's population taken from the index.

    Files are counted first (one small row per file and k-mer), so the join
    with the file-to-population map and the regrouping touch only those rows.
    """
    per_file = kmers.kmer_counts(kmers.accepted_lines(_spread_lines(spark, folder)),
                                 k=3, by=["file"])
    pops = index.file_populations(tables.sequence_index(spark, folder))
    joined = per_file.join(pops, "file", "left").withColumn(
        "population", F.coalesce("population", F.lit("UNKNOWN")))
    pooled = joined.groupBy("population", "kmer").agg(F.sum("n").cast("long").alias("n"))
    return kmers.share_within(pooled, ["population"]).select("population", "kmer", "n", "share")


# ---------------------------------------------------------------- line positions

def global_line_index(spark: SparkSession, folder: str) -> DataFrame:
    """One 0-based line number across all files in (file, line_no) order."""
    return positions.global_line_index(_lines(spark, folder).select("file", "line_no"))


GLOBAL_LINE_INDEX_SQL = """
SELECT file, line_no, row_number() OVER (ORDER BY file, line_no) - 1 AS global_line
FROM fastq_lines
"""


def drop_first_input_line(spark: SparkSession, folder: str) -> DataFrame:
    """All lines but the single first one of the whole multi-file input."""
    return positions.drop_first_row(_lines(spark, folder))


DROP_FIRST_INPUT_LINE_SQL = """
SELECT file, line_no, line FROM fastq_lines
QUALIFY row_number() OVER (ORDER BY file, line_no) > 1
"""


# ---------------------------------------------------------------- FASTQ records

def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    return fastq.classified_blocks(_lines(spark, folder))


def fastq_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid FASTQ records as typed reads."""
    return fastq.records_of(_blocks(spark, folder))


def fastq_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks that are not valid records, with the first failing check."""
    return fastq.quarantine_of(_blocks(spark, folder))


def fastq_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file validation summary."""
    return fastq.file_summary(_lines(spark, folder), _blocks(spark, folder))


def base_composition_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, occurrences of each base letter in valid records."""
    return fastq.base_composition(fastq_records(spark, folder))


def gc_content_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, the letters A, C, G and T of valid records and the share of G and C."""
    def letters(drop: str):
        return F.sum(F.length("seq") - F.length(F.translate("seq", drop, "")))

    return (fastq_records(spark, folder).groupBy("file")
            .agg(letters("ACGTacgt").alias("n_bases"), letters("GCgc").alias("_gc"))
            .select("file", "n_bases", F.try_divide("_gc", "n_bases").alias("gc_content")))


def quality_profile_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Mean Phred quality per file and read position, with the reads that reach it.

    Quality codes start at 33, or at 64 in files of the older encoding: those
    without a code below 59 and with one above 74.
    """
    codes = (fastq_records(spark, folder)
             .select("file", F.posexplode(F.split("qual", "")).alias("_at", "_c")).where("_c != ''")
             .groupBy("file", (F.col("_at") + 1).cast("int").alias("pos"), F.ascii("_c").alias("code"))
             .agg(F.count(F.lit(1)).alias("n")))
    old = F.when((F.min("code") >= 59) & (F.max("code") > 74), 64).otherwise(33)
    start = codes.groupBy("file").agg(old.alias("_start"))
    return (codes.join(start, "file").groupBy("file", "pos")
            .agg(F.sum("n").alias("n_reads"),
                 (F.sum((F.col("code") - F.col("_start")) * F.col("n")) / F.sum("n")).alias("mean_quality")))


def read_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, valid reads of each length."""
    return fastq.read_length_histogram(fastq_records(spark, folder))


def duplicate_reads_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, reads that repeat an earlier identical sequence."""
    return fastq.duplicate_reads(fastq_records(spark, folder))


def mate_pair_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per paired run, valid records of both mates and a status."""
    return fastq.mate_pair_check(_lines(spark, folder), fastq_records(spark, folder))


_BLOCKS_CTE = """
WITH l AS (
  SELECT file, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t,
         row_number() OVER (PARTITION BY file ORDER BY line_no) - 1 AS pos
  FROM fastq_lines),
b AS (
  SELECT file, pos // 4 AS record_no, count(*) AS n_lines,
         max(CASE WHEN pos % 4 = 0 THEN t END) AS l1,
         max(CASE WHEN pos % 4 = 1 THEN t END) AS l2,
         max(CASE WHEN pos % 4 = 2 THEN t END) AS l3,
         max(CASE WHEN pos % 4 = 3 THEN t END) AS l4
  FROM l GROUP BY 1, 2),
c AS (
  SELECT *, CASE WHEN n_lines < 4 THEN 'incomplete'
                 WHEN NOT starts_with(l1, '@') THEN 'bad_header'
                 WHEN NOT starts_with(l3, '+') THEN 'bad_separator'
                 WHEN length(l2) <> length(l4) THEN 'length_mismatch' END AS reason
  FROM b)
"""

FASTQ_RECORDS_SQL = _BLOCKS_CTE + r"""
SELECT file, regexp_extract(file, '^([^_.]*)', 1) AS run_id,
       CASE WHEN regexp_matches(file, '^[^.]*_[12]\.')
            THEN CAST(regexp_extract(file, '^[^.]*_([12])\.', 1) AS INTEGER) END AS mate,
       record_no, regexp_extract(l1, '^@([^ ]*)', 1) AS read_id, l2 AS seq, l4 AS qual
FROM c WHERE reason IS NULL
"""

FASTQ_QUARANTINE_SQL = _BLOCKS_CTE + """
SELECT file, record_no, CAST(n_lines AS INTEGER) AS n_lines, reason, l1 AS first_line
FROM c WHERE reason IS NOT NULL
"""

FASTQ_FILE_SUMMARY_SQL = _BLOCKS_CTE + f"""
SELECT f.file, f.n_lines, coalesce(r.n_records, 0) AS n_records,
       coalesce(r.n_bad_blocks, 0) AS n_bad_blocks, coalesce(r.n_bases, 0) AS n_bases,
       f.n_accepted, f.has_cr
FROM (SELECT file, count(*) AS n_lines,
             count(*) FILTER (WHERE {_ACCEPTED}) AS n_accepted,
             bool_or(suffix(line, chr(13))) AS has_cr
      FROM fastq_lines GROUP BY file) f
LEFT JOIN (SELECT file, count(*) FILTER (WHERE reason IS NULL) AS n_records,
                  count(*) FILTER (WHERE reason IS NOT NULL) AS n_bad_blocks,
                  sum(length(l2)) FILTER (WHERE reason IS NULL) AS n_bases
           FROM c GROUP BY file) r USING (file)
"""

BASE_COMPOSITION_PER_FILE_SQL = _BLOCKS_CTE + """
SELECT file, ch AS base, count(*) AS n
FROM (SELECT file, unnest(string_split(upper(l2), '')) AS ch FROM c WHERE reason IS NULL)
WHERE ch <> '' GROUP BY 1, 2
"""

GC_CONTENT_PER_FILE_SQL = _BLOCKS_CTE + """
SELECT file, CAST(sum(length(regexp_replace(l2, '[^ACGTacgt]', '', 'g'))) AS BIGINT) AS n_bases,
       sum(length(regexp_replace(l2, '[^GCgc]', '', 'g'))) / nullif(sum(length(regexp_replace(l2, '[^ACGTacgt]', '', 'g'))), 0) AS gc_content
FROM c WHERE reason IS NULL GROUP BY 1
"""

QUALITY_PROFILE_PER_FILE_SQL = _BLOCKS_CTE + """,
q AS (SELECT file, p, ascii(substring(l4, p, 1)) AS code
      FROM (SELECT file, l4, unnest(generate_series(1, length(l4))) AS p FROM c WHERE reason IS NULL)),
s AS (SELECT file, CASE WHEN min(code) >= 59 AND max(code) > 74 THEN 64 ELSE 33 END AS start FROM q GROUP BY 1)
SELECT file, CAST(p AS INTEGER) AS pos, count(*) AS n_reads, avg(code - start) AS mean_quality
FROM q JOIN s USING (file) GROUP BY 1, 2
"""

READ_LENGTH_HISTOGRAM_SQL = _BLOCKS_CTE + """
SELECT file, CAST(length(l2) AS INTEGER) AS read_length, count(*) AS n_reads
FROM c WHERE reason IS NULL GROUP BY 1, 2
"""

DUPLICATE_READS_PER_FILE_SQL = _BLOCKS_CTE + """
SELECT file, n_reads, n_distinct, n_reads - n_distinct AS n_duplicates,
       (n_reads - n_distinct) / n_reads AS duplicate_share
FROM (SELECT file, count(*) AS n_reads, count(DISTINCT l2) AS n_distinct
      FROM c WHERE reason IS NULL GROUP BY file)
"""

MATE_PAIR_CHECK_SQL = _BLOCKS_CTE + r"""
, f AS (SELECT DISTINCT file,
               regexp_extract(file, '^(.*)_([12])\.fastq\.gz$', 1) AS run_id,
               CAST(regexp_extract(file, '^(.*)_([12])\.fastq\.gz$', 2) AS INTEGER) AS mate
        FROM fastq_lines WHERE regexp_matches(file, '^(.*)_([12])\.fastq\.gz$')),
r AS (SELECT file, count(*) AS n FROM c WHERE reason IS NULL GROUP BY file),
x AS (SELECT run_id, max(CASE WHEN mate = 1 THEN coalesce(n, 0) END) AS records_1,
             max(CASE WHEN mate = 2 THEN coalesce(n, 0) END) AS records_2
      FROM f LEFT JOIN r USING (file) GROUP BY run_id)
SELECT run_id, records_1, records_2,
       CASE WHEN records_1 IS NULL OR records_2 IS NULL THEN 'mate_missing'
            WHEN records_1 <> records_2 THEN 'count_mismatch' ELSE 'ok' END AS status
FROM x
"""


def verify_staged_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged file's valid records against the read count in the index.

    The result is stored under the checkpoint folder, next to a text list of the
    incomplete files, which need to be fetched again.
    """
    path = scratch_dir(spark, "staged-reads")
    index.verify_staged_reads(tables.sequence_index(spark, folder), _lines(spark, folder),
                              fastq_records(spark, folder)).write.parquet(f"{path}/files")
    checked = spark.read.parquet(f"{path}/files")
    checked.where("status = 'incomplete'").select("file").coalesce(1).write.text(f"{path}/fetch_again")
    return checked


# ---------------------------------------------------------------- 21-mers

K21 = 21

# Heavy-hitter threshold and allowed error, as shares of all 21-mer windows.
HEAVY_PHI = 0.0005
HEAVY_EPS = 0.00025


def _k21_counts(spark: SparkSession, folder: str) -> DataFrame:
    return long_kmers.long_kmer_counts(_spread_lines(spark, folder), k=K21)


def top_kmers_k21(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The ``top`` most frequent 21-mers, ties by k-mer.

    ``orderBy(...).limit(top)`` plans as a per-task top-k merged once, so only
    ``top`` rows per task leave the aggregation.
    """
    best = _k21_counts(spark, folder).orderBy(F.col("n").desc(), F.col("kmer")).limit(top)
    w = Window.orderBy(F.col("n").desc(), F.col("kmer"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "kmer", "n")


_K21_COUNTS_SQL = f"""
SELECT substring(line, p, 21) AS kmer, count(*) AS n
FROM (SELECT line, unnest(generate_series(1, length(line) - 20)) AS p
      FROM fastq_lines WHERE {_ACCEPTED} AND length(line) >= 21)
GROUP BY 1
"""

TOP_KMERS_K21_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, kmer) AS INTEGER) AS rank, kmer, n
FROM ({_K21_COUNTS_SQL}) QUALIFY rank <= 100
"""


def kmer_spectrum_k21(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct 21-mers occur exactly m times, for every m that occurs."""
    return (_k21_counts(spark, folder).groupBy(F.col("n").alias("multiplicity"))
            .agg(F.count(F.lit(1)).alias("n_kmers")))


KMER_SPECTRUM_K21_SQL = f"""
SELECT n AS multiplicity, count(*) AS n_kmers FROM ({_K21_COUNTS_SQL}) GROUP BY 1
"""


def approx_distinct_kmers_k21(spark: SparkSession, folder: str,
                              relative_sd: float = 0.007) -> DataFrame:
    """Exact window count and a HyperLogLog++ estimate of distinct 21-mers.

    Both come from one aggregation over the windows: each task folds its
    windows into a fixed-size sketch, sketches merge by register maximum
    (so the estimate does not depend on partitioning or order), and no
    window is shuffled.
    """
    acc = kmers.accepted_lines(_spread_lines(spark, folder))
    wins = kmers.with_windows(acc, K21, "line", None, [], as_binary=True)
    return wins.agg(F.count(F.lit(1)).cast("long").alias("windows"),
                    F.approx_count_distinct("kmer", rsd=relative_sd).cast("double")
                    .alias("distinct_estimate"))


def population_private_kmers_k21(spark: SparkSession, folder: str) -> DataFrame:
    """21-mers read at least twice in one population and never in another: candidate markers.

    Both strands count as one, and windows with an unknown base are ignored. Files whose
    population is unknown are left out. The file table is joined to the lines, so Spark
    broadcasts it while it is small and splits files with many lines otherwise.
    """
    pops = index.file_populations(tables.sequence_index(spark, folder)).where("population != 'UNKNOWN'")
    lines = _spread_lines(spark, folder).join(pops, "file").select("population", "line")
    counts = long_kmers.long_kmer_counts(lines, K21, by=["population"], both_strands=True, private=True)
    return counts.where(~F.col("kmer").contains("N") & (F.col("n") >= 2)).select("kmer", "population", "n")


def heavy_kmers_k21(spark: SparkSession, folder: str, phi: float = HEAVY_PHI,
                    eps: float = HEAVY_EPS) -> DataFrame:
    """Every 21-mer at or above ``phi`` of all windows, found in one bounded-memory pass.

    Each task keeps a mergeable Misra-Gries summary of at most 2 / eps
    counters (see :mod:`seqtab.operators.heavy`); only those counters cross
    the shuffle, never the windows themselves.
    """
    acc = kmers.accepted_lines(_spread_lines(spark, folder)).where(F.length("line") >= K21)
    return heavy.heavy_hitters(acc, K21, phi, eps)


# ---------------------------------------------------------------- sequence index

def index_term_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Index lines containing the selection term, unchanged."""
    return index.term_lines(tables.sequence_index(spark, folder), SELECTION_TERM)


INDEX_TERM_LINES_SQL = f"""
SELECT line_no, line FROM sequence_index WHERE contains(line, '{SELECTION_TERM}')
"""


def extract_urls(spark: SparkSession, folder: str) -> DataFrame:
    """First read-file URL of every index line."""
    return index.extract_urls(tables.sequence_index(spark, folder))


_URL_SQL = r"""CASE WHEN regexp_matches(line, 'ftp\S+.gz')
            THEN regexp_extract(line, 'ftp\S+.gz', 0) END"""

EXTRACT_URLS_SQL = f"SELECT line_no, {_URL_SQL} AS url FROM sequence_index"


def sample_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Selected index lines of the chosen population with their URL."""
    return index.sample_selection(tables.sequence_index(spark, folder), SELECTION_TERM)


SAMPLE_SELECTION_SQL = f"""
SELECT line_no, {_URL_SQL} AS url FROM sequence_index
WHERE contains(line, '{SELECTION_TERM}')
"""


def sequence_index_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed columns of every well-formed index line."""
    return index.parse_index(tables.sequence_index(spark, folder))


def sequence_index_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Index data lines with the wrong number of fields."""
    return index.index_quarantine(tables.sequence_index(spark, folder))


def population_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs and files listed per population."""
    return index.population_file_counts(tables.sequence_index(spark, folder))


_INDEX_FIELDS_CTE = """
WITH t AS (SELECT line_no, line,
                  CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
                       ELSE line END AS x
           FROM sequence_index),
s AS (SELECT line_no, line, string_split(x, chr(9)) AS f
      FROM t WHERE x <> '' AND NOT starts_with(x, '#')),
d AS (SELECT *, CAST(len(f) AS INTEGER) AS n_fields FROM s WHERE f[1] <> 'FASTQ_FILE')
"""

SEQUENCE_INDEX_PARSE_SQL = _INDEX_FIELDS_CTE + """
SELECT line_no, nullif(f[1], '') AS fastq_file, nullif(f[2], '') AS md5,
       nullif(f[3], '') AS run_id, nullif(f[5], '') AS study_name,
       nullif(f[11], '') AS population, nullif(f[19], '') AS library_layout,
       nullif(f[20], '') AS paired_fastq,
       CASE WHEN regexp_full_match(f[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              OR regexp_full_match(f[8], '[0-9]{4}/[0-9]{2}/[0-9]{2}')
            THEN CAST(try_strptime(replace(f[8], '/', '-'), '%Y-%m-%d') AS DATE) END
         AS submission_date,
       CASE f[21] WHEN '1' THEN true WHEN '0' THEN false END AS withdrawn,
       CASE WHEN regexp_full_match(f[24], '-?[0-9]+') THEN TRY_CAST(f[24] AS BIGINT) END
         AS read_count,
       CASE WHEN regexp_full_match(f[25], '-?[0-9]+') THEN TRY_CAST(f[25] AS BIGINT) END
         AS base_count
FROM d WHERE n_fields = 26
"""

SEQUENCE_INDEX_QUARANTINE_SQL = _INDEX_FIELDS_CTE + """
SELECT line_no, n_fields, line FROM d WHERE n_fields <> 26
"""

POPULATION_FILE_COUNTS_SQL = _INDEX_FIELDS_CTE + """
SELECT upper(string_split(f[5], ' ')[1]) AS population, count(*) AS n_lines,
       count(DISTINCT nullif(f[1], '')) AS n_files, count(DISTINCT f[3]) AS n_runs,
       count(*) FILTER (WHERE f[21] = '1') AS n_withdrawn
FROM d WHERE n_fields = 26 GROUP BY 1
"""

_POPULATIONS_CTE = _INDEX_FIELDS_CTE + """
, p AS (SELECT regexp_extract(f[1], '([^/]*)$', 1) AS file,
               upper(string_split(f[5], ' ')[1]) AS population
        FROM d WHERE n_fields = 26),
fp AS (SELECT file, CASE WHEN count(DISTINCT population) = 1 THEN min(population)
                         ELSE 'UNKNOWN' END AS population
       FROM p GROUP BY file),
"""

KMER_COUNTS_BY_POPULATION_SQL = _POPULATIONS_CTE + f"""
w AS (SELECT file, substring(line, pos, 3) AS kmer
      FROM (SELECT file, line, unnest(generate_series(1, length(line) - 2)) AS pos
            FROM fastq_lines WHERE {_ACCEPTED} AND length(line) >= 3)),
c AS (SELECT coalesce(fp.population, 'UNKNOWN') AS population, kmer, count(*) AS n
      FROM w LEFT JOIN fp USING (file) GROUP BY 1, 2)
SELECT population, kmer, n, n / sum(n) OVER (PARTITION BY population) AS share FROM c
"""

POPULATION_PRIVATE_KMERS_K21_SQL = _POPULATIONS_CTE + f"""
w AS (SELECT population, substring(line, pos, 21) AS kmer
      FROM (SELECT population, line, unnest(generate_series(1, length(line) - 20)) AS pos
            FROM fastq_lines JOIN fp USING (file)
            WHERE population <> 'UNKNOWN' AND {_ACCEPTED} AND length(line) >= 21)),
c AS (SELECT population, least(kmer, translate(reverse(kmer), 'ACGT', 'TGCA')) AS kmer
      FROM w WHERE NOT contains(kmer, 'N'))
SELECT kmer, min(population) AS population, count(*) AS n
FROM c GROUP BY kmer HAVING min(population) = max(population) AND count(*) >= 2
"""


VERIFY_STAGED_READS_SQL = f"""
SELECT file, coalesce(n, 0) AS n_records, read_count,
       CASE WHEN listed IS NULL THEN 'unlisted' WHEN read_count IS NULL THEN 'no_claim'
            WHEN coalesce(n, 0) < read_count THEN 'incomplete'
            WHEN coalesce(n, 0) > read_count THEN 'excess' ELSE 'complete' END AS status
FROM (SELECT DISTINCT file FROM fastq_lines)
LEFT JOIN (SELECT file, count(*) AS n FROM ({FASTQ_RECORDS_SQL}) GROUP BY file) USING (file)
LEFT JOIN (SELECT regexp_extract(fastq_file, '/([^/]*)$', 1) AS file, read_count, true AS listed
           FROM ({SEQUENCE_INDEX_PARSE_SQL}) WHERE contains(fastq_file, '/')
           QUALIFY row_number() OVER (PARTITION BY regexp_extract(fastq_file, '/([^/]*)$', 1)
                                      ORDER BY line_no DESC) = 1) USING (file)
"""


# ---------------------------------------------------------------- staging folder

def staged_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The staging folder's entries with their sizes and kinds."""
    return index.staged_file_listing(tables.staged_files(spark, folder))


_LISTING_SQL = """
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name, length,
       CASE WHEN suffix(regexp_extract(path, '([^/]*)$', 1), '.fastq.gz') THEN 'reads'
            WHEN suffix(regexp_extract(path, '([^/]*)$', 1), '._COPYING_') THEN 'partial'
            WHEN suffix(regexp_extract(path, '([^/]*)$', 1), '.md5') THEN 'checksum'
            ELSE 'other' END AS kind
FROM staged_files
"""

STAGED_FILE_LISTING_SQL = _LISTING_SQL


def staging_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Selected files against staged read files."""
    return index.staging_reconciliation(sample_selection(spark, folder),
                                        tables.staged_files(spark, folder))


STAGING_RECONCILIATION_SQL = f"""
WITH sel AS (SELECT DISTINCT regexp_extract(url, '([^/]*)$', 1) AS file
             FROM ({SAMPLE_SELECTION_SQL}) WHERE url IS NOT NULL),
stg AS (SELECT DISTINCT name AS file FROM ({_LISTING_SQL}) WHERE kind = 'reads')
SELECT coalesce(sel.file, stg.file) AS file, sel.file IS NOT NULL AS selected,
       stg.file IS NOT NULL AS staged,
       CASE WHEN sel.file IS NOT NULL AND stg.file IS NOT NULL THEN 'staged'
            WHEN sel.file IS NOT NULL THEN 'to_fetch' ELSE 'unexpected' END AS status
FROM sel FULL OUTER JOIN stg ON sel.file = stg.file
"""
