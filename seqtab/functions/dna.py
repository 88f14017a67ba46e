"""Column expressions over sequencing text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The read alphabet: upper-case bases plus N for an unknown base.
DNA_ALPHABET = "ACGTN"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_accepted(line, alphabet: str = DNA_ALPHABET) -> Column:
    """True when every character of ``line`` is in ``alphabet``.

    The empty line passes. Deleting the alphabet's letters must leave nothing,
    so a carriage return, a lower-case base or any other letter rejects the
    whole line; unlike an anchored regex this has no end-of-line subtleties.
    """
    return F.translate(col_of(line), alphabet, "") == F.lit("")


def canonical(kmer) -> Column:
    """The smaller of a k-mer and its reverse complement; N stays N."""
    c = col_of(kmer)
    return F.least(c, F.translate(F.reverse(c), "ACGT", "TGCA"))


def drop_trailing_cr(line) -> Column:
    """Remove one trailing carriage return, if present."""
    c = col_of(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def run_id_of(file) -> Column:
    """Run id: the file name up to its first '_' or '.'."""
    return F.regexp_extract(col_of(file), r"^([^_.]*)", 1)


def mate_of(file) -> Column:
    """Mate number 1 or 2 from a '_1'/'_2' suffix before the extension, else null."""
    m = F.regexp_extract(col_of(file), r"^[^.]*_([12])\.", 1)
    return F.when(m != "", m.cast("int"))


def base_name(path) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(col_of(path), r"([^/]*)$", 1)
