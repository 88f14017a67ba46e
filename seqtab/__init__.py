"""seqtab: Spark-native sequencing and tabular analytics.

Two families of jobs share one library:

* sequencing: select read files from a sequence index, validate and parse
  staged FASTQ lines, and count k-mers in them at any scale;
* tabular: clean, profile and encode a labelled encounter table, then fit
  and compare classifiers with patient-grouped cross-validation.

Every operator is a DataFrame transformation, a Spark ML stage or a Spark
job that writes its result; nothing is gathered on the driver.
"""

__version__ = "0.1.0"
