"""Command line for the k-mer jobs, for use with spark-submit.

    spark-submit --py-files seqtab.zip seqtab/cli.py kmer-count 'hdfs:///stage/*.fastq.gz' 3 hdfs:///out/kmers
    spark-submit --py-files seqtab.zip seqtab/cli.py kmer-count --per-run 'stage/*.fastq.gz' 3 out/runs
    python -m seqtab.cli kmer-count --restartable 'stage/*.fastq.gz' 3 work/

The session comes from the submitting environment (master, resources and
``spark.checkpoint.dir`` are set there); this module only parses arguments.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from seqtab.plans import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="seqtab")
    sub = parser.add_subparsers(dest="command", required=True)
    kc = sub.add_parser("kmer-count", help="count k-mers in gzip FASTQ files")
    kc.add_argument("input_pattern", help="path or glob of the read files")
    kc.add_argument("k", type=int, help="k-mer length")
    kc.add_argument("output", help="result folder (work folder with --restartable)")
    kc.add_argument("--read-length", type=int, default=jobs.DEFAULT_READ_LENGTH,
                    help="fixed read length of the counting rule; 0 counts real windows only")
    mode = kc.add_mutually_exclusive_group()
    mode.add_argument("--per-file", action="store_true", help="one result per input file")
    mode.add_argument("--per-run", action="store_true", help="one result per run, mates pooled")
    mode.add_argument("--restartable", action="store_true",
                      help="batch by file with a durable progress log (real windows); "
                           "jobs.read_pooled_counts reads the result")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("seqtab-kmer-count").getOrCreate()
    read_length = args.read_length or None
    if args.restartable:
        done = jobs.restartable_kmer_count(spark, args.input_pattern, args.output, k=args.k)
        return 0 if done else 1
    if args.per_file:
        jobs.kmer_count_per_file(spark, args.input_pattern, args.output, args.k, read_length)
    elif args.per_run:
        jobs.kmer_count_per_run(spark, args.input_pattern, args.output, args.k, read_length)
    else:
        jobs.kmer_count_job(spark, args.input_pattern, args.output, args.k, read_length)
    return 0


if __name__ == "__main__":
    sys.exit(main())
