"""Command-line entry: ``python -m lexicount <job> ...``.

Jobs:
  count     INPUT OUTPUT [--mode raw|space|normalized] [--recursive]
            text files in, ranked word<TAB>count lines out
  table     TABLES OUTPUT [--mode ...]     the text_lines table of a table folder
  merge     TABLES OUTPUT                  merged totals of accepted count files
  merge-files COUNTS OUTPUT [--recursive]  the same for count files in a folder
  update    COUNTS TEXT OUTPUT             earlier counts plus the words of new text files
  by-count  TABLES OUTPUT                  count<TAB>word lines, counts descending
  buckets   TABLES OUTPUT [--buckets N]    normalised counts, one folder per bucket of counts
  pairs     TABLES OUTPUT                  ranked counts of two-word phrases
  requests  TABLES                         validate and run every submitted count job
  generate  TABLES OUTPUT                  synthetic corpora with their answers
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .functions.text import MODES


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lexicount", description="Word-frequency jobs on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)
    count = sub.add_parser("count")
    count.add_argument("input")
    count.add_argument("output")
    count.add_argument("--mode", choices=MODES, default="raw")
    count.add_argument("--recursive", action="store_true")
    table = sub.add_parser("table")
    table.add_argument("tables")
    table.add_argument("output")
    table.add_argument("--mode", choices=MODES, default="raw")
    merge = sub.add_parser("merge")
    merge.add_argument("tables")
    merge.add_argument("output")
    merge_files = sub.add_parser("merge-files")
    merge_files.add_argument("counts")
    merge_files.add_argument("output")
    merge_files.add_argument("--recursive", action="store_true")
    update = sub.add_parser("update")
    update.add_argument("counts")
    update.add_argument("text")
    update.add_argument("output")
    for name in ("by-count", "buckets", "pairs"):
        report = sub.add_parser(name)
        report.add_argument("tables")
        report.add_argument("output")
        if name == "buckets":
            report.add_argument("--buckets", type=int, default=16)
    requests = sub.add_parser("requests")
    requests.add_argument("tables")
    generate = sub.add_parser("generate")
    generate.add_argument("tables")
    generate.add_argument("output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lexicount-{args.job}").getOrCreate()
    from .plans import count_jobs, file_jobs, synthesis
    from .sources.corpus import load_table

    if args.job == "count":
        file_jobs.count_text_files(spark, args.input, args.output, args.mode, recursive=args.recursive)
    elif args.job == "table":
        file_jobs.count_line_table(spark, args.tables, args.output, args.mode)
    elif args.job == "merge":
        file_jobs.write_merged_counts(spark, args.tables, args.output)
    elif args.job == "merge-files":
        file_jobs.merge_count_files(spark, args.counts, args.output, args.recursive)
    elif args.job == "update":
        file_jobs.update_count_files(spark, args.counts, args.text, args.output)
    elif args.job == "by-count":
        file_jobs.write_count_sorted(spark, args.tables, args.output)
    elif args.job == "buckets":
        file_jobs.write_secondary_sort(spark, args.tables, args.output, args.buckets)
    elif args.job == "pairs":
        file_jobs.write_pair_counts(spark, args.tables, args.output)
    elif args.job == "requests":
        verdicts = count_jobs.run_job_requests(
            load_table(spark, args.tables, "job_requests"), load_table(spark, args.tables, "text_lines")
        )
        verdicts.show(truncate=False)
    elif args.job == "generate":
        synthesis.generate_corpus_job(spark, args.tables, args.output).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
