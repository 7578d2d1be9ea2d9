"""Run one corpus job over a directory of Parquet tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from starmart.llm import exports, queries
from starmart.session import get_session

REPORTS = (
    queries.html_extraction,
    queries.quality_classifier,
    queries.exact_dedup,
    queries.line_dedup,
    queries.simhash_near_dedup,
    queries.benchmark_decontamination,
    queries.personal_data,
    queries.lm_scoring,
    queries.bpe_round_trip,
    queries.token_output,
)
EXPORTS = (
    exports.without_low_quality,
    exports.without_copies,
    exports.without_shared_lines,
    exports.without_near_copies,
    exports.without_leaks,
    exports.word_ids,
    exports.token_store,
    exports.language_model,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    jobs = {job.__name__: job for job in REPORTS + EXPORTS}
    parser = argparse.ArgumentParser(
        prog="python -m starmart.llm",
        description=__doc__,
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB", help="see below")
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    job, spark = jobs[args.job], get_session()
    if job in EXPORTS:
        job(spark, args.data_dir, args.output)
    else:
        job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
