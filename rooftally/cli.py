"""Command-line interface: ``python -m rooftally JOB --input FOLDER [--output FOLDER]``."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from rooftally.catalog import JOBS
from rooftally.plans.links import LinkRules
from rooftally.session import build_session
from rooftally.sources.sinks import write_table
from rooftally.streaming.runner import StreamOptions

log = logging.getLogger(__name__)

_LINK_RULE_HELP = {
    "first_page_only": "follow only the links on each search's first page",
    "skip_single_entry": "take a search page with one entry for an advert",
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="rooftally", description="Run a job on the tables in an input folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        subparser.set_defaults(function=job)
        subparser.add_argument(
            "--input", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--output",
            help="the folder to write to; without it the first rows are printed",
        )
        parameters = inspect.signature(job).parameters
        if "run_dates" in parameters:
            subparser.add_argument(
                "--run-dates",
                nargs="+",
                type=date.fromisoformat,
                help="default: all captured",
            )
        if "after_batch" in parameters:
            subparser.add_argument(
                "--after-batch",
                type=int,
                default=-1,
                help="the last batch that you have had",
            )
        if "pace" in parameters:
            subparser.add_argument(
                "--files-per-batch", type=int, help="default: all that are waiting"
            )
            subparser.add_argument(
                "--interval",
                help="keep running, and look for files this often: '1 minute'",
            )
        if "link_rules" in parameters:
            for rule, help_text in _LINK_RULE_HELP.items():
                subparser.add_argument(
                    f"--{rule.replace('_', '-')}",
                    action=argparse.BooleanOptionalAction,
                    default=getattr(parameters["link_rules"].default, rule),
                    help=f"on portal c, {help_text} (default: %(default)s)",
                )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job. If it writes no tables itself, its result is saved to a table named after the job."""
    job = args.function
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: getattr(args, name)
        for name in ("run_dates", "after_batch")
        if name in parameters
    }
    if "output_dir" in parameters:
        job_kwargs["output_dir"] = args.output
    if "pace" in parameters:
        job_kwargs["pace"] = StreamOptions(args.files_per_batch, args.interval)
    if "link_rules" in parameters:
        job_kwargs["link_rules"] = LinkRules(
            **{rule: getattr(args, rule) for rule in _LINK_RULE_HELP}
        )

    result_df = job(spark, args.input, **job_kwargs)
    if args.output is None:
        result_df.show()
    elif "output_dir" not in parameters:
        write_table(result_df, args.output, args.job)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Parse the command line, start a session and run the job."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rooftally").setLevel(logging.INFO)
    start_time = time.monotonic()
    run_job(build_session(f"rooftally {args.job}"), args)
    log.info("Finished %s in %.1f s", args.job, time.monotonic() - start_time)
