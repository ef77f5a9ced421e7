"""Crawler log parsing and metrics.

Records have the format '2024-01-04 17:18:01,826 - LOGGER - LEVEL - MESSAGE'. Lines may be delivered more than
once, and truncated or continuation lines are not treated as records.
"""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import aliased_columns
from rooftally.functions.text import extract, extract_nth_match, matches
from rooftally.sources.scratch import resolve_output_folder
from rooftally.sources.sinks import write_table
from rooftally.sources.tables import read_table

_RECORD_PATTERN = (
    r"(?s)\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - ([^ ]++) - ([^ ]++) - (.*)"
)
_IS_RECORD = f"({matches('log_line', _RECORD_PATTERN)} AND isnotnull(try_cast(left(log_line, 19) || 'Z' AS TIMESTAMP)))"
_TIMING_PATTERN = r"\A([^ ]++) took (\d++(?:\.\d++)?) (seconds|minutes) to run\.\z"


def parse_log_records(lines: DataFrame) -> DataFrame:
    """Parse each well-formed line into ``line_id``, ``log_date``, ``logger``, ``level`` and ``message``."""
    return lines.filter(_IS_RECORD).select(
        "line_id",
        *aliased_columns(
            log_date="try_cast(left(log_line, 10) AS DATE)",
            logger=extract("log_line", _RECORD_PATTERN, 1),
            level=extract("log_line", _RECORD_PATTERN, 2),
            message=extract("log_line", _RECORD_PATTERN, 3),
        ),
    )


def log_errors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count errors and distinct URLs by day, logger and class; write malformed lines to ``stray_log_lines``."""
    lines = read_table(spark, input_dir, "crawl_log")
    malformed_lines = lines.filter(f"log_line != '' AND NOT {_IS_RECORD}").distinct()
    write_table(
        malformed_lines, resolve_output_folder(spark, output_dir), "stray_log_lines"
    )

    last_token = "substring_index(message, ' ', -1)"
    error_class = extract_nth_match("message", r"\A([A-Za-z]+)")
    errors = parse_log_records(
        lines.filter("contains(log_line, ' - ERROR - ')")
    ).filter("level = 'ERROR'")
    return (
        errors.selectExpr(
            "line_id",
            "log_date",
            "logger",
            f"coalesce({error_class}, 'Unknown') AS error_class",
            f"IF(startswith({last_token}, 'https://'), {last_token}, NULL) AS url",
        )
        .distinct()
        .groupBy("log_date", "logger", "error_class")
        .agg(*aliased_columns(n_errors="count(*)", n_urls="count(DISTINCT url)"))
    )


def log_run_durations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate run durations by day and job from log lines like 'main took 1.25 minutes to run.'"""
    lines = read_table(spark, input_dir, "crawl_log").filter(
        "endswith(log_line, ' to run.')"
    )
    job, duration, unit = (
        extract("message", _TIMING_PATTERN, group) for group in (1, 2, 3)
    )
    return (
        parse_log_records(lines)
        .filter(matches("message", _TIMING_PATTERN))
        .select(
            "line_id",
            "log_date",
            *aliased_columns(
                job=job, seconds=f"double({duration}) * IF({unit} = 'minutes', 60, 1)"
            ),
        )
        .distinct()
        .groupBy("log_date", "job")
        .agg(
            *aliased_columns(
                n_runs="count(*)",
                mean_seconds="avg(seconds)",
                max_seconds="max(seconds)",
            )
        )
    )
