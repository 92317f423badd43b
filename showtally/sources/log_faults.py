"""Detect malformed log lines that fail a run in strict mode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.settings import LAUNCH, LOGIN, Settings
from showtally.sources.access_log import classify_action, parse_lines

BAD_TIMES, BAD_TOKENS = "bad_times", "bad_tokens"


class MalformedLogFileError(ValueError):
    """Raised in strict mode when a log file contains malformed lines."""


def parse_error_aggregates() -> dict[str, Column]:
    """Return an error count aggregate per error type, for parsed lines with an ``action`` column.

    A timestamp is invalid if it is present but unparseable; a line truncated before its timestamp
    does not count. A token is invalid if a login or launch has a null (not just empty) identity.
    """
    is_login_or_launch = F.col("ts").isNotNull() & F.col("action").isin(LOGIN, LAUNCH)
    error_conditions = {
        BAD_TIMES: F.col("ts").isNull() & F.col("time").isNotNull(),
        BAD_TOKENS: is_login_or_launch & F.col("identity").isNull(),
    }
    return {
        name: F.count_if(condition).alias(name)
        for name, condition in error_conditions.items()
    }


def parse_lines_with_actions(lines: DataFrame, settings: Settings) -> DataFrame:
    """Parse all lines and add the ``action`` column, keeping malformed lines."""
    return parse_lines(lines).withColumn("action", classify_action(settings.endpoints))


def validate_log_lines(lines: DataFrame, settings: Settings, *error_types: str) -> None:
    """Raise ``MalformedLogFileError`` for the first file with any of the given error types."""
    aggregates = (parse_error_aggregates()[name] for name in error_types)
    errors_by_file = (
        parse_lines_with_actions(lines, settings).groupBy("file_name").agg(*aggregates)
    )
    if (
        invalid_file := errors_by_file.filter(sum(map(F.col, error_types)) > 0)
        .sort("file_name")
        .first()
    ):
        summary = ", ".join(
            f"{name.replace('_', ' ')}: {invalid_file[name]}" for name in error_types
        )
        raise MalformedLogFileError(
            f"{invalid_file.file_name} cannot be read strictly ({summary})"
        )
