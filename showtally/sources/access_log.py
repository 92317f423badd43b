"""Parse raw access log lines into requests. Supports both batch and streaming DataFrames."""

from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.columns import prevent_inlining
from showtally.functions.log_fields import (
    LOG_FIELDS,
    STATUS_OK,
    log_date_prefix,
    field,
    request_time,
    split_fields,
)
from showtally.functions.tokens import token_identity

# Beyond this many dates, substring matching a line costs about as much as parsing it.
_MAX_PREFILTER_DAYS = 7


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add the ``fields`` array and the intermediate columns used to build it.

    Nearly every line has the format ``a b c d e "f" g h "i" "j" "k"``. The fast path parses it with
    three plain splits, which is much faster than the general regex. All other lines fall back to
    the regex.
    """
    has_standard_format = F.expr(
        "size(pieces) = 9 AND get(pieces, 4) = ' ' AND get(pieces, 6) = ' '"
        " AND size(head) = 6 AND get(head, 5) = ''"
        " AND size(middle) = 4 AND get(middle, 0) = '' AND get(middle, 3) = ''"
    )
    fast_path_fields = F.expr(
        "array(head[0], head[1], head[2], head[3], head[4], pieces[1], middle[1], middle[2],"
        " pieces[3], pieces[5], pieces[7])"
    )
    fields = F.when(has_standard_format, fast_path_fields).otherwise(
        split_fields("line")
    )
    return (
        lines.withColumn("pieces", F.split("line", '"'))
        .withColumn("head", F.split(F.get("pieces", 0), " "))
        .withColumn("middle", F.split(F.get("pieces", 2), " "))
        .withColumn("fields", prevent_inlining(fields))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the 11 string fields, the timestamp ``ts``, its ``day`` and the token's ``identity``.

    ``ts`` is the logged wall-clock time, ignoring the UTC offset. A line without a valid timestamp
    is malformed and gets a null ``ts``.
    """
    return (
        _with_fields(lines)
        .select(
            *lines.columns, *(field("fields", name).alias(name) for name in LOG_FIELDS)
        )
        .withColumn("ts", prevent_inlining(request_time("time")))
        .withColumns({"day": F.to_date("ts"), "identity": token_identity("token")})
    )


def requests(lines: DataFrame) -> DataFrame:
    """Parse log lines into requests, dropping malformed lines."""
    return parse_lines(lines).filter(F.col("ts").isNotNull()).drop("line")


def prefilter_lines_by_day(
    lines: DataFrame, days: Collection[date] | None
) -> DataFrame:
    """Return a superset of the lines for the given days, using a substring match before parsing.

    No filter is applied if ``days`` is None or has more than ``_MAX_PREFILTER_DAYS`` entries.
    """
    if days is None or len(days) > _MAX_PREFILTER_DAYS:
        return lines
    date_predicates = (F.col("line").contains(log_date_prefix(day)) for day in days)
    return lines.filter(reduce(or_, date_predicates, F.lit(False)))


def is_successful() -> Column:
    """Return whether the response status is exactly 200."""
    return F.col("status") == STATUS_OK


def classify_action(endpoints: Mapping[str, str]) -> Column:
    """Map a successful request to its action by endpoint prefix; return null otherwise."""
    actions = (
        F.when(F.col("request").startswith(prefix), action)
        for action, prefix in endpoints.items()
    )
    return F.when(is_successful(), F.coalesce(*actions))
