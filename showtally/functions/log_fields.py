"""Column expressions for parsing web server access log fields."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from showtally.functions.columns import ColumnLike, as_column

# Log line fields, in the order the server writes them.
LOG_FIELDS = (
    "ip_addr",
    "bar",
    "token",
    "time",
    "timezone",
    "request",
    "status",
    "body_size",
    "http_referrer",
    "user_agent",
    "forwarded",
)
STATUS_OK = "200"

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_TIME_PATTERN = rf"\A\[\d\d/(?:{'|'.join(_MONTHS)})/(?!0000)\d{{4}}:\d\d:\d\d:\d\d\z"
# Matches a space, then quoted text up to the closing quote or unquoted text up to the next space.
_FIELD_PATTERN = r' "?((?<=")[^"]*|[^ ]*)'


def split_fields(line: ColumnLike) -> Column:
    """Split a line into an array of fields, stripping quotes. Truncated lines give fewer fields."""
    return F.regexp_extract_all(
        F.concat(F.lit(" "), as_column(line)), F.lit(_FIELD_PATTERN), 1
    )


def field(fields: ColumnLike, name: str) -> Column:
    """Return the named field from the split array, or null if it is empty or missing."""
    text = F.get(fields, LOG_FIELDS.index(name))
    return F.when(text != "", text)


def request_time(text: ColumnLike) -> Column:
    """Parse a ``[dd/Mon/yyyy:HH:mm:ss`` timestamp, returning null if malformed or invalid."""
    text = as_column(text)
    month = F.find_in_set(text.substr(5, 3), F.lit(",".join(_MONTHS)))
    date_str = F.concat_ws(
        "-", text.substr(9, 4), month.cast("string"), text.substr(2, 2)
    )
    timestamp_str = F.concat_ws(" ", date_str, text.substr(14, 8))
    return F.when(text.rlike(_TIME_PATTERN), timestamp_str.try_cast("timestamp_ntz"))


def log_date_prefix(day: date) -> str:
    """Return the ``time`` field prefix shared by all requests on ``day``."""
    return f"[{day.day:02d}/{_MONTHS[day.month - 1]}/{day.year:04d}:"


def parse_unsigned_int(text: ColumnLike, max_digits: int = 18) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits as a long, returning null for anything else."""
    text = as_column(text).cast("string")
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("long"))


def status_in_class(status: ColumnLike, first_digit: int) -> Column:
    """Return whether the HTTP status is a three-digit code starting with ``first_digit``."""
    return as_column(status).rlike(rf"\A{first_digit}[0-9][0-9]\z")


def endpoint(request: ColumnLike) -> Column:
    """Normalize a request line to its method and path.

    The query string is dropped and numeric path segments become ``:id``. Anything that does not
    match ``METHOD TARGET PROTOCOL`` maps to ``other``.
    """
    request = as_column(request)
    target = F.substring_index(F.substring_index(request, " ", 2), " ", -1)
    path = F.regexp_replace(
        F.substring_index(target, "?", 1), "(?<![^/])[0-9]+(?![^/])", ":id"
    )
    normalized = F.concat_ws(" ", F.substring_index(request, " ", 1), path)
    return F.when(request.rlike(r"\A[^ ]++ [^ ]++ [^ ]++\z"), normalized).otherwise(
        "other"
    )
