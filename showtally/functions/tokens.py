"""Parsing of auth tokens formatted as ``ACCOUNT-DEVICE`` or ``ACCOUNT.DEVICE.SUFFIX``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from showtally.functions.columns import ColumnLike, as_column

ACCOUNT_KEY_LENGTH = 36
# A token no longer than an account key plus a separator cannot contain a device ID.
SHORT_TOKEN_BYTES = 37


def _match_token_format(
    token: Column, short: Column, dotted: Column, hyphenated: Column
) -> Column:
    return (
        F.when(F.octet_length(token) <= SHORT_TOKEN_BYTES, short)
        .when(token.contains("."), dotted)
        .when(token.contains("-"), hyphenated)
    )


def token_format(token: ColumnLike) -> Column:
    """Classify the token's format as ``short``, ``dotted``, ``hyphenated`` or ``unparsed``."""
    token = as_column(token)
    known_format = _match_token_format(
        token, F.lit("short"), F.lit("dotted"), F.lit("hyphenated")
    )
    return known_format.when(token.isNotNull(), "unparsed")


def token_identity(token: ColumnLike) -> Column:
    """Extract the device identity: an empty string for short tokens, null for unparsed ones."""
    token = as_column(token)
    return _match_token_format(
        token,
        short=F.lit(""),
        dotted=F.substring_index(F.substring_index(token, ".", 2), ".", -1),
        hyphenated=F.substring_index(token, "-", -1),
    )


def token_account(token: ColumnLike) -> Column:
    """Extract the account or guest key from the start of a token."""
    return F.substring(token, 1, ACCOUNT_KEY_LENGTH)


def is_device_identity(identity: ColumnLike = "identity") -> Column:
    """Return a predicate that matches non-null, non-empty identities."""
    return as_column(identity) != ""
