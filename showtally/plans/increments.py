"""Per-day metrics expressed as increments contributed by individual source rows.

Each row contributes to its ``day`` as of its event time, ``at``. A metric can therefore be summed
up to any timestamp or maintained as a running total. The functions support batch and streaming.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.metrics.auth import is_counted_launch, is_counted_login
from showtally.metrics.gifts import gift_value_columns
from showtally.metrics.hosts import game_type_predicates, show_type_predicates
from showtally.operators.frames import filter_not_null, union_by_name
from showtally.settings import LAUNCH, LOGIN
from showtally.sources.inputs import Sources

ADDITIVE_METRICS = (
    "normal_show",
    "paid_show",
    "cheating_dice",
    "qna",
    "vcy_received",
    "vfc_received",
    "recharged_amount",
)
DISTINCT_METRICS = (
    "active_compere",
    "recipient",
    "presenter",
    "user_recharged",
    "user_logined",
    "dau",
)
MEMBER_KEY = ("day", "metric", "member")


def select_increments(
    rows: DataFrame, time: str, *passthrough_cols: str, **metrics: Column
) -> DataFrame:
    """Select ``day``, ``at``, ``passthrough_cols`` and ``metrics`` where ``time`` is not null."""
    columns = [*passthrough_cols, *(expr.alias(name) for name, expr in metrics.items())]
    return filter_not_null(rows, time).select(
        F.to_date(time).alias("day"), F.col(time).alias("at"), *columns
    )


def build_table_activity(sources: Sources) -> DataFrame:
    """Return one row per timestamped show, game, gift and payment, scanning each table once.

    Additive metric columns hold the row's amount, and distinct metric columns hold the member ID to
    count. Shows and games also keep their room, start and end columns.
    """

    def to_indicators(predicates: dict[str, Column]) -> dict[str, Column]:
        return {name: predicate.cast("int") for name, predicate in predicates.items()}

    show_metrics = {
        **to_indicators(show_type_predicates()),
        "active_compere": F.col("rid"),
    }
    game_metrics = to_indicators(game_type_predicates())
    gift_metrics = {
        **gift_value_columns(),
        "recipient": F.col("compere_id"),
        "presenter": F.col("uuid"),
    }
    payment_metrics = {
        "recharged_amount": F.col("money"),
        "user_recharged": F.col("uuid"),
    }
    return union_by_name(
        select_increments(
            sources.shows,
            "start_time",
            "rid",
            "start_time",
            "close_time",
            **show_metrics,
        ),
        select_increments(
            sources.games,
            "game_start",
            "room_id",
            "game_start",
            "game_end",
            **game_metrics,
        ),
        select_increments(sources.gifts, "send_time", **gift_metrics),
        select_increments(sources.payments, "complete_time", **payment_metrics),
    )


def build_log_activity(
    sources: Sources, days: Collection[date] | None = None
) -> DataFrame:
    """Return one row per login and launch, with its identity in the matching metric column.

    An event that counts toward neither metric only records that its day had activity. If ``days``
    is given, log lines from other days are skipped.
    """
    return select_increments(
        sources.auth_events(LOGIN, LAUNCH, days=days),
        "ts",
        user_logined=F.when(is_counted_login(), F.col("identity")),
        dau=F.when(is_counted_launch(), F.col("identity")),
    )


def get_additive_increments(activity: DataFrame) -> DataFrame:
    """Select each activity row's contribution to the additive metrics (counts and sums)."""
    return activity.select("day", "at", *ADDITIVE_METRICS)


def get_member_occurrences(activity: DataFrame) -> DataFrame:
    """Unpivot the distinct-count columns into one ``metric`` and ``member`` row per occurrence."""
    member_cols = (F.col(name).cast("string") for name in DISTINCT_METRICS)
    # This filter lets Spark skip scanning sources that have no member columns.
    rows = activity.filter(
        " OR ".join(f"{name} IS NOT NULL" for name in DISTINCT_METRICS)
    )
    occurrences = rows.select("day", "at", *member_cols).unpivot(
        ["day", "at"], None, "metric", "member"
    )
    return filter_not_null(occurrences, "member")


def get_member_increments(first_occurrences: DataFrame) -> DataFrame:
    """Convert occurrences deduplicated on ``MEMBER_KEY`` to an increment of 1 in their metric column."""
    indicators = {name: F.when(F.col("metric") == name, 1) for name in DISTINCT_METRICS}
    return first_occurrences.withColumns(indicators).drop("metric", "member")
