"""Room audience metrics. Viewers come from the access log, as tables only record gift senders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.columns import safe_divide
from showtally.functions.money import total
from showtally.functions.tokens import is_device_identity
from showtally.metrics.gifts import filter_priced_vcy_gifts
from showtally.operators.frames import filter_not_null
from showtally.operators.series import align_series, group_by_day
from showtally.sources.access_log import is_successful
from showtally.sources.inputs import Sources

_ROOM_PREFIX = "POST /v1/rooms/"
_ROOM_REQUEST = rf"\A{_ROOM_PREFIX}([0-9]{{1,18}})/(enter|chat|gifts)[ ?]"


def room_audience(sources: Sources) -> DataFrame:
    """Count devices that enter, chat or send gifts per room and day, with vcy income per device."""
    room_id, action = (
        F.regexp_extract("request", _ROOM_REQUEST, group) for group in (1, 2)
    )
    audience_counts = (
        sources.requests_to(_ROOM_PREFIX)
        .filter(is_successful() & is_device_identity() & (room_id != ""))
        .groupBy("day", room_id.try_cast("long").alias("rid"), "identity")
        .agg(
            F.max(action == "chat").alias("chatted"),
            F.max(action == "gifts").alias("gave"),
        )
        .groupBy("day", "rid")
        .agg(
            F.count("*").alias("viewers"),
            F.count_if("chatted").alias("chatters"),
            F.count_if("gave").alias("givers"),
        )
    )
    gifts = filter_not_null(filter_priced_vcy_gifts(sources.gifts), "compere_id")
    income = group_by_day(gifts, "send_time", F.col("compere_id").alias("rid")).agg(
        total("t_price").alias("income")
    )
    room_metrics = align_series(audience_counts, income, keys=("day", "rid")).fillna(0)
    return room_metrics.withColumn(
        "income_per_viewer", safe_divide("income", "viewers")
    )


def query_room_audience_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily viewers, chatters, gift senders and income per viewer for each room."""
    return room_audience(Sources.parquet(spark, data_dir))
