"""Domain constants and deployment-specific settings."""

from dataclasses import asdict, dataclass
from datetime import datetime, tzinfo
from typing import Self
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

# Codes used in the operational tables: gift currencies, show types and game types.
VCY = "vcy"
VFC = "vfc"
NORMAL_SHOW = "live"
PAID_SHOW = "paid"
CHEATING_DICE_GAME_ID = 1
QNA_GAME_ID = 2

# Action types for successful requests to the passport endpoints.
LAUNCH = "launch"
LOGIN = "login"
SIGN_UP = "sign_up"

OPTION_PREFIX = "spark.showtally."


@dataclass(frozen=True)
class Settings:
    """Configuration for reading raw inputs.

    ``zone`` is the business time zone, as a UTC offset or a region ID. Table and log timestamps are
    wall-clock times in that zone.
    ``history_payment_shift_hours`` is added to payment times by the history report only.
    With ``strict_logs``, a report fails on log lines that it would otherwise skip.
    """

    zone: str = "+08:00"
    history_payment_shift_hours: int = 8
    log_base_name: str = "access.log"
    launch_endpoint: str = "POST /v1/passport/reg_device"
    login_endpoint: str = "POST /v1/passport/login"
    sign_up_endpoint: str = "POST /v1/passport/reg_user"
    robot_app_ids: tuple[str, ...] = ("example.robot.android", "example.robot.ios")
    strict_logs: bool = False

    @classmethod
    def from_session(cls, spark: SparkSession) -> Self:
        """The defaults, changed by options such as ``spark.showtally.zone``. Lists take commas."""
        overrides = {}
        for name, default in asdict(cls()).items():
            raw_value = spark.conf.get(OPTION_PREFIX + name, None)
            if raw_value is not None:
                overrides[name] = _parse_setting(raw_value, type(default))
        return cls(**overrides)

    @property
    def endpoints(self) -> dict[str, str]:
        """Mapping from each action to its request prefix."""
        return {
            LAUNCH: self.launch_endpoint,
            LOGIN: self.login_endpoint,
            SIGN_UP: self.sign_up_endpoint,
        }

    @property
    def tzinfo(self) -> tzinfo:
        """The business time zone as a ``tzinfo`` object."""
        is_offset = self.zone.startswith(("+", "-"))
        return (
            datetime.strptime(self.zone, "%z").tzinfo
            if is_offset
            else ZoneInfo(self.zone)
        )

    def now(self) -> datetime:
        """Return the current naive datetime in the business zone, regardless of the system zone."""
        return datetime.now(self.tzinfo).replace(tzinfo=None)


def _parse_setting(raw_value: str, target_type: type) -> object:
    if target_type is bool:
        if raw_value.lower() not in ("true", "false"):
            raise ValueError(f"{raw_value!r} is neither true nor false")
        return raw_value.lower() == "true"
    return target_type(
        filter(None, raw_value.split(",")) if target_type is tuple else raw_value
    )
