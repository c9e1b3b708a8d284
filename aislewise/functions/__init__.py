"""Column expressions shared by the analyses."""

from aislewise.functions.columns import (
    CHANNELS,
    channel_col,
    hour_of,
    minute_of,
    ratio,
    round_half_away,
)

__all__ = ["CHANNELS", "channel_col", "hour_of", "minute_of", "ratio", "round_half_away"]
