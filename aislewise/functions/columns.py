"""One column vocabulary over the store, catalog and web channels.

The three sales tables name the same facts differently (ticket against order
number, one customer against bill and ship customers).  ``channel_col`` maps
a role to the channel's column so sibling analyses share one code path.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

CHANNELS = {
    "store": {"table": "store_sales", "prefix": "ss", "returns": "store_returns", "rprefix": "sr"},
    "catalog": {"table": "catalog_sales", "prefix": "cs", "returns": None, "rprefix": "cr"},
    "web": {"table": "web_sales", "prefix": "ws", "returns": "web_returns", "rprefix": "wr"},
}

# Roles whose column name differs between channels.
_ROLE_OVERRIDES = {
    "store": {"customer": "ss_customer_sk", "addr": "ss_addr_sk", "hdemo": "ss_hdemo_sk",
              "cdemo": "ss_cdemo_sk", "order": "ss_ticket_number"},
    "catalog": {"customer": "cs_bill_customer_sk", "addr": "cs_bill_addr_sk",
                "hdemo": "cs_bill_hdemo_sk", "cdemo": "cs_bill_cdemo_sk",
                "order": "cs_order_number", "outlet": "cs_call_center_sk"},
    "web": {"customer": "ws_bill_customer_sk", "addr": "ws_bill_addr_sk",
            "hdemo": "ws_bill_hdemo_sk", "cdemo": "ws_bill_cdemo_sk",
            "order": "ws_order_number", "outlet": "ws_web_site_sk"},
}


def channel_col(channel: str, role: str) -> str:
    """Column name of ``role`` (e.g. 'sold_date_sk', 'customer') in a channel."""
    override = _ROLE_OVERRIDES[channel].get(role)
    if override:
        return override
    return f"{CHANNELS[channel]['prefix']}_{role}"


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when the divisor is 0 or NULL."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") / den)


def versus_average(value: Column, factor: float, total: Column, count: Column) -> Column:
    """The sign of value - factor * total / count: positive above that share
    of an average, 0 exactly on it.  Nothing is divided or rounded, so a money
    amount on the threshold is never taken for one beside it."""
    share = F.lit(Decimal(str(factor))) * total
    return F.signum(value * count.cast("decimal(12,0)") - share)


def off_average(value: Column, total: Column, count: Column, share: float = 0.1) -> Column:
    """Whether a value is more than ``share`` off a positive average of
    total / count, on either side.  Exact, like ``versus_average``."""
    gap = F.abs(value * count.cast("decimal(12,0)") - total)
    return (total > 0) & (gap > F.lit(Decimal(str(share))) * total)


def round_half_away(value: Column, places: int) -> Column:
    """Round a decimal value half away from zero to ``places`` decimals."""
    return F.round(value, places)


def hour_of(time_sk: Column) -> Column:
    """Hour of the day of a time key counting seconds since midnight."""
    return F.floor(time_sk / 3600).cast("int")


def minute_of(time_sk: Column) -> Column:
    """Minute within the hour of a time key counting seconds since midnight."""
    return F.floor((time_sk % 3600) / 60).cast("int")
