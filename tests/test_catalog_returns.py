"""Catalog-return and promotion analyses on small hand-made tables."""

import datetime
from decimal import Decimal as D

import pytest
from aislewise.plans.returns import return_balance

DAY = 2451180  # 1999-01-01


def promoted(small, **more):
    return small(
        item=("i_item_sk i_item_id i_current_price i_color i_product_name", [(1, "p", D("40.00"), "dim", "pan"), (2, "q", D("5.00"), "dim", "pot")]),
        promotion=("p_promo_sk p_promo_id p_channel_tv p_channel_email p_channel_event", [(1, "x", "N", "N", "Y"), (2, "y", "Y", "Y", "Y")]),
        store=("s_store_sk s_store_id s_store_name s_zip", [(1, "S", "shop", "12345")]), **more)


def catalog_only(small, sales, returns, **more):
    """Catalog lines and returns; the other channels are empty unless given."""
    empty = {f"{t}_{k}": (f"{p}_item_sk", []) for t, s, r in (("store", "ss", "sr"), ("web", "ws", "wr"))
             for k, p in (("sales", s), ("returns", r))}
    return small(**{**empty, "catalog_sales": sales, "catalog_returns": returns,
                    "store": ("s_store_sk s_store_id", [(1, "S")]),
                    "item": ("i_item_sk i_item_id i_current_price i_category i_brand_id i_class_id i_category_id i_manufact_id",
                             [(1, "p", D("1.00"), "Sports", 1, 1, 1, 1)]), **more})


def test_returns_balanced_over_three_channels(small):
    wh = catalog_only(
        small, ("cs_item_sk", []), ("cr_item_sk cr_order_number cr_returned_date_sk cr_return_quantity", [(1, 1, DAY, 5)]),
        store_returns=("sr_item_sk sr_ticket_number sr_returned_date_sk sr_return_quantity", [(1, 1, DAY, 3)]),
        web_returns=("wr_item_sk wr_order_number wr_returned_date_sk wr_return_quantity", [(1, 1, DAY, 2)]))
    row = return_balance(wh, dates=[datetime.date(1999, 1, 1)]).first()
    assert (row.sr_item_qty, row.cr_item_qty, row.wr_item_qty) == (3, 5, 2)
    assert (row.cr_dev, row.average) == pytest.approx((50 / 3, 10 / 3))
