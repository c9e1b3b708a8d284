"""Rollup and profile reports on small hand-made tables."""

from decimal import Decimal as D

import pytest

from aislewise.plans.channels import balanced_items
from aislewise.plans.returns import web_return_reasons
from aislewise.schema import table

DAY = 2451180  # 1999-01-01
ITEMS = ("i_item_sk i_category i_class i_brand i_product_name",
         [(1, "Books", "a", "x", "one"), (2, "Books", "b", "x", "two"), (3, "Music", "c", "y", "three"), (4, None, None, None, None)])


def people(small):
    """Customer 1 buys in store and on the web, 2 in store alone, 3 nowhere."""
    return small(
        customer_address=("ca_address_sk ca_state ca_city", [(1, "IL", "A"), (2, "TX", "B")]),
        household_demographics=("hd_demo_sk hd_buy_potential hd_dep_count hd_vehicle_count hd_income_band_sk",
                                [(1, "0-500", 2, 1, 5), (2, "Unknown", 0, 0, 1)]),
        customer_demographics=("cd_demo_sk cd_gender cd_marital_status cd_education_status cd_purchase_estimate cd_credit_rating "
                               "cd_dep_count cd_dep_employed_count cd_dep_college_count",
                               [(7, "F", "M", "College", 500, "Good", 2, 1, 0), (8, "M", "S", "Primary", 1000, "Good", 0, 0, 0)]),
        customer_dim=("c_customer_sk c_customer_id c_first_name c_last_name c_current_addr_sk c_current_hdemo_sk c_current_cdemo_sk",
                      [(1, "one", "Ann", None, 1, 1, 7), (2, "two", None, "Bo", 1, 1, 8), (3, "three", "C", "D", 2, 2, 7)]),
        store_sales=("ss_item_sk ss_ticket_number ss_sold_date_sk ss_customer_sk", [(1, 1, DAY, 1), (2, 1, DAY, 1), (1, 2, DAY, 2)]),
        web_sales=("ws_item_sk ws_order_number ws_sold_date_sk ws_bill_customer_sk", [(1, 1, DAY, 1), (1, 2, DAY - 1, 2)]),
        catalog_sales=("cs_item_sk cs_order_number", []),
        store_returns=("sr_item_sk sr_ticket_number sr_cdemo_sk", [(1, 1, 7), (2, 1, 7), (1, 2, None)]))


def bands(small):
    """Lines of 1999 to a married graduate (1), a single one from college (2) and another person (3)."""
    columns = ("ss_item_sk ss_ticket_number ss_sold_date_sk ss_store_sk ss_cdemo_sk ss_hdemo_sk ss_addr_sk ss_quantity ss_sales_price "
               "ss_net_profit ss_ext_sales_price ss_ext_wholesale_cost ss_list_price ss_coupon_amt")
    line = lambda ticket, person, home, price, profit, quantity: (
        1, ticket, DAY, 1, person, home, 1, quantity, D(price), D(profit), D(10 * quantity), D(quantity), D(price), D(0))
    return small(
        item=("i_item_sk i_item_id", [(1, "one")]), store=("s_store_sk s_state", [(1, "TN")]),
        customer_address=("ca_address_sk ca_state ca_country", [(1, "IL", "United States")]),
        household_demographics=("hd_demo_sk hd_dep_count", [(1, 3), (2, 1)]),
        customer_demographics=("cd_demo_sk cd_gender cd_marital_status cd_education_status",
                               [(1, "M", "M", "Advanced Degree"), (2, "M", "S", "College"), (3, "F", "S", "College")]),
        store_sales=(columns, [line(1, 1, 1, "150.00", 100, 2), line(2, 1, 2, "150.00", 100, 4),  # one has another household
                               line(3, 2, 2, "50.00", 200, 6), line(4, 2, 2, "49.99", 200, 8), line(5, 3, 2, "50.00", 201, 10),
                               line(6, None, 1, "100.00", 100, 12)]))


def test_return_reasons_need_two_persons_of_one_profile(small):
    columns = "wr_item_sk wr_order_number wr_refunded_cdemo_sk wr_returning_cdemo_sk wr_refunded_addr_sk wr_reason_sk wr_refunded_cash wr_fee"
    wh = small(customer_address=("ca_address_sk ca_state ca_country", [(1, "IN", "United States")]),
               customer_demographics=("cd_demo_sk cd_marital_status cd_education_status",
                                      [(1, "S", "College"), (2, "S", "College"), (3, "M", "Advanced Degree")]),
               web_sales=("ws_item_sk ws_order_number ws_sold_date_sk ws_quantity ws_sales_price ws_net_profit",
                          [(item, 1, DAY, 10 * item, D(price), D(150)) for item, price in ((1, 50), (2, 100), (3, 75), (4, 101))]),
               web_returns=(columns, [(1, 1, 1, 2, 1, 5, D(3), D(1)), (2, 1, 2, 2, 1, 5, D(5), D(2)),
                                      (3, 1, 1, 3, 1, 5, D(9), D(9)), (4, 1, 1, 1, 1, 6, D(9), D(9))]))
    assert [tuple(r) for r in web_return_reasons(wh, year=1999).collect()] == [(5, 15, 4, 1.5)]


def test_revenues_exactly_ten_percent_apart_are_balanced(small):
    """1.10 is 1.1 x 1.00, and the third lies between."""
    line = lambda price: [(1, 1, 2450864, D(price))]  # 1998-02-19
    wh = small(item=("i_item_sk i_item_id", [(1, "one")]),
               store_sales=("ss_item_sk ss_ticket_number ss_sold_date_sk ss_ext_sales_price", line("1.05")),
               catalog_sales=("cs_item_sk cs_order_number cs_sold_date_sk cs_ext_sales_price", line("1.10")),
               web_sales=("ws_item_sk ws_order_number ws_sold_date_sk ws_ext_sales_price", line("1.00")))
    row = balanced_items(wh).first()
    assert (row.item_id, row.average) == ("one", pytest.approx(1.05))
