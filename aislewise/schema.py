"""Declared schema of the twelve warehouse tables.

Each table is written as one column list in file order.  Type codes:

* ``sk``     surrogate key, ticket or order number (bigint)
* ``int``    count or calendar number
* ``money``  decimal(7,2); ``rate`` decimal(5,2)
* ``date``   calendar date
* ``c<n>``   fixed-width text of at most n characters, ``v<n>`` variable text
  of at most n characters; both are stored unpadded as Spark strings and the
  length is kept for the over-long check.

A trailing ``!`` marks a column the schema declares NOT NULL.  The lengths,
NOT NULL columns, primary keys and foreign keys follow the warehouse's
published DDL, with ``customer_dim`` standing for the customer table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_TABLE_SPECS = {
    "date_dim": """
        d_date_sk:sk! d_date_id:c16! d_date:date d_month_seq:int d_week_seq:int
        d_quarter_seq:int d_year:int d_dow:int d_moy:int d_dom:int d_qoy:int
        d_fy_year:int d_fy_quarter_seq:int d_fy_week_seq:int d_day_name:c9
        d_quarter_name:c6 d_holiday:c1 d_weekend:c1 d_following_holiday:c1
        d_first_dom:sk d_last_dom:sk d_same_day_ly:sk d_same_day_lq:sk
        d_current_day:c1 d_current_week:c1 d_current_month:c1
        d_current_quarter:c1 d_current_year:c1""",
    "item": """
        i_item_sk:sk! i_item_id:c16! i_rec_start_date:date i_rec_end_date:date
        i_item_desc:v200 i_current_price:money i_wholesale_cost:money
        i_brand_id:int i_brand:c50 i_class_id:int i_class:c50
        i_category_id:int i_category:c50 i_manufact_id:int i_manufact:c50
        i_size:c20 i_formulation:c20 i_color:c20 i_units:c10 i_container:c10
        i_manager_id:int i_product_name:c50""",
    "store": """
        s_store_sk:sk! s_store_id:c16! s_rec_start_date:date s_rec_end_date:date
        s_closed_date_sk:sk s_store_name:v50 s_number_employees:int
        s_floor_space:int s_hours:c20 s_manager:v40 s_market_id:int
        s_geography_class:v100 s_market_desc:v100 s_market_manager:v40
        s_division_id:int s_division_name:v50 s_company_id:int
        s_company_name:v50 s_street_number:v10 s_street_name:v60
        s_street_type:c15 s_suite_number:c10 s_city:v60 s_county:v30
        s_state:c2 s_zip:c10 s_country:v20 s_gmt_offset:rate
        s_tax_precentage:rate""",
    "household_demographics": """
        hd_demo_sk:sk! hd_income_band_sk:sk hd_buy_potential:c15
        hd_dep_count:int hd_vehicle_count:int""",
    "customer_dim": """
        c_customer_sk:sk! c_customer_id:c16! c_current_cdemo_sk:sk
        c_current_hdemo_sk:sk c_current_addr_sk:sk c_first_shipto_date_sk:sk
        c_first_sales_date_sk:sk c_salutation:c10 c_first_name:c20
        c_last_name:c30 c_preferred_cust_flag:c1 c_birth_day:int
        c_birth_month:int c_birth_year:int c_birth_country:v20 c_login:c13
        c_email_address:c50 c_last_review_date_sk:sk""",
    "customer_address": """
        ca_address_sk:sk! ca_address_id:c16! ca_street_number:c10
        ca_street_name:v60 ca_street_type:c15 ca_suite_number:c10 ca_city:v60
        ca_county:v30 ca_state:c2 ca_zip:c10 ca_country:v20 ca_gmt_offset:rate
        ca_location_type:c20""",
    "store_sales": """
        ss_sold_date_sk:sk ss_sold_time_sk:sk ss_item_sk:sk! ss_customer_sk:sk
        ss_cdemo_sk:sk ss_hdemo_sk:sk ss_addr_sk:sk ss_store_sk:sk
        ss_promo_sk:sk ss_ticket_number:sk! ss_quantity:int
        ss_wholesale_cost:money ss_list_price:money ss_sales_price:money
        ss_ext_discount_amt:money ss_ext_sales_price:money
        ss_ext_wholesale_cost:money ss_ext_list_price:money ss_ext_tax:money
        ss_coupon_amt:money ss_net_paid:money ss_net_paid_inc_tax:money
        ss_net_profit:money""",
    "store_returns": """
        sr_returned_date_sk:sk sr_return_time_sk:sk sr_item_sk:sk!
        sr_customer_sk:sk sr_cdemo_sk:sk sr_hdemo_sk:sk sr_addr_sk:sk
        sr_store_sk:sk sr_reason_sk:sk sr_ticket_number:sk!
        sr_return_quantity:int sr_return_amt:money sr_return_tax:money
        sr_return_amt_inc_tax:money sr_fee:money sr_return_ship_cost:money
        sr_refunded_cash:money sr_reversed_charge:money sr_store_credit:money
        sr_net_loss:money""",
    "catalog_sales": """
        cs_sold_date_sk:sk cs_sold_time_sk:sk cs_ship_date_sk:sk
        cs_bill_customer_sk:sk cs_bill_cdemo_sk:sk cs_bill_hdemo_sk:sk
        cs_bill_addr_sk:sk cs_ship_customer_sk:sk cs_ship_cdemo_sk:sk
        cs_ship_hdemo_sk:sk cs_ship_addr_sk:sk cs_call_center_sk:sk
        cs_catalog_page_sk:sk cs_ship_mode_sk:sk cs_warehouse_sk:sk
        cs_item_sk:sk! cs_promo_sk:sk cs_order_number:sk! cs_quantity:int
        cs_wholesale_cost:money cs_list_price:money cs_sales_price:money
        cs_ext_discount_amt:money cs_ext_sales_price:money
        cs_ext_wholesale_cost:money cs_ext_list_price:money cs_ext_tax:money
        cs_coupon_amt:money cs_ext_ship_cost:money cs_net_paid:money
        cs_net_paid_inc_tax:money cs_net_paid_inc_ship:money
        cs_net_paid_inc_ship_tax:money cs_net_profit:money""",
    "web_sales": """
        ws_sold_date_sk:sk ws_sold_time_sk:sk ws_ship_date_sk:sk ws_item_sk:sk!
        ws_bill_customer_sk:sk ws_bill_cdemo_sk:sk ws_bill_hdemo_sk:sk
        ws_bill_addr_sk:sk ws_ship_customer_sk:sk ws_ship_cdemo_sk:sk
        ws_ship_hdemo_sk:sk ws_ship_addr_sk:sk ws_web_page_sk:sk
        ws_web_site_sk:sk ws_ship_mode_sk:sk ws_warehouse_sk:sk ws_promo_sk:sk
        ws_order_number:sk! ws_quantity:int ws_wholesale_cost:money
        ws_list_price:money ws_sales_price:money ws_ext_discount_amt:money
        ws_ext_sales_price:money ws_ext_wholesale_cost:money
        ws_ext_list_price:money ws_ext_tax:money ws_coupon_amt:money
        ws_ext_ship_cost:money ws_net_paid:money ws_net_paid_inc_tax:money
        ws_net_paid_inc_ship:money ws_net_paid_inc_ship_tax:money
        ws_net_profit:money""",
    "web_returns": """
        wr_returned_date_sk:sk wr_returned_time_sk:sk wr_item_sk:sk!
        wr_refunded_customer_sk:sk wr_refunded_cdemo_sk:sk
        wr_refunded_hdemo_sk:sk wr_refunded_addr_sk:sk
        wr_returning_customer_sk:sk wr_returning_cdemo_sk:sk
        wr_returning_hdemo_sk:sk wr_returning_addr_sk:sk wr_web_page_sk:sk
        wr_reason_sk:sk wr_order_number:sk! wr_return_quantity:int
        wr_return_amt:money wr_return_tax:money wr_return_amt_inc_tax:money
        wr_fee:money wr_return_ship_cost:money wr_refunded_cash:money
        wr_reversed_charge:money wr_account_credit:money wr_net_loss:money""",
    "inventory": """
        inv_date_sk:sk! inv_item_sk:sk! inv_warehouse_sk:sk!
        inv_quantity_on_hand:int""",
}

# Primary keys of the warehouse schema.
PRIMARY_KEYS = {
    "date_dim": ["d_date_sk"],
    "item": ["i_item_sk"],
    "store": ["s_store_sk"],
    "household_demographics": ["hd_demo_sk"],
    "customer_dim": ["c_customer_sk"],
    "customer_address": ["ca_address_sk"],
    "store_sales": ["ss_item_sk", "ss_ticket_number"],
    "store_returns": ["sr_item_sk", "sr_ticket_number"],
    "catalog_sales": ["cs_item_sk", "cs_order_number"],
    "web_sales": ["ws_item_sk", "ws_order_number"],
    "web_returns": ["wr_item_sk", "wr_order_number"],
    "inventory": ["inv_date_sk", "inv_item_sk", "inv_warehouse_sk"],
}

# Foreign keys of the warehouse's constraint list whose child and parent are
# both among the twelve tables, as (child table, child column, parent table,
# parent column).
FOREIGN_KEYS = [
    ("catalog_sales", "cs_bill_addr_sk", "customer_address", "ca_address_sk"),
    ("catalog_sales", "cs_bill_customer_sk", "customer_dim", "c_customer_sk"),
    ("catalog_sales", "cs_bill_hdemo_sk", "household_demographics", "hd_demo_sk"),
    ("catalog_sales", "cs_item_sk", "item", "i_item_sk"),
    ("catalog_sales", "cs_ship_addr_sk", "customer_address", "ca_address_sk"),
    ("catalog_sales", "cs_ship_customer_sk", "customer_dim", "c_customer_sk"),
    ("catalog_sales", "cs_ship_date_sk", "date_dim", "d_date_sk"),
    ("catalog_sales", "cs_ship_hdemo_sk", "household_demographics", "hd_demo_sk"),
    ("catalog_sales", "cs_sold_date_sk", "date_dim", "d_date_sk"),
    ("customer_dim", "c_current_addr_sk", "customer_address", "ca_address_sk"),
    ("customer_dim", "c_current_hdemo_sk", "household_demographics", "hd_demo_sk"),
    ("customer_dim", "c_first_sales_date_sk", "date_dim", "d_date_sk"),
    ("customer_dim", "c_first_shipto_date_sk", "date_dim", "d_date_sk"),
    ("inventory", "inv_date_sk", "date_dim", "d_date_sk"),
    ("inventory", "inv_item_sk", "item", "i_item_sk"),
    ("store", "s_closed_date_sk", "date_dim", "d_date_sk"),
    ("store_returns", "sr_addr_sk", "customer_address", "ca_address_sk"),
    ("store_returns", "sr_customer_sk", "customer_dim", "c_customer_sk"),
    ("store_returns", "sr_hdemo_sk", "household_demographics", "hd_demo_sk"),
    ("store_returns", "sr_item_sk", "item", "i_item_sk"),
    ("store_returns", "sr_returned_date_sk", "date_dim", "d_date_sk"),
    ("store_returns", "sr_store_sk", "store", "s_store_sk"),
    ("store_sales", "ss_addr_sk", "customer_address", "ca_address_sk"),
    ("store_sales", "ss_customer_sk", "customer_dim", "c_customer_sk"),
    ("store_sales", "ss_hdemo_sk", "household_demographics", "hd_demo_sk"),
    ("store_sales", "ss_item_sk", "item", "i_item_sk"),
    ("store_sales", "ss_sold_date_sk", "date_dim", "d_date_sk"),
    ("store_sales", "ss_store_sk", "store", "s_store_sk"),
    ("web_returns", "wr_item_sk", "item", "i_item_sk"),
    ("web_returns", "wr_refunded_addr_sk", "customer_address", "ca_address_sk"),
    ("web_returns", "wr_refunded_customer_sk", "customer_dim", "c_customer_sk"),
    ("web_returns", "wr_refunded_hdemo_sk", "household_demographics", "hd_demo_sk"),
    ("web_returns", "wr_returned_date_sk", "date_dim", "d_date_sk"),
    ("web_returns", "wr_returning_addr_sk", "customer_address", "ca_address_sk"),
    ("web_returns", "wr_returning_customer_sk", "customer_dim", "c_customer_sk"),
    ("web_returns", "wr_returning_hdemo_sk", "household_demographics", "hd_demo_sk"),
    ("web_sales", "ws_bill_addr_sk", "customer_address", "ca_address_sk"),
    ("web_sales", "ws_bill_customer_sk", "customer_dim", "c_customer_sk"),
    ("web_sales", "ws_bill_hdemo_sk", "household_demographics", "hd_demo_sk"),
    ("web_sales", "ws_item_sk", "item", "i_item_sk"),
    ("web_sales", "ws_ship_addr_sk", "customer_address", "ca_address_sk"),
    ("web_sales", "ws_ship_customer_sk", "customer_dim", "c_customer_sk"),
    ("web_sales", "ws_ship_date_sk", "date_dim", "d_date_sk"),
    ("web_sales", "ws_ship_hdemo_sk", "household_demographics", "hd_demo_sk"),
    ("web_sales", "ws_sold_date_sk", "date_dim", "d_date_sk"),
]

# Tables whose row count does not grow with the warehouse's scale, with an
# upper bound on their rows: the calendar covers 1997-2003, the product,
# store and household-profile lists are fixed.  Only these are ever
# broadcast by name; everything else is left to Spark's size checks.
FIXED_TABLE_ROWS = {
    "date_dim": 2557,
    "item": 12000,
    "store": 100,
    "household_demographics": 7200,
    "promotion": 300,
}

# Date key by which each fact table is partitioned when stored partitioned:
# one folder per day, so a date-key range prunes to its days' folders.
FACT_DATE_KEYS = {
    "store_sales": "ss_sold_date_sk",
    "store_returns": "sr_returned_date_sk",
    "catalog_sales": "cs_sold_date_sk",
    "web_sales": "ws_sold_date_sk",
    "web_returns": "wr_returned_date_sk",
    "inventory": "inv_date_sk",
}

TABLES = list(_TABLE_SPECS)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    name: str
    columns: list[Column] = field(default_factory=list)

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, c.nullable) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def primary_key(self) -> list[str]:
        return PRIMARY_KEYS[self.name]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def lengths(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length}


def _dtype(code: str) -> tuple[T.DataType, int | None]:
    if code == "sk":
        return T.LongType(), None
    if code == "int":
        return T.IntegerType(), None
    if code == "money":
        return T.DecimalType(7, 2), None
    if code == "rate":
        return T.DecimalType(5, 2), None
    if code == "date":
        return T.DateType(), None
    if code[0] in "cv" and code[1:].isdigit():
        return T.StringType(), int(code[1:])
    raise ValueError(f"unknown type code {code!r}")


def _parse(name: str, spec: str) -> Table:
    columns = []
    for token in spec.split():
        col, code = token.split(":")
        required = code.endswith("!")
        dtype, length = _dtype(code.rstrip("!"))
        columns.append(Column(col, dtype, not required, length))
    return Table(name, columns)


SCHEMAS: dict[str, Table] = {name: _parse(name, spec) for name, spec in _TABLE_SPECS.items()}


def table(name: str) -> Table:
    return SCHEMAS[name]
