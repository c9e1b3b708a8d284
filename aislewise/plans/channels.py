"""Reports across the store, catalog and web channels.

Set operations over customers or product groups are written as one union of
tagged rows and one aggregate (which channel tags a key has), not as chained
INTERSECT / EXCEPT joins: one shuffle, NULL-safe grouping, and map-side
partial aggregation that collapses a heavy key before it is shuffled.
"""

from __future__ import annotations

import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions import CHANNELS, channel_col, hour_of, minute_of
from aislewise.operators import top_k_per_group
from aislewise.operators.dates import on_dates
from aislewise.session import checkpoint_root
from aislewise.sources.warehouse import analysis

SALES = {"store": "store_sales", "catalog": "catalog_sales", "web": "web_sales"}


def _lines(wh, channel, **roles) -> DataFrame:
    """The channel's sales lines with role columns renamed uniformly."""
    return wh.table(SALES[channel]).select(*[F.col(channel_col(channel, role)).alias(name)
                                             for name, role in roles.items()])


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


@analysis
def all_channel_sales(wh, group="manufact_id", category="Books", colors=None, year=1999, month=3,
                      gmt_offset=-5):
    """One month's three-channel revenue in one time zone per manufacturer
    that makes a given category (``group='item_id'`` with ``colors`` or a
    category gives the per-product variants)."""
    group_col = f"i_{group}"
    items = wh.dim("item")
    wanted = items.where(F.col("i_color").isin(list(colors)) if colors is not None
                         else F.col("i_category") == category)
    eligible = (items.join(wanted.select(F.col(group_col).alias("_g")).distinct(),
                           F.col(group_col) == F.col("_g"), "left_semi")
                .select("i_item_sk", F.col(group_col).cast("string").alias("group_value")))
    dates = wh.dim("date_dim").where((F.col("d_year") == year) & (F.col("d_moy") == month)).select("d_date_sk")
    per_addr = []
    for channel in SALES:
        lines = (_lines(wh, channel, sold="sold_date_sk", item="item_sk", addr="addr",
                        price="ext_sales_price")
                 .transform(on_dates("sold", dates))
                 .join(eligible, F.col("item") == F.col("i_item_sk"))
                 .groupBy("addr", "group_value").agg(F.sum("price").alias("sales")))
        per_addr.append(lines)
    zone = wh.customer_address.where(F.col("ca_gmt_offset") == gmt_offset).select("ca_address_sk")
    return (_union(per_addr).join(zone, F.col("addr") == F.col("ca_address_sk"), "left_semi")
            .groupBy("group_value").agg(F.sum("sales").alias("total_sales"))
            .orderBy("total_sales", "group_value").limit(100))


# Sales lines whose one foreign key is missing, per channel: (channel, key).
NULL_KEYS = [("store", "ss_addr_sk"), ("web", "ws_web_page_sk"), ("catalog", "cs_warehouse_sk")]


@analysis
def null_key_sales(wh, keys=NULL_KEYS):
    """Count and value of sales lines with one foreign key missing, by
    channel, year, quarter and category."""
    dates = wh.dim("date_dim").select("d_date_sk", "d_year", "d_qoy")
    items = wh.dim("item").select("i_item_sk", "i_category")
    parts = []
    for channel, key in keys:
        parts.append(_lines(wh, channel, sold="sold_date_sk", item="item_sk", price="ext_sales_price",
                            missing=key.split("_", 1)[1])
                     .where(F.col("missing").isNull())
                     .select(F.lit(channel).alias("channel"), F.lit(key).alias("col_name"), "sold", "item",
                             "price"))
    lines = (_union(parts).transform(on_dates("sold", dates))
             .join(items, F.col("item") == F.col("i_item_sk")))
    return (lines.groupBy("channel", "col_name", "d_year", "d_qoy", "i_category")
            .agg(F.count(F.lit(1)).alias("sales_cnt"), F.sum("price").alias("sales_amt"))
            .select("channel", "col_name", F.col("d_year").alias("year"), F.col("d_qoy").alias("qoy"),
                    F.col("i_category").alias("category"), "sales_cnt", "sales_amt")
            .orderBy("channel", "col_name", "year", "qoy", "category").limit(100))


# Meal hours (inclusive ranges of the hour of day): breakfast and dinner.
MEAL_HOURS = [(6, 8), (18, 20)]


@analysis
def mealtime_sales(wh, year=2000, month=12, manager_id=1, meal_hours=MEAL_HOURS):
    """One month's three-channel revenue by brand and minute of day at
    breakfast or dinner time, for one manager's items.  All rows."""
    dates = wh.dim("date_dim").where((F.col("d_year") == year) & (F.col("d_moy") == month)).select("d_date_sk")
    items = wh.dim("item").where(F.col("i_manager_id") == manager_id).select("i_item_sk", "i_brand_id", "i_brand")
    meal = reduce(lambda a, b: a | b, [hour_of(F.col("time")).between(lo, hi) for lo, hi in meal_hours])
    parts = []
    for channel in SALES:
        parts.append(_lines(wh, channel, sold="sold_date_sk", time="sold_time_sk", item="item_sk",
                            price="ext_sales_price")
                     .where(F.col("time").isNotNull() & meal)
                     .transform(on_dates("sold", dates)))
    lines = _union(parts).join(items, F.col("item") == F.col("i_item_sk"))
    return (lines.groupBy("i_brand_id", "i_brand", hour_of(F.col("time")).alias("hour"),
                          minute_of(F.col("time")).alias("minute"))
            .agg(F.sum("price").cast("decimal(27,2)").alias("ext_price"))
            .select(F.col("i_brand_id").alias("brand_id"), F.col("i_brand").alias("brand"), "hour", "minute",
                    "ext_price")
            .orderBy(F.col("ext_price").desc(), "brand_id", "brand", "hour", "minute"))


@analysis
def balanced_items(wh, date=datetime.date(1998, 2, 19)):
    """Items whose store, catalog and web revenue in one week are pairwise
    within 10%, each shown as a percentage of their mean."""
    week = wh.dim("date_dim").where(F.col("d_date") == F.lit(date)).select("d_week_seq")
    days = wh.dim("date_dim").join(F.broadcast(week), "d_week_seq", "left_semi").select("d_date_sk")
    items = wh.dim("item").select("i_item_sk", "i_item_id")
    revs = {}
    for channel in SALES:
        revs[channel] = (_lines(wh, channel, sold="sold_date_sk", item="item_sk", price="ext_sales_price")
                         .transform(on_dates("sold", days))
                         .join(items, F.col("item") == F.col("i_item_sk"))
                         .groupBy("i_item_id").agg(F.sum("price").alias(f"{channel[0]}s_item_rev")))
    both = revs["store"].join(revs["catalog"], "i_item_id").join(revs["web"], "i_item_id")
    cols = ["ss_item_rev", "cs_item_rev", "ws_item_rev"]
    cond = F.lit(True)
    for a in cols:
        for b in cols:
            if a != b:
                cond = cond & F.col(a).between(F.lit(Decimal("0.9")) * F.col(b), F.lit(Decimal("1.1")) * F.col(b))
    average = (F.col("ss_item_rev") + F.col("cs_item_rev") + F.col("ws_item_rev")).cast("double") / 3
    out = both.where(cond).withColumn("average", average)
    return (out.select(F.col("i_item_id").alias("item_id"),
                       *[c for col in cols for c in (F.col(col),
                                                     (F.col(col).cast("double") / F.col("average") * 100)
                                                     .alias(col[:2] + "_dev"))],
                       "average")
            .orderBy("item_id", "ss_item_rev").limit(100))


def _cross_channel_base(wh, year):
    """Product triples sold in all three channels over three years, the item
    keys carrying them, and the average line value over those years.

    Each channel's lines are read once and summed per item key (value sum,
    value count); the triples come from joining those few rows to the
    product table, and the average from all of them, so lines whose item
    key has no product row still count in it."""
    years = wh.dim("date_dim").where(F.col("d_year").between(year, year + 2)).select("d_date_sk")
    items = wh.dim("item").select("i_item_sk", "i_brand_id", "i_class_id", "i_category_id")
    per_item = []
    for n, channel in enumerate(SALES):
        per_item.append(_lines(wh, channel, sold="sold_date_sk", item="item_sk", qty="quantity", lp="list_price")
                        .transform(on_dates("sold", years, "left_semi"))
                        .groupBy("item")
                        .agg(F.sum(F.col("qty") * F.col("lp")).alias("value_sum"),
                             F.count(F.col("qty") * F.col("lp")).alias("value_cnt"))
                        .withColumn("tag", F.lit(n)))
    # At most one row per product and channel: written once to the shared
    # checkpoint folder, so both uses below read it instead of the facts.
    checkpoint_root(wh.spark)
    sold = _union(per_item).checkpoint(eager=True)
    # NULL-safe grouping, as INTERSECT compares NULLs equal.
    common = (sold.join(items, F.col("item") == F.col("i_item_sk"))
              .groupBy("i_brand_id", "i_class_id", "i_category_id")
              .agg(F.count_distinct("tag").alias("channels")).where(F.col("channels") == 3)
              .select(F.col("i_brand_id").alias("b"), F.col("i_class_id").alias("c"),
                      F.col("i_category_id").alias("k")))
    cross_items = items.join(F.broadcast(common), (F.col("i_brand_id") == F.col("b"))
                             & (F.col("i_class_id") == F.col("c")) & (F.col("i_category_id") == F.col("k")),
                             "left_semi").select("i_item_sk")
    avg_value = sold.agg(F.sum("value_sum") / F.sum("value_cnt")).scalar()
    return cross_items, avg_value


@analysis
def cross_channel_rollup(wh, year=1998, month=11):
    """November sales by channel and product group, for groups sold in all
    three channels over three years and above the average line value,
    with rollup subtotals."""
    cross_items, avg_value = _cross_channel_base(wh, year)
    dates = (wh.dim("date_dim").where((F.col("d_year") == year + 2) & (F.col("d_moy") == month))
             .select("d_date_sk"))
    items = wh.dim("item").select("i_item_sk", "i_brand_id", "i_class_id", "i_category_id")
    parts = []
    for channel in SALES:
        parts.append(_lines(wh, channel, sold="sold_date_sk", item="item_sk", qty="quantity", lp="list_price")
                     .transform(on_dates("sold", dates))
                     .join(cross_items, F.col("item") == F.col("i_item_sk"), "left_semi")
                     .join(items, F.col("item") == F.col("i_item_sk"))
                     .groupBy("i_brand_id", "i_class_id", "i_category_id")
                     .agg(F.sum(F.col("qty") * F.col("lp")).alias("sales"),
                          F.count(F.lit(1)).alias("number_sales"))
                     .where(F.col("sales") > avg_value)
                     .withColumn("channel", F.lit(channel)))
    rolled = (_union(parts).rollup("channel", "i_brand_id", "i_class_id", "i_category_id")
              .agg(F.sum("sales").alias("sales"), F.sum("number_sales").alias("number_sales")))
    return (rolled.select("channel", F.col("i_brand_id").alias("brand_id"), F.col("i_class_id").alias("class_id"),
                          F.col("i_category_id").alias("category_id"), "sales", "number_sales")
            .orderBy("channel", "brand_id", "class_id", "category_id").limit(100))


@analysis
def channel_overlap(wh, month_seq=1212):
    """Counts of customer-item pairs bought in a year only in store, only by
    catalog, and in both; one row."""
    dates = wh.dim("date_dim").where(F.col("d_month_seq").between(month_seq, month_seq + 11)).select("d_date_sk")
    parts = []
    for channel in ("store", "catalog"):
        parts.append(_lines(wh, channel, sold="sold_date_sk", customer="customer", item="item_sk")
                     .where(F.col("customer").isNotNull())
                     .transform(on_dates("sold", dates))
                     .select("customer", "item", F.lit(channel == "store").alias("in_store"),
                             F.lit(channel == "catalog").alias("in_catalog")))
    pairs = (_union(parts).groupBy("customer", "item")
             .agg(F.max("in_store").alias("s"), F.max("in_catalog").alias("c")))
    return pairs.agg(F.count(F.when(F.col("s") & ~F.col("c"), 1)).alias("store_only"),
                     F.count(F.when(~F.col("s") & F.col("c"), 1)).alias("catalog_only"),
                     F.count(F.when(F.col("s") & F.col("c"), 1)).alias("store_and_catalog"))


def _name_date_triples(wh, month_seq):
    """Distinct (last name, first name, date) per channel, tagged by channel.

    Lines are reduced to distinct (customer, date) pairs before the join to
    the customer table, so a heavy customer reaches that join once per day.
    """
    dates = (wh.dim("date_dim").where(F.col("d_month_seq").between(month_seq, month_seq + 11))
             .select("d_date_sk", "d_date"))
    people = wh.customer_dim.select("c_customer_sk", "c_last_name", "c_first_name")
    parts = []
    for channel in SALES:
        parts.append(_lines(wh, channel, sold="sold_date_sk", customer="customer")
                     .transform(on_dates("sold", dates))
                     .select("customer", "d_date").distinct()
                     .join(people, F.col("customer") == F.col("c_customer_sk"))
                     .select("c_last_name", "c_first_name", "d_date", F.lit(channel).alias("channel")))
    return (_union(parts).groupBy("c_last_name", "c_first_name", "d_date")
            .agg(F.max(F.col("channel") == "store").alias("s"), F.max(F.col("channel") == "catalog").alias("c"),
                 F.max(F.col("channel") == "web").alias("w")))


@analysis
def all_channel_customers(wh, month_seq=1212):
    """Number of distinct (last name, first name, date) triples of customers
    who bought in store, by catalog and on the web on that date; one row."""
    triples = _name_date_triples(wh, month_seq)
    return triples.agg(F.count(F.when(F.col("s") & F.col("c") & F.col("w"), 1)).alias("cnt"))


@analysis
def store_only_customers(wh, month_seq=1212):
    """Number of distinct (last name, first name, date) triples seen in store
    sales but in neither catalog nor web sales; one row."""
    triples = _name_date_triples(wh, month_seq)
    return triples.agg(F.count(F.when(F.col("s") & ~F.col("c") & ~F.col("w"), 1)).alias("cnt"))


@analysis
def hot_customer_share(wh, top=10):
    """Share of each channel's lines and revenue taken by its ``top`` largest
    customers, showing key skew before joins.

    Per-customer counts come from a partially aggregated group-by; the top
    ``top`` per channel come from the salted exact top-k, so the heavy
    customers never sit in one window task with all others.
    """
    per_customer = []
    totals = []
    for channel in SALES:
        lines = _lines(wh, channel, customer="customer", price="ext_sales_price")
        counts = (lines.groupBy("customer").agg(F.count(F.lit(1)).alias("lines"),
                                                F.sum("price").alias("revenue"))
                  .withColumn("channel", F.lit(channel)))
        per_customer.append(counts)
    counts = _union(per_customer)
    totals = counts.groupBy("channel").agg(F.sum("lines").alias("all_lines"))
    top_rows = top_k_per_group(counts.where(F.col("customer").isNotNull()), ["channel"],
                               [F.col("lines").desc(), F.col("customer").asc()], top, rank_col="rnk")
    return (top_rows.join(totals, "channel")
            .select("channel", F.col("rnk").cast("int").alias("rnk"), F.col("customer").alias("customer_sk"),
                    "lines", (F.col("lines") / F.col("all_lines")).alias("line_share"), "revenue")
            .orderBy("channel", "rnk"))


HOT_CUSTOMER_SHARE_SQL = """
WITH c AS (
  SELECT 'store' AS channel, ss_customer_sk AS customer_sk, count(*) AS lines, sum(ss_ext_sales_price) AS revenue
  FROM store_sales GROUP BY ss_customer_sk
  UNION ALL
  SELECT 'catalog', cs_bill_customer_sk, count(*), sum(cs_ext_sales_price) FROM catalog_sales
  GROUP BY cs_bill_customer_sk
  UNION ALL
  SELECT 'web', ws_bill_customer_sk, count(*), sum(ws_ext_sales_price) FROM web_sales GROUP BY ws_bill_customer_sk),
t AS (SELECT channel, sum(lines) AS all_lines FROM c GROUP BY channel),
r AS (SELECT c.*, row_number() OVER (PARTITION BY channel ORDER BY lines DESC, customer_sk ASC) AS rnk
      FROM c WHERE customer_sk IS NOT NULL)
SELECT r.channel, rnk::INTEGER AS rnk, customer_sk, lines, lines::DOUBLE / all_lines AS line_share, revenue
FROM r JOIN t ON r.channel = t.channel
WHERE rnk <= 10
ORDER BY channel, rnk
"""


def _growth_totals(wh, channels, year, measure):
    """Per customer, one total per (channel, year) for year and year + 1."""
    dates = wh.dim("date_dim").where(F.col("d_year").isin(year, year + 1)).select("d_date_sk", "d_year")
    parts = []
    for channel in channels:
        p = CHANNELS[channel]["prefix"]
        if measure == "list_less_discount":
            value = F.col(f"{p}_ext_list_price") - F.col(f"{p}_ext_discount_amt")
        elif measure == "max_net_paid":
            value = F.col(f"{p}_net_paid")
        elif measure == "margin_with_sales":
            value = ((F.col(f"{p}_ext_list_price") - F.col(f"{p}_ext_wholesale_cost")
                      - F.col(f"{p}_ext_discount_amt")) + F.col(f"{p}_ext_sales_price")) / 2
        else:
            raise ValueError(f"unknown measure {measure!r}")
        parts.append(wh.table(SALES[channel])
                     .select(F.col(channel_col(channel, "sold_date_sk")).alias("sold"),
                             F.col(channel_col(channel, "customer")).alias("customer"),
                             F.lit(channel).alias("channel"), value.alias("value"))
                     .where(F.col("customer").isNotNull())
                     .transform(on_dates("sold", dates)))
    agg = F.max if measure == "max_net_paid" else F.sum
    totals = []
    for channel in channels:
        for y, suffix in ((year, "1"), (year + 1, "2")):
            mine = (F.col("channel") == channel) & (F.col("d_year") == y)
            totals.append(agg(F.when(mine, F.col("value"))).alias(f"{channel}{suffix}"))
    return _union(parts).groupBy("customer").agg(*totals)


def _faster(fast, slow):
    """fast2 / fast1 > slow2 / slow1 for positive first-year totals, compared
    by cross-multiplication so no division rounds."""
    return F.col(f"{fast}2") * F.col(f"{slow}1") > F.col(f"{slow}2") * F.col(f"{fast}1")


def _customer_names(wh, kept, with_email=True):
    people = wh.customer_dim.select("c_customer_sk", "c_customer_id", "c_first_name", "c_last_name",
                                    "c_email_address")
    out = (kept.join(people, F.col("customer") == F.col("c_customer_sk"))
           .select(F.col("c_customer_id").alias("customer_id"), F.col("c_first_name").alias("first_name"),
                   F.col("c_last_name").alias("last_name"),
                   (F.col("c_email_address") if with_email else F.lit(None).cast("string")).alias("email")))
    return out.orderBy("customer_id", "first_name", "last_name", "email").limit(100)


@analysis
def web_store_growth(wh, year=2001, measure="list_less_discount"):
    """Customers whose web spending grew faster than their store spending
    from one year to the next (``measure='max_net_paid'`` compares the
    largest single net payment instead)."""
    t = _growth_totals(wh, ["store", "web"], year, measure)
    kept = t.where((F.col("store1") > 0) & (F.col("web1") > 0) & F.col("store2").isNotNull()
                   & F.col("web2").isNotNull() & _faster("web", "store"))
    return _customer_names(wh, kept, with_email=measure != "max_net_paid")


@analysis
def catalog_growth(wh, year=2001):
    """Customers whose catalog spending grew faster than both their store
    and their web spending from one year to the next."""
    t = _growth_totals(wh, ["store", "catalog", "web"], year, "margin_with_sales")
    kept = t.where((F.col("store1") > 0) & (F.col("catalog1") > 0) & (F.col("web1") > 0)
                   & F.col("store2").isNotNull() & F.col("catalog2").isNotNull() & F.col("web2").isNotNull()
                   & _faster("catalog", "store") & _faster("catalog", "web"))
    return _customer_names(wh, kept)


def _week_days(wh, year, month, day):
    """Calendar days of the week holding (year, month, day)."""
    dd = wh.dim("date_dim")
    week = dd.where((F.col("d_year") == year) & (F.col("d_moy") == month) & (F.col("d_dom") == day)) \
        .select("d_week_seq")
    return dd.join(F.broadcast(week), "d_week_seq", "left_semi").select("d_date_sk")


@analysis
def cross_channel_yoy(wh, year=1998, month=12, day=16):
    """Store sales of product groups sold in all three channels over three
    years and above the average line value, in the week of (year + 1,
    month, day) beside the same week of ``year``."""
    cross_items, avg_value = _cross_channel_base(wh, year)
    items = wh.dim("item").select("i_item_sk", "i_brand_id", "i_class_id", "i_category_id")

    def week_sales(days, prefix):
        return (wh.store_sales.select("ss_sold_date_sk", "ss_item_sk", "ss_quantity", "ss_list_price")
                .transform(on_dates("ss_sold_date_sk", days, "left_semi"))
                .join(cross_items, F.col("ss_item_sk") == F.col("i_item_sk"), "left_semi")
                .join(items, F.col("ss_item_sk") == F.col("i_item_sk"))
                .groupBy("i_brand_id", "i_class_id", "i_category_id")
                .agg(F.sum(F.col("ss_quantity") * F.col("ss_list_price")).alias("sales"),
                     F.count(F.lit(1)).alias("number_sales"))
                .where(F.col("sales") > avg_value)
                .select(F.lit("store").alias(f"{prefix}_channel"), F.col("i_brand_id").alias(f"{prefix}_brand"),
                        F.col("i_class_id").alias(f"{prefix}_class"), F.col("i_category_id").alias(f"{prefix}_category"),
                        F.col("sales").alias(f"{prefix}_sales"), F.col("number_sales").alias(f"{prefix}_number_sales")))

    this_year = week_sales(_week_days(wh, year + 1, month, day), "ty")
    last_year = week_sales(_week_days(wh, year, month, day), "ly")
    return (this_year.join(last_year, (F.col("ty_brand") == F.col("ly_brand")) & (F.col("ty_class") == F.col("ly_class"))
                           & (F.col("ty_category") == F.col("ly_category")))
            .orderBy("ty_channel", "ty_brand", "ty_class", "ty_category").limit(100))
