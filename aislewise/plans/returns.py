"""Returns: heavy returners, return lags, net sales after returns, return and
re-purchase chains, split shipments.

Averages "over the same store / state" are computed as a grouped aggregate
joined back (the parent set is small), not as a window holding every
customer of a store in one task.  Chains of sale -> return -> catalog
re-purchase are combined from per-(customer, item) aggregates of each side,
so a customer with many lines never expands into all pairs of lines.
"""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from aislewise.functions.columns import versus_average
from aislewise.functions import ratio
from aislewise.operators.dates import on_dates
from aislewise.operators.persons import any_of, in_person_band, persons_in_bands
from aislewise.sources.warehouse import analysis


@analysis
def high_store_returners(wh, year=2000, state="TN", factor=1.2):
    """Customers whose yearly return fees at a store exceed ``factor`` times
    that store's average per-customer fees, for stores in one state."""
    dates = wh.dim("date_dim").where(F.col("d_year") == year).select("d_date_sk")
    totals = (wh.store_returns.select("sr_returned_date_sk", "sr_customer_sk", "sr_store_sk", "sr_fee")
              .transform(on_dates("sr_returned_date_sk", dates))
              .groupBy("sr_customer_sk", "sr_store_sk").agg(F.sum("sr_fee").alias("total")))
    store_avg = (totals.where(F.col("sr_store_sk").isNotNull()).groupBy("sr_store_sk")
                 .agg(F.sum("total").alias("all"), F.count("total").alias("n")))
    kept = (totals.join(store_avg, "sr_store_sk")
            .where(versus_average(F.col("total"), factor, F.col("all"), F.col("n")) > 0))
    stores = wh.dim("store").where(F.col("s_state") == state).select("s_store_sk")
    people = wh.customer_dim.select("c_customer_sk", "c_customer_id")
    return (kept.join(stores, F.col("sr_store_sk") == F.col("s_store_sk"), "left_semi")
            .join(people, F.col("sr_customer_sk") == F.col("c_customer_sk"))
            .select(F.col("c_customer_id").alias("customer_id"))
            .orderBy("customer_id").limit(100))


def above_state_average(wh, returns, prefix, amount, year, factor):
    """Each returning customer's total ``amount`` of one year's ``returns``
    per address state, where it exceeds ``factor`` times the state's average."""
    customer, address = f"{prefix}_returning_customer_sk", f"{prefix}_returning_addr_sk"
    dates = wh.dim("date_dim").where(F.col("d_year") == year).select("d_date_sk")
    addresses = wh.customer_address.select("ca_address_sk", "ca_state")
    per_addr = (wh.table(returns).select(f"{prefix}_returned_date_sk", customer, address, amount)
                .transform(on_dates(f"{prefix}_returned_date_sk", dates))
                .groupBy(customer, address).agg(F.sum(amount).alias("amt"), F.count(amount).alias("n")))
    totals = (per_addr.join(addresses, F.col(address) == F.col("ca_address_sk"))
              .groupBy(customer, "ca_state")
              .agg(F.when(F.sum("n") > 0, F.sum("amt")).alias("total_return")))
    state_avg = (totals.where(F.col("ca_state").isNotNull()).groupBy("ca_state")
                 .agg(F.sum("total_return").alias("all"), F.count("total_return").alias("n")))
    return (totals.join(state_avg, "ca_state")
            .where(versus_average(F.col("total_return"), factor, F.col("all"), F.col("n")) > 0)
            .select(customer, "total_return"))


@analysis
def high_web_returners(wh, year=2002, state="IL", factor=1.2):
    """Customers in one state whose yearly web returns exceed ``factor``
    times the average of returners from the same address state."""
    kept = above_state_average(wh, "web_returns", "wr", "wr_return_amt", year, factor)
    people = wh.customer_dim
    current = wh.customer_address.where(F.col("ca_state") == state).select(F.col("ca_address_sk").alias("cur"))
    out = (kept.join(people, F.col("wr_returning_customer_sk") == F.col("c_customer_sk"))
           .join(current, F.col("c_current_addr_sk") == F.col("cur"), "left_semi")
           .select(F.col("c_customer_id").alias("customer_id"), F.col("c_salutation").alias("salutation"),
                   F.col("c_first_name").alias("first_name"), F.col("c_last_name").alias("last_name"),
                   F.col("c_preferred_cust_flag").alias("preferred_flag"),
                   F.col("c_birth_day").alias("birth_day"), F.col("c_birth_month").alias("birth_month"),
                   F.col("c_birth_year").alias("birth_year"), F.col("c_birth_country").alias("birth_country"),
                   F.col("c_login").alias("login"), F.col("c_email_address").alias("email"),
                   F.col("c_last_review_date_sk").alias("last_review_date_sk"),
                   F.col("total_return").cast("decimal(17,2)").alias("total_return")))
    return out.orderBy(*out.columns).limit(100)


STORE_ADDRESS = ["s_store_name", "s_company_id", "s_street_number", "s_street_name", "s_street_type",
                 "s_suite_number", "s_city", "s_county", "s_state", "s_zip"]
LAG_BUCKETS = [("d30", None, 30), ("d31_60", 31, 60), ("d61_90", 61, 90), ("d91_120", 91, 120),
               ("d120_plus", 121, None)]


def _bucket_counts(lag):
    cols = []
    for name, lo, hi in LAG_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lag >= lo)
        if hi is not None:
            cond = cond & (lag <= hi)
        cols.append(F.count(F.when(lag.isNotNull() & cond, 1)).alias(name))
    return cols


@analysis
def return_lag_buckets(wh, year=2000, month=9):
    """Per store, one month's returns counted by days between sale and
    return: up to 30, 31-60, 61-90, 91-120 and over 120."""
    month_days = (wh.dim("date_dim").where((F.col("d_year") == year) & (F.col("d_moy") == month))
                  .select("d_date_sk"))
    returns = (wh.store_returns.select("sr_returned_date_sk", "sr_ticket_number", "sr_item_sk", "sr_customer_sk")
               .transform(on_dates("sr_returned_date_sk", month_days)).drop("d_date_sk"))
    all_days = wh.dim("date_dim").select("d_date_sk")
    sales = (wh.store_sales.select("ss_ticket_number", "ss_item_sk", "ss_customer_sk", "ss_sold_date_sk",
                                   "ss_store_sk")
             .transform(on_dates("ss_sold_date_sk", all_days, "left_semi")))
    pairs = (sales.join(returns, (F.col("ss_ticket_number") == F.col("sr_ticket_number"))
                        & (F.col("ss_item_sk") == F.col("sr_item_sk"))
                        & (F.col("ss_customer_sk") == F.col("sr_customer_sk")))
             .join(wh.dim("store").select("s_store_sk", *STORE_ADDRESS), F.col("ss_store_sk") == F.col("s_store_sk")))
    lag = F.col("sr_returned_date_sk") - F.col("ss_sold_date_sk")
    out = pairs.groupBy(*STORE_ADDRESS).agg(*_bucket_counts(lag))
    out = out.select(*[F.col(c).alias(c[2:]) for c in STORE_ADDRESS], *[b[0] for b in LAG_BUCKETS])
    return out.orderBy(*[c[2:] for c in STORE_ADDRESS]).limit(100)


@analysis
def net_sales_by_reason(wh, reason_sk=1):
    """Per customer, store sales net of returned quantity, over lines
    returned for one reason, lowest first."""
    returns = (wh.store_returns.where(F.col("sr_reason_sk") == reason_sk)
               .select("sr_item_sk", "sr_ticket_number", "sr_return_quantity"))
    pairs = (wh.store_sales.select("ss_item_sk", "ss_ticket_number", "ss_customer_sk", "ss_quantity",
                                   "ss_sales_price")
             .join(returns, (F.col("ss_item_sk") == F.col("sr_item_sk"))
                   & (F.col("ss_ticket_number") == F.col("sr_ticket_number"))))
    act = F.when(F.col("sr_return_quantity").isNotNull(),
                 (F.col("ss_quantity") - F.col("sr_return_quantity")) * F.col("ss_sales_price")) \
        .otherwise(F.col("ss_quantity") * F.col("ss_sales_price"))
    return (pairs.groupBy("ss_customer_sk").agg(F.sum(act).alias("sumsales"))
            .select(F.col("ss_customer_sk").alias("customer_sk"), "sumsales")
            .orderBy("sumsales", "customer_sk").limit(100))


def _chains(wh, sold_days, return_days, catalog_days, group_cols, left_measures, right_measures,
            squares=False):
    """Aggregate sale -> return -> catalog re-purchase chains per group.

    Left side: store lines sold on ``sold_days`` joined to their return
    (same ticket, item and customer) on ``return_days``; right side: catalog
    lines on ``catalog_days`` by bill customer and item.  Every (left row,
    right row) combination with equal (customer, item) counts.  Each side is
    aggregated per (customer, item) first and the sums are combined by
    multiplying with the other side's row count.

    ``left_measures`` / ``right_measures`` map an output prefix to a column;
    the result has, per group, ``<p>_cnt`` and ``<p>_sum`` (count of non-null
    values and their sum over all combinations) and, with ``squares`` (for
    integer measures), ``<p>_sq``, the sum of squares.
    """
    sales = (wh.store_sales.transform(on_dates("ss_sold_date_sk", sold_days, "left_semi"))
             .where(F.col("ss_customer_sk").isNotNull()))
    returns = wh.store_returns.transform(on_dates("sr_returned_date_sk", return_days, "left_semi"))
    left = (sales.join(returns, (F.col("ss_ticket_number") == F.col("sr_ticket_number"))
                       & (F.col("ss_item_sk") == F.col("sr_item_sk"))
                       & (F.col("ss_customer_sk") == F.col("sr_customer_sk")))
            .join(wh.dim("store"), F.col("ss_store_sk") == F.col("s_store_sk"))
            .join(wh.dim("item"), F.col("ss_item_sk") == F.col("i_item_sk")))

    kinds = ("cnt", "sum", "sq") if squares else ("cnt", "sum")

    def stats(prefix, col):
        out = [F.count(col).alias(f"{prefix}_cnt"), F.sum(col).alias(f"{prefix}_sum")]
        if squares:
            v = F.col(col).cast("bigint")
            out.append(F.sum(v * v).alias(f"{prefix}_sq"))
        return out

    left_agg = (left.groupBy(F.col("sr_customer_sk").alias("cust"), F.col("sr_item_sk").alias("item"), *group_cols)
                .agg(F.count(F.lit(1)).alias("n_left"),
                     *[c for p, col in left_measures.items() for c in stats(p, col)]))
    right_agg = (wh.catalog_sales.transform(on_dates("cs_sold_date_sk", catalog_days, "left_semi"))
                 .groupBy(F.col("cs_bill_customer_sk").alias("cust"), F.col("cs_item_sk").alias("item"))
                 .agg(F.count(F.lit(1)).alias("n_right"),
                      *[c for p, col in right_measures.items() for c in stats(p, col)]))
    joined = left_agg.join(right_agg, ["cust", "item"])
    combined = []
    for p in left_measures:
        for s in kinds:
            combined.append(F.sum(F.col(f"{p}_{s}") * F.col("n_right")).alias(f"{p}_{s}"))
    for p in right_measures:
        for s in kinds:
            combined.append(F.sum(F.col(f"{p}_{s}") * F.col("n_left")).alias(f"{p}_{s}"))
    return joined.groupBy(*group_cols).agg(*combined)


def _moments(p):
    """count, mean, sample stdev and stdev / mean from count, sum, sum of squares."""
    n = F.col(f"{p}_cnt")
    s = F.col(f"{p}_sum").cast("double")
    var_num = (F.col(f"{p}_cnt").cast("decimal(38,0)") * F.col(f"{p}_sq").cast("decimal(38,0)")
               - F.col(f"{p}_sum").cast("decimal(38,0)") * F.col(f"{p}_sum").cast("decimal(38,0)"))
    mean = F.when(n > 0, s / n)
    stdev = F.when(n > 1, F.sqrt(F.greatest(var_num.cast("double"), F.lit(0.0)) / (n * (n - 1))))
    return [n.cast("bigint").alias(f"{p}_cnt"), mean.alias(f"{p}_avg"), stdev.alias(f"{p}_stdev"),
            ratio(stdev, mean).alias(f"{p}_cov")]


@analysis
def return_repurchase_stats(wh, sold_quarter="1998Q1", later_quarters=("1998Q1", "1998Q2", "1998Q3")):
    """Count, mean, deviation and variation of quantities sold in store,
    returned, and re-bought by catalog, per item and store state."""
    dd = wh.dim("date_dim")
    sold = dd.where(F.col("d_quarter_name") == sold_quarter).select("d_date_sk")
    later = dd.where(F.col("d_quarter_name").isin(list(later_quarters))).select("d_date_sk")
    group = ["i_item_id", "i_item_desc", "s_state"]
    agg = _chains(wh, sold, later, later, group, {"ss": "ss_quantity", "sr": "sr_return_quantity"},
                  {"cs": "cs_quantity"}, squares=True)
    out = agg.select(F.col("i_item_id").alias("item_id"), F.col("i_item_desc").alias("item_desc"),
                     F.col("s_state").alias("state"), *_moments("ss"), *_moments("sr"), *_moments("cs"))
    return out.orderBy("item_id", "item_desc", "state").limit(100)


@analysis
def return_repurchase_totals(wh, year=2000, sold_month=4, window_months=(4, 10), catalog_years=None,
                             measure="profit"):
    """Store profit, return loss and catalog profit per item and store for
    items sold in one month, returned and re-bought by catalog within set
    months (``measure='quantity'`` sums quantities instead; ``catalog_years``
    widens the catalog window to whole years)."""
    dd = wh.dim("date_dim")
    sold = dd.where((F.col("d_year") == year) & (F.col("d_moy") == sold_month)).select("d_date_sk")
    window = (dd.where((F.col("d_year") == year) & F.col("d_moy").between(*window_months))
              .select("d_date_sk"))
    catalog_days = window if catalog_years is None else dd.where(F.col("d_year").isin(list(catalog_years)))
    if measure == "profit":
        left = {"a": "ss_net_profit", "b": "sr_net_loss"}
        right = {"c": "cs_net_profit"}
        names = ["store_sales_profit", "store_returns_loss", "catalog_sales_profit"]
    else:
        left = {"a": "ss_quantity", "b": "sr_return_quantity"}
        right = {"c": "cs_quantity"}
        names = ["store_sales_quantity", "store_returns_quantity", "catalog_sales_quantity"]
    group = ["i_item_id", "i_item_desc", "s_store_id", "s_store_name"]
    agg = _chains(wh, sold, window, catalog_days.select("d_date_sk"), group, left, right)
    target = "decimal(17,2)" if measure == "profit" else "bigint"
    sums = [F.when(F.col(f"{p}_cnt") > 0, F.col(f"{p}_sum")).cast(target).alias(name)
            for p, name in zip(["a", "b", "c"], names)]
    out = agg.select(F.col("i_item_id").alias("item_id"), F.col("i_item_desc").alias("item_desc"),
                     F.col("s_store_id").alias("store_id"), F.col("s_store_name").alias("store_name"), *sums)
    return out.orderBy("item_id", "item_desc", "store_id", "store_name").limit(100)


@analysis
def returned_color_spend(wh, market_id=7, color="orchid", share=0.05):
    """Spend on returned items of one colour per customer and store in one
    market, above ``share`` of the average across all colours.  All rows."""
    group = ["c_last_name", "c_first_name", "s_store_name", "ca_state", "s_state", "i_color", "i_current_price",
             "i_manager_id", "i_units", "i_size"]
    stores = wh.dim("store").where(F.col("s_market_id") == market_id).select(
        "s_store_sk", "s_store_name", "s_state", "s_zip")
    lines = (wh.store_sales.select("ss_ticket_number", "ss_item_sk", "ss_customer_sk", "ss_store_sk",
                                   "ss_sales_price")
             .join(stores, F.col("ss_store_sk") == F.col("s_store_sk"))
             .join(wh.store_returns.select("sr_ticket_number", "sr_item_sk"),
                   (F.col("ss_ticket_number") == F.col("sr_ticket_number"))
                   & (F.col("ss_item_sk") == F.col("sr_item_sk"))))
    per_customer = lines.groupBy("ss_customer_sk", "ss_item_sk", "s_store_name", "s_state", "s_zip").agg(
        F.sum("ss_sales_price").alias("paid"), F.count("ss_sales_price").alias("n"))
    people = wh.customer_dim.select("c_customer_sk", "c_current_addr_sk", "c_last_name", "c_first_name",
                                    "c_birth_country")
    addresses = wh.customer_address.select("ca_address_sk", "ca_state", "ca_zip", "ca_country")
    items = wh.dim("item").select("i_item_sk", "i_color", "i_current_price", "i_manager_id", "i_units", "i_size")
    groups = (per_customer.join(people, F.col("ss_customer_sk") == F.col("c_customer_sk"))
              .join(addresses, F.col("c_current_addr_sk") == F.col("ca_address_sk"))
              .join(items, F.col("ss_item_sk") == F.col("i_item_sk"))
              .where((F.col("s_zip") == F.col("ca_zip")) & (F.col("c_birth_country") != F.upper("ca_country")))
              .groupBy(*group).agg(F.when(F.sum("n") > 0, F.sum("paid")).alias("netpaid")))
    total, count = (groups.agg(f("netpaid")).scalar() for f in (F.sum, F.count))
    return (groups.where(F.col("i_color") == color)
            .groupBy("c_last_name", "c_first_name", "s_store_name").agg(F.sum("netpaid").alias("paid"))
            .where(versus_average(F.col("paid"), share, total, count) > 0)
            .select(F.col("c_last_name").alias("last_name"), F.col("c_first_name").alias("first_name"),
                    F.col("s_store_name").alias("store_name"), F.col("paid").cast("decimal(27,2)").alias("paid"))
            .orderBy("last_name", "first_name", "store_name"))


def split_orders(wh, table, order, warehouse):
    """Orders with lines from at least two different (non-null) warehouses:
    one aggregate per order instead of a self-join of the order's lines."""
    return (wh.table(table).where(F.col(warehouse).isNotNull())
            .groupBy(order).agg(F.min(warehouse).alias("wmin"), F.max(warehouse).alias("wmax"))
            .where(F.col("wmin") != F.col("wmax")).select(order))


def _shipped_to(wh, start, days, state):
    dates = (wh.dim("date_dim").where(F.col("d_date").between(F.lit(start), F.date_add(F.lit(start), days)))
             .select("d_date_sk"))
    addresses = wh.customer_address.where(F.col("ca_state") == state).select("ca_address_sk")
    lines = (wh.web_sales.select("ws_order_number", "ws_ship_date_sk", "ws_ship_addr_sk", "ws_warehouse_sk",
                                 "ws_ext_ship_cost", "ws_net_profit")
             .transform(on_dates("ws_ship_date_sk", dates, "left_semi"))
             .join(addresses, F.col("ws_ship_addr_sk") == F.col("ca_address_sk"), "left_semi"))
    return lines


def _shipment_totals(lines):
    return lines.agg(F.count_distinct("ws_order_number").alias("order_count"),
                     F.sum("ws_ext_ship_cost").alias("total_shipping_cost"),
                     F.sum("ws_net_profit").alias("total_net_profit"))


@analysis
def web_split_shipments(wh, start=datetime.date(1999, 5, 1), days=60, state="TX"):
    """Web orders shipped to one state in a 60-day window from more than one
    warehouse and never returned: count, shipping cost and profit; one row."""
    split = split_orders(wh, "web_sales", "ws_order_number", "ws_warehouse_sk")
    returned = wh.web_returns.select(F.col("wr_order_number").alias("ws_order_number"))
    lines = (_shipped_to(wh, start, days, state).where(F.col("ws_warehouse_sk").isNotNull())
             .join(split, "ws_order_number", "left_semi")
             .join(returned, "ws_order_number", "left_anti"))
    return _shipment_totals(lines)


@analysis
def returned_split_shipments(wh, start=datetime.date(1999, 5, 1), days=60, state="TX"):
    """Multi-warehouse web orders shipped to one state in a 60-day window
    that were returned: count, shipping cost and profit; one row."""
    split = split_orders(wh, "web_sales", "ws_order_number", "ws_warehouse_sk")
    returned = wh.web_returns.select(F.col("wr_order_number").alias("ws_order_number"))
    lines = (_shipped_to(wh, start, days, state)
             .join(split, "ws_order_number", "left_semi")
             .join(returned, "ws_order_number", "left_semi"))
    return _shipment_totals(lines)


# Dates whose weeks the return balance report covers.
BALANCE_DATES = (datetime.date(1998, 1, 2), datetime.date(1998, 10, 15), datetime.date(1998, 11, 10))


@analysis
def return_balance(wh, dates=BALANCE_DATES):
    """Returned quantity per product in the store, catalog and web channels
    over the weeks holding the given dates, each with its share of the
    product's returns (quantity / total / 3 x 100) and the mean, for products
    returned in all three."""
    dd = wh.dim("date_dim")
    weeks = dd.where(F.col("d_date").isin([F.lit(d) for d in dates])).select("d_week_seq")
    days = dd.join(F.broadcast(weeks), "d_week_seq", "left_semi").select("d_date_sk")
    items = wh.dim("item").select("i_item_sk", "i_item_id")

    def per_item(returns, date_col, item_col, qty_col, name):
        return (returns.select(date_col, item_col, qty_col)
                .transform(on_dates(date_col, days, "left_semi"))
                .join(items, F.col(item_col) == F.col("i_item_sk"))
                .groupBy("i_item_id").agg(F.sum(qty_col).alias(name)))

    sr = per_item(wh.store_returns, "sr_returned_date_sk", "sr_item_sk", "sr_return_quantity", "sr_item_qty")
    cr = per_item(wh.catalog_returns, "cr_returned_date_sk", "cr_item_sk", "cr_return_quantity", "cr_item_qty")
    wr = per_item(wh.web_returns, "wr_returned_date_sk", "wr_item_sk", "wr_return_quantity", "wr_item_qty")
    total = (F.col("sr_item_qty") + F.col("cr_item_qty") + F.col("wr_item_qty")).cast("double")
    return (sr.join(cr, "i_item_id").join(wr, "i_item_id")
            .select(F.col("i_item_id").alias("item_id"), "sr_item_qty",
                    (F.col("sr_item_qty") / total / 3 * 100).alias("sr_dev"), "cr_item_qty",
                    (F.col("cr_item_qty") / total / 3 * 100).alias("cr_dev"), "wr_item_qty",
                    (F.col("wr_item_qty") / total / 3 * 100).alias("wr_dev"), (total / 3).alias("average"))
            .orderBy("item_id", "sr_item_qty").limit(100))


# Bands of the web return reasons report: (marital status and education of
# both persons, sales price range).
REASON_PERSON_BANDS = [("M", "Advanced Degree", (100, 150)), ("S", "College", (50, 100)), ("W", "2 yr Degree", (150, 200))]
# Refund address bands: (states, net profit range).
REASON_ADDRESS_BANDS = [(("IN", "OH", "NJ"), (100, 200)), (("WI", "CT", "KY"), (150, 300)),
                        (("LA", "IA", "AR"), (50, 250))]


@analysis
def web_return_reasons(wh, year=2000, person_bands=REASON_PERSON_BANDS, address_bands=REASON_ADDRESS_BANDS,
                       country="United States"):
    """Average quantity, refund and fee per return reason for web returns of
    one year's sales where the refunded and the returning person have the same
    marital status and education, in bands of these and price, and of state
    and profit."""
    dates = wh.dim("date_dim").where(F.col("d_year") == year).select("d_date_sk")
    refunded = persons_in_bands(wh, person_bands)
    returning = refunded.select(*[F.col(c).alias(f"{c}_2") for c in refunded.columns])
    addresses = (wh.customer_address.where(F.col("ca_country") == country)
                 .select("ca_address_sk", "ca_state"))
    # Few returns have two persons of one band, so they are found before the
    # join to the sales.
    returns = (wh.web_returns.select("wr_item_sk", "wr_order_number", "wr_refunded_cdemo_sk", "wr_returning_cdemo_sk",
                                     "wr_refunded_addr_sk", "wr_reason_sk", "wr_refunded_cash", "wr_fee")
               .join(refunded, F.col("wr_refunded_cdemo_sk") == F.col("cd_demo_sk"))
               .join(F.broadcast(returning), (F.col("wr_returning_cdemo_sk") == F.col("cd_demo_sk_2"))
                     & (F.col("cd_marital_status") == F.col("cd_marital_status_2"))
                     & (F.col("cd_education_status") == F.col("cd_education_status_2")))
               .join(addresses, F.col("wr_refunded_addr_sk") == F.col("ca_address_sk")))
    sales = (wh.web_sales.select("ws_sold_date_sk", "ws_item_sk", "ws_order_number", "ws_quantity",
                                 "ws_sales_price", "ws_net_profit")
             .transform(on_dates("ws_sold_date_sk", dates, "left_semi")))
    pairs = sales.join(returns, (F.col("ws_item_sk") == F.col("wr_item_sk"))
                       & (F.col("ws_order_number") == F.col("wr_order_number")))
    return (pairs.where(any_of(in_person_band(band, "ws_sales_price") for band in person_bands))
            .where(any_of(F.col("ca_state").isin(list(states)) & F.col("ws_net_profit").between(*profit)
                          for states, profit in address_bands))
            .groupBy("wr_reason_sk")
            .agg(F.avg("ws_quantity").cast("double").alias("avg_quantity"),
                 F.avg("wr_refunded_cash").cast("double").alias("avg_refund"),
                 F.avg("wr_fee").cast("double").alias("avg_fee"))
            .select(F.col("wr_reason_sk").alias("reason_sk"), "avg_quantity", "avg_refund", "avg_fee")
            .orderBy("reason_sk", "avg_quantity", "avg_refund", "avg_fee").limit(100))
