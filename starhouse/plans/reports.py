"""Reports over the star schema: customer behaviour, product mix, trends and
monitoring.

Aggregations run as partial-then-final hash aggregates.  Windows are only used
over series bounded by the calendar (days, months, years) or over bounded
groups; per-customer ranks use the distributed numbering of
``operators.surrogate`` instead of a global window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.cleanse import fold_key
from starhouse.functions.dates import as_of_date, month_start
from starhouse.operators.joins import left_lookup
from starhouse.operators.ordered import with_neighbours
from starhouse.operators.surrogate import first_positions
from starhouse.plans.gold import Gold, gold_from
from starhouse.plans.silver import cleansed_product_columns, cleansed_sales, silver_from
from starhouse.session import checkpointed
from starhouse.sources.tables import Bronze

# Age bands by completed years at the order date (lower bound, label).
AGE_BANDS = [(0, "under 25"), (25, "25-34"), (35, "35-44"), (45, "45-54"), (55, "55-64"), (65, "65 and over")]


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part / whole)


# ----- customers ----------------------------------------------------------

def customer_sales_totals(fact: DataFrame) -> DataFrame:
    """Lifetime orders, lines, amount, quantity and first/last order date per customer key."""
    return (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.count_distinct("order_number").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales_amount").alias("sales_amount"),
            F.sum("quantity").alias("quantity"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def _customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer, order month) with each customer's first order month.

    ``distinct`` is combined map-side, so a customer with very many lines
    crosses the shuffle as at most one row per month and map task.
    """
    months = (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", month_start("order_date").alias("month"))
        .distinct()
    )
    first = Window.partitionBy("customer_key")
    return months.withColumn("first_month", F.min("month").over(first))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort still ordering n months later."""
    cm = _customer_months(fact)
    active = (
        cm.groupBy(F.col("first_month").alias("cohort_month"),
                   F.months_between("month", "first_month").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    sizes = cm.where(F.col("month") == F.col("first_month")).groupBy(F.col("first_month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def new_vs_returning_customers(fact: DataFrame) -> DataFrame:
    cm = _customer_months(fact)
    return cm.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new_customers"),
    ).withColumn("returning_customers", F.col("customers") - F.col("new_customers"))


def _competition_score(totals: DataFrame, value: str, best_high: bool, n: Column, name: str) -> DataFrame:
    """Add ``name``: 1 + floor(5 * (p - 1) / N) with p = 1 + customers strictly worse.

    p is the position of the value's first copy when values are sorted
    worst-first, found by the distributed numbering (no global window).
    """
    worst_first = F.col(value).asc() if best_high else F.col(value).desc()
    positions = first_positions(totals.select(value), [worst_first], "__p")
    worse_count = F.col("__copies_before")
    ranked = positions.select(F.col(value).alias("__v"), (F.col("__p") - 1).alias("__copies_before"))
    joined = left_lookup(totals, ranked, F.col(value), F.col("__v"))
    return joined.withColumn(name, (1 + F.floor(5 * worse_count / n)).cast("int")).drop("__v", "__copies_before")


def customer_rfm_scores(totals: DataFrame, as_of=None) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 (5 best) per customer key."""
    base = checkpointed(totals.where(F.col("last_order_date").isNotNull()).select(
        "customer_key",
        F.datediff(as_of_date(as_of), F.col("last_order_date")).alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.coalesce(F.col("sales_amount"), F.lit(0).cast("long")).alias("monetary"),
    ))
    # The base is read by three rankings and three lookups; the checkpoint in
    # the shared folder computes it once and cuts the lineage back to the fact.
    n = base.select(F.count(F.lit(1))).scalar()
    scored = _competition_score(base, "recency_days", False, n, "r_score")
    scored = _competition_score(scored, "frequency", True, n, "f_score")
    scored = _competition_score(scored, "monetary", True, n, "m_score")
    return scored.select("customer_key", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def inactive_customers(dim_customers: DataFrame, totals: DataFrame, as_of=None, days: int = 365) -> DataFrame:
    """Customers whose latest order is more than ``days`` before ``as_of``, or who never ordered."""
    ref = as_of_date(as_of)
    last = dim_customers.select("customer_id", "customer_key").join(
        totals.select("customer_key", "last_order_date"), "customer_key", "left"
    ).groupBy("customer_id").agg(F.max("last_order_date").alias("last_order_date"))
    gap = F.datediff(ref, F.col("last_order_date"))
    return last.where(F.col("last_order_date").isNull() | (gap > days)).select(
        "customer_id", "last_order_date", gap.alias("days_inactive")
    )


def top_customers_share(crm_sales_details: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customer ids holding at least ``min_share`` of all raw sales lines."""
    total = crm_sales_details.select(F.count(F.lit(1))).scalar()
    counted = crm_sales_details.where(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("sales_amount")
    )
    return counted.select("sls_cust_id", "lines", (F.col("lines") / total).alias("share"), "sales_amount").where(
        F.col("share") >= min_share
    )


# ----- products and categories -------------------------------------------

def product_cost_changes(crm_prd_info: DataFrame) -> DataFrame:
    """Cost and category change from each product version to the next.

    Versions follow each other by their start to the second, which the cleansed
    start date no longer shows.
    """
    versions = crm_prd_info.where(F.col("prd_key").isNotNull()).select(
        *cleansed_product_columns(), F.col("prd_start_dt").alias("__started"))
    order = [
        F.col("__started").asc_nulls_first(), F.col("prd_id").asc_nulls_first(),
        F.col("cat_id").asc_nulls_first(), F.col("prd_nm").asc_nulls_first(), F.col("prd_cost").asc_nulls_first(),
    ]
    prev = {
        "previous_cost": (F.col("prd_cost"), -1),
        "previous_cat": (F.col("cat_id"), -1),
        "__has_previous": (F.lit(True), -1),
    }
    v = with_neighbours(versions, fold_key("prd_key"), order, prev)
    return v.where(F.col("__has_previous")).select(
        "prd_key", "prd_id", F.col("prd_start_dt").alias("start_date"), "previous_cost", F.col("prd_cost").alias("cost"),
        (F.col("prd_cost") - F.col("previous_cost")).alias("change"),
        (~F.col("cat_id").eqNullSafe(F.col("previous_cat"))).alias("category_changed"),
    )


def version_intervals(silver_products: DataFrame) -> DataFrame:
    """Each product version with the half-open date range it is in force:
    from its start to the next version's start of the same product number.
    Of several versions starting on one day only the largest id keeps a range."""
    order = [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()]
    dated = silver_products.where(F.col("prd_key").isNotNull() & F.col("prd_start_dt").isNotNull())
    v = with_neighbours(dated, fold_key("prd_key"), order, {"__to": (F.col("prd_start_dt"), 1)})
    return v.select(
        F.col("prd_key").alias("__pk"), F.col("prd_id").alias("v_prd_id"), F.col("cat_id").alias("v_cat_id"),
        F.col("prd_cost").alias("v_prd_cost"), F.col("prd_start_dt").alias("__from"), "__to",
    ).where(F.col("__to").isNull() | (F.col("__to") > F.col("__from")))


def sales_at_order_version(silver_sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """As-of join: each order line with the product version in force on its order date.

    Versions become non-overlapping date ranges, so the as-of join is an
    equi-join on the product number plus a range condition; each line matches
    at most one version and no window runs over the (skewed) sales.
    """
    versions = version_intervals(silver_products)
    d = F.col("sls_order_dt")
    in_force = (d >= F.col("__from")) & (F.col("__to").isNull() | (d < F.col("__to")))
    joined = left_lookup(silver_sales, versions, fold_key("sls_prd_key"), fold_key("__pk"), extra=in_force)
    return joined.select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), F.col("v_prd_id").alias("prd_id"), F.col("v_cat_id").alias("cat_id"),
        F.col("v_prd_cost").alias("prd_cost"),
        (F.col("sls_sales") - F.col("sls_quantity") * F.col("v_prd_cost")).alias("margin"),
    )


def margin_by_category_month(at_version: DataFrame) -> DataFrame:
    return (
        at_version.where(F.col("order_date").isNotNull() & F.col("prd_id").isNotNull())
        .groupBy("cat_id", month_start("order_date").alias("month"))
        .agg(
            F.sum("sales_amount").alias("sales_amount"),
            F.sum(F.col("quantity") * F.col("prd_cost")).alias("cost"),
            F.sum("margin").alias("margin"),
        )
    )


def top_products_by_category(flat: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products of each category; ties at rank k are kept.

    ``rank() <= k`` is planned as a group limit before the shuffle, so each map
    task sends at most its own top candidates per category.
    """
    per_product = flat.where(F.col("product_key").isNotNull()).groupBy("category", "product_key").agg(
        F.min("product_number").alias("product_number"),
        F.coalesce(F.sum("sales_amount"), F.lit(0).cast("long")).alias("sales_amount"),
    )
    w = Window.partitionBy("category").orderBy(F.col("sales_amount").desc())
    return per_product.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k).select(
        "category", "product_key", "product_number", "sales_amount", "rank"
    )


def sales_rollup(flat: DataFrame) -> DataFrame:
    """Totals by (category, subcategory, year), (category, subcategory), (category) and overall."""
    rolled = flat.rollup("category", "subcategory", F.year("order_date").alias("order_year")).agg(
        F.sum("sales_amount").alias("sales_amount"), F.count(F.lit(1)).alias("lines"),
        F.grouping_id().alias("__gid"),
    )
    return rolled.select(
        (3 - F.bit_count(F.col("__gid"))).cast("int").alias("level"), "category", "subcategory", "order_year",
        "sales_amount", "lines",
    )


def yoy_growth_by_category(summary: DataFrame) -> DataFrame:
    cur = summary.where(F.col("order_year").isNotNull()).select("category", "order_year", "sales_amount")
    prior = cur.select(F.col("category").alias("__c"), (F.col("order_year") + 1).alias("__y"),
                       F.col("sales_amount").alias("prior_amount"))
    joined = cur.join(prior, cur["category"].eqNullSafe(prior["__c"]) & (cur["order_year"] == prior["__y"]), "left")
    return joined.select(
        "category", "order_year", "sales_amount", "prior_amount",
        F.when(F.col("prior_amount") != 0, F.col("sales_amount") / F.col("prior_amount") - 1).alias("growth"),
    )


def product_line_mix(flat: DataFrame) -> DataFrame:
    per_line = flat.where(F.col("order_date").isNotNull()).groupBy(
        F.year("order_date").alias("order_year"), "product_line"
    ).agg(F.sum("sales_amount").alias("sales_amount"))
    year_total = F.sum("sales_amount").over(Window.partitionBy("order_year"))
    return per_line.select("order_year", "product_line", "sales_amount", _share(F.col("sales_amount"), year_total).alias("share"))


def category_share_by_country(flat: DataFrame) -> DataFrame:
    per = flat.groupBy("country", "category").agg(F.sum("sales_amount").alias("sales_amount"))
    country_total = F.sum("sales_amount").over(Window.partitionBy("country"))
    return per.select("country", "category", "sales_amount", _share(F.col("sales_amount"), country_total).alias("share"))


def basket_pairs(silver_sales: DataFrame, min_orders: int = 20, max_basket: int = 1000, salts: int = 32) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` orders.

    Order lines are reduced to distinct (order, product) first (combined
    map-side).  A pair can only reach ``min_orders`` if both products do, so
    products below the threshold are dropped before pairs are formed.

    Orders with at most ``max_basket`` remaining products form their pairs by
    an equi-join on the order number (at most ``max_basket``^2/2 pairs per
    order).  Larger orders never form all their pairs when there are fewer of
    them than ``min_orders``: a qualifying pair then needs at least
    ``min_orders`` minus that number of ordinary orders, so only those
    candidate pairs are looked up in the large orders.  Otherwise the large
    orders' pairs are formed with a salted join that spreads each order over
    ``salts`` tasks.
    """
    items = checkpointed(
        silver_sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
        .select(F.col("sls_ord_num").alias("o"), F.upper(F.rtrim(F.col("sls_prd_key"))).alias("p"))
        .distinct()
    )
    # The distinct (order, product) pairs feed the order count, the product
    # counts and every join below; they are computed once.
    orders = items.select(F.count_distinct("o")).scalar()
    frequent = items.groupBy("p").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders).select("p")
    kept = items.join(frequent, "p", "left_semi")
    sizes = kept.groupBy("o").agg(F.count(F.lit(1)).alias("size"))
    sized = checkpointed(kept.join(sizes, "o"))
    small = sized.where(F.col("size") <= max_basket).select("o", "p")
    large = sized.where(F.col("size") > max_basket).select("o", "p")
    large_orders = large.select(F.count_distinct("o")).first()[0]

    def pairs_of(part: DataFrame) -> DataFrame:
        a = part.select(F.col("o"), F.col("p").alias("product_a"))
        b = part.select(F.col("o").alias("o2"), F.col("p").alias("product_b"))
        return a.join(b, (F.col("o") == F.col("o2")) & (F.col("product_a") < F.col("product_b")))

    counted = pairs_of(small).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    if large_orders and large_orders < min_orders:
        candidates = counted.where(F.col("orders") >= min_orders - large_orders)
        in_a = large.select(F.col("o"), F.col("p").alias("la"))
        in_b = large.select(F.col("o").alias("ob"), F.col("p").alias("lb"))
        hits = (
            candidates.select("product_a", "product_b")
            .join(in_a, F.col("product_a") == F.col("la"))
            .join(in_b, (F.col("o") == F.col("ob")) & (F.col("product_b") == F.col("lb")))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("extra"))
        )
        counted = candidates.join(hits, ["product_a", "product_b"], "left").select(
            "product_a", "product_b", (F.col("orders") + F.coalesce(F.col("extra"), F.lit(0))).alias("orders")
        )
    elif large_orders:
        a = large.select("o", F.col("p").alias("product_a"), F.pmod(F.xxhash64("p"), F.lit(salts)).alias("s"))
        b = large.select(F.col("o").alias("o2"), F.col("p").alias("product_b")).withColumn(
            "s2", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))
        )
        big = a.join(b, (F.col("o") == F.col("o2")) & (F.col("s") == F.col("s2")) & (F.col("product_a") < F.col("product_b")))
        big_counted = big.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
        counted = counted.unionByName(big_counted).groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders"))
    return counted.where(F.col("orders") >= min_orders).select(
        "product_a", "product_b", F.col("orders").cast("long").alias("orders"), (F.col("orders") / orders).alias("support")
    )


# ----- orders and time series ---------------------------------------------

def order_totals(silver_sales: DataFrame) -> DataFrame:
    return (
        silver_sales.where(F.col("sls_ord_num").isNotNull())
        .groupBy(F.col("sls_ord_num").alias("order_number"))
        .agg(
            F.count(F.lit(1)).alias("lines"), F.sum("sls_quantity").alias("quantity"),
            F.sum("sls_sales").alias("sales_amount"), F.min("sls_cust_id").alias("customer_id"),
            F.min("sls_order_dt").alias("order_date"), F.max("sls_ship_dt").alias("ship_date"),
        )
    )


def sales_by_country_month(flat: DataFrame) -> DataFrame:
    return flat.groupBy("country", month_start("order_date").alias("month")).agg(
        F.sum("sales_amount").alias("sales_amount"), F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def sales_reconciliation(crm_sales_details: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines and amounts per month in the raw, cleansed and gold sales, and what changed them.

    Both layers before gold come from one pass over the raw lines; lines without a
    valid order date share the null month.
    """
    cleansed = crm_sales_details.select(
        month_start(cleansed_sales()["sls_order_dt"]).alias("month"), "sls_sales", cleansed_sales()["sls_sales"].alias("repaired"))
    none = F.lit(0).cast("long")
    count, total = F.count(F.lit(1)), lambda c: F.coalesce(F.sum(c), none)
    before = cleansed.groupBy("month").agg(
        count.alias("silver_lines"), none.alias("gold_lines"), total("sls_sales").alias("bronze_amount"),
        total("repaired").alias("silver_amount"), none.alias("gold_amount"))
    after = fact.groupBy(month_start("order_date").alias("month")).agg(
        none.alias("silver_lines"), count.alias("gold_lines"), none.alias("bronze_amount"), none.alias("silver_amount"),
        total("sales_amount").alias("gold_amount"))
    sums = before.unionByName(after).groupBy("month").agg(*[F.sum(c).alias(c) for c in before.columns[1:]])
    return sums.select(
        "month", F.col("silver_lines").alias("bronze_lines"), "silver_lines", "gold_lines", "bronze_amount", "silver_amount",
        "gold_amount", (F.col("silver_amount") - F.col("bronze_amount")).alias("repair_effect"),
        (F.col("gold_amount") - F.col("silver_amount")).alias("match_effect"))


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    """Monthly sales with a running total and a three-month moving average.

    The window runs over the monthly series, whose length is bounded by the
    calendar, not by the data volume.
    """
    monthly = fact.where(F.col("order_date").isNotNull()).groupBy(month_start("order_date").alias("month")).agg(
        F.sum("sales_amount").alias("sales_amount")
    )
    w = Window.orderBy("month")
    return monthly.select(
        "month", "sales_amount",
        F.sum("sales_amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_amount"),
        F.avg("sales_amount").over(w.rowsBetween(-2, 0)).alias("moving_avg_3"),
    )


def shipping_delay_stats(silver_sales: DataFrame) -> DataFrame:
    s = silver_sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    delay = F.datediff("sls_ship_dt", "sls_order_dt")
    late = F.col("sls_due_dt").isNotNull() & (F.col("sls_due_dt") < F.col("sls_ship_dt"))
    return s.groupBy(month_start("sls_order_dt").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.avg(delay).alias("avg_delay"), F.min(delay).alias("min_delay"),
        F.max(delay).alias("max_delay"), F.count_if(delay < 0).alias("negative_lines"),
        (F.count_if(late) / F.count(F.lit(1))).alias("late_share"),
    )


def completed_years(birth: Column, at: Column) -> Column:
    """Whole years between two dates (birthdays not yet reached do not count)."""
    before_birthday = (F.month(at) < F.month(birth)) | ((F.month(at) == F.month(birth)) & (F.dayofmonth(at) < F.dayofmonth(birth)))
    return F.year(at) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def age_band(birth: Column, at: Column) -> Column:
    age = completed_years(birth, at)
    expr = F.when(birth.isNull() | at.isNull() | (age < 0), F.lit("unknown"))
    for low, label in reversed(AGE_BANDS):
        expr = expr.when(age >= low, F.lit(label))
    return expr


def sales_by_age_band(flat: DataFrame) -> DataFrame:
    return flat.groupBy(age_band(F.col("birthdate"), F.col("order_date")).alias("age_band")).agg(
        F.count_distinct("customer_id").alias("customers"), F.sum("sales_amount").alias("sales_amount"),
        F.count(F.lit(1)).alias("lines"),
    )


def sales_anomaly_days(silver_sales: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose amount departs more than ``threshold`` standard deviations from
    the previous ``window_days`` days (missing days count as 0)."""
    daily = silver_sales.where(F.col("sls_order_dt").isNotNull()).groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.coalesce(F.sum("sls_sales"), F.lit(0).cast("long")).alias("amount")
    )
    calendar = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("order_date")
    )
    series = calendar.join(daily, "order_date", "left").select(
        "order_date", F.coalesce(F.col("amount"), F.lit(0).cast("long")).alias("amount")
    )
    w = Window.orderBy("order_date").rowsBetween(-window_days, -1)
    stats = series.select(
        "order_date", "amount", F.count(F.lit(1)).over(w).alias("__n"),
        F.avg("amount").over(w).alias("mean"), F.stddev_pop("amount").over(w).alias("sd"),
    )
    z = (F.col("amount") - F.col("mean")) / F.col("sd")
    return stats.where(
        (F.col("__n") == window_days) & (F.col("sd") > 0) & (F.abs(F.col("amount") - F.col("mean")) > threshold * F.col("sd"))
    ).select("order_date", "amount", "mean", "sd", z.alias("z"))


# ----- runners ------------------------------------------------------------

def _gold(spark: SparkSession, source_dir: str, as_of=None) -> Gold:
    return gold_from(spark, source_dir, as_of)


def build_customer_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_sales_totals(_gold(spark, source_dir).fact_sales)


def build_customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_cohort_retention(_gold(spark, source_dir).fact_sales)


def build_new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_vs_returning_customers(_gold(spark, source_dir).fact_sales)


def build_customer_rfm_scores(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return customer_rfm_scores(customer_sales_totals(_gold(spark, source_dir).fact_sales), as_of)


def build_inactive_customers(spark: SparkSession, source_dir: str, as_of=None, days: int = 365) -> DataFrame:
    g = _gold(spark, source_dir, as_of)
    return inactive_customers(g.dim_customers, customer_sales_totals(g.fact_sales), as_of, days)


def build_top_customers_share(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    return top_customers_share(Bronze(spark, source_dir).sales, min_share)


def build_product_cost_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_cost_changes(Bronze(spark, source_dir).products)


def build_sales_at_order_version(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_from(spark, source_dir)
    return sales_at_order_version(s.sales, s.products)


def build_margin_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return margin_by_category_month(build_sales_at_order_version(spark, source_dir))


def build_top_products_by_category(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return top_products_by_category(_gold(spark, source_dir).amounts_by_product(["category"], keys=True), k)


def build_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_rollup(_gold(spark, source_dir).sales_with(["category", "subcategory"]))


def build_yoy_growth_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    amounts = _gold(spark, source_dir).amounts_by_product(["category"], order_year=F.year("sls_order_dt"))
    # A row per category and year, read as the current and as the prior year.
    return yoy_growth_by_category(checkpointed(amounts.groupBy("category", "order_year").agg(F.sum("sales_amount").alias("sales_amount"))))


def build_product_line_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_line_mix(_gold(spark, source_dir).sales_with(["product_line"]))


def build_category_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_share_by_country(_gold(spark, source_dir).sales_with(["category"], ["country"]))


def build_basket_pairs(spark: SparkSession, source_dir: str, min_orders: int = 20) -> DataFrame:
    return basket_pairs(silver_from(spark, source_dir).sales, min_orders)


def build_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_totals(silver_from(spark, source_dir).sales)


def build_sales_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_country_month(_gold(spark, source_dir).sales_with((), ["country", "customer_id"]))


def build_sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_reconciliation(Bronze(spark, source_dir).sales, _gold(spark, source_dir).sales_with())


def build_monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_sales_trend(_gold(spark, source_dir).sales_with())


def build_shipping_delay_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipping_delay_stats(silver_from(spark, source_dir).sales)


def build_sales_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_age_band(_gold(spark, source_dir).sales_with((), ["customer_id", "birthdate"]))


def build_sales_anomaly_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_anomaly_days(silver_from(spark, source_dir).sales)


# ----- reference SQL (DuckDB dialect) ---------------------------------------

def _month(c: str) -> str:
    return f"CAST(date_trunc('month', {c}) AS DATE)"


CUSTOMER_SALES_TOTALS_SQL = """
SELECT customer_key, count(DISTINCT order_number) AS orders, count(*) AS lines,
       CAST(sum(sales_amount) AS BIGINT) AS sales_amount, CAST(sum(quantity) AS BIGINT) AS quantity,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
"""
_CUSTOMER_MONTHS_SQL = f"""
cm AS (SELECT DISTINCT customer_key, {_month('order_date')} AS month FROM fact_sales
       WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_key, min(month) AS cohort_month FROM cm GROUP BY customer_key)
"""
CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {_CUSTOMER_MONTHS_SQL},
a AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, cm.month) AS INTEGER) AS months_since,
             count(*) AS active_customers
      FROM cm JOIN f USING (customer_key) GROUP BY ALL),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT a.cohort_month, a.months_since, s.cohort_size, a.active_customers,
       a.active_customers / s.cohort_size AS retention
FROM a JOIN s USING (cohort_month)
"""
NEW_VS_RETURNING_CUSTOMERS_SQL = f"""
WITH {_CUSTOMER_MONTHS_SQL}
SELECT cm.month, count(*) AS customers, count(*) FILTER (WHERE cm.month = f.cohort_month) AS new_customers,
       count(*) - count(*) FILTER (WHERE cm.month = f.cohort_month) AS returning_customers
FROM cm JOIN f USING (customer_key) GROUP BY cm.month
"""
CUSTOMER_RFM_SCORES_SQL = """
WITH t AS (SELECT customer_key, CAST(date_diff('day', last_order_date, current_date) AS INTEGER) AS recency_days,
                  orders AS frequency, CAST(coalesce(sales_amount, 0) AS BIGINT) AS monetary
           FROM customer_sales_totals WHERE last_order_date IS NOT NULL),
n AS (SELECT count(*) AS n FROM t)
SELECT customer_key, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / (SELECT n FROM n)) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / (SELECT n FROM n)) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM t
"""
INACTIVE_CUSTOMERS_SQL = """
SELECT customer_id, max(t.last_order_date) AS last_order_date,
       CAST(date_diff('day', max(t.last_order_date), current_date) AS INTEGER) AS days_inactive
FROM dim_customers d LEFT JOIN customer_sales_totals t USING (customer_key)
GROUP BY customer_id
HAVING max(t.last_order_date) IS NULL OR date_diff('day', max(t.last_order_date), current_date) > 365
"""
TOP_CUSTOMERS_SHARE_SQL = """
SELECT sls_cust_id, count(*) AS lines, count(*) / (SELECT count(*) FROM crm_sales_details) AS share,
       CAST(sum(sls_sales) AS BIGINT) AS sales_amount
FROM crm_sales_details WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id
HAVING count(*) / (SELECT count(*) FROM crm_sales_details) >= 0.01
"""
PRODUCT_COST_CHANGES_SQL = """
SELECT prd_key, prd_id, start_date, previous_cost, cost, cost - previous_cost AS change,
       cat_id IS DISTINCT FROM previous_cat AS category_changed
FROM (
  SELECT prd_key, prd_id, CAST(started AS DATE) AS start_date, prd_cost AS cost, cat_id,
         lag(prd_cost) OVER w AS previous_cost, lag(cat_id) OVER w AS previous_cat, row_number() OVER w AS n
  FROM (SELECT substr(prd_key, 7) AS prd_key, prd_id, prd_nm, prd_start_dt AS started, coalesce(prd_cost, 0) AS prd_cost,
               replace(substr(prd_key, 1, 5), '-', '_') AS cat_id
        FROM crm_prd_info WHERE prd_key IS NOT NULL) p
  WINDOW w AS (PARTITION BY upper(rtrim(prd_key))
               ORDER BY started NULLS FIRST, prd_id NULLS FIRST, cat_id NULLS FIRST, prd_nm NULLS FIRST,
                        prd_cost NULLS FIRST)) x
WHERE n > 1
"""
SALES_AT_ORDER_VERSION_SQL = """
WITH v AS (
  SELECT prd_key AS pk, prd_id, cat_id, prd_cost, prd_start_dt AS f,
         lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key)) ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST) AS t
  FROM silver_products WHERE prd_key IS NOT NULL AND prd_start_dt IS NOT NULL)
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_order_dt AS order_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, v.prd_id, v.cat_id, v.prd_cost,
       s.sls_sales - s.sls_quantity * v.prd_cost AS margin
FROM silver_sales s
LEFT JOIN v ON upper(rtrim(v.pk)) = upper(rtrim(s.sls_prd_key)) AND s.sls_order_dt >= v.f
           AND (v.t IS NULL OR s.sls_order_dt < v.t)
"""
MARGIN_BY_CATEGORY_MONTH_SQL = f"""
SELECT cat_id, {_month('order_date')} AS month, CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
       CAST(sum(quantity * prd_cost) AS BIGINT) AS cost, CAST(sum(margin) AS BIGINT) AS margin
FROM sales_at_order_version WHERE order_date IS NOT NULL AND prd_id IS NOT NULL GROUP BY ALL
"""
TOP_PRODUCTS_BY_CATEGORY_SQL = """
SELECT * FROM (
  SELECT category, product_key, product_number, sales_amount,
         CAST(rank() OVER (PARTITION BY category ORDER BY sales_amount DESC) AS INTEGER) AS rank
  FROM (SELECT category, product_key, min(product_number) AS product_number,
               CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount
        FROM flat_sales WHERE product_key IS NOT NULL GROUP BY category, product_key) p) r
WHERE rank <= 10
"""
SALES_ROLLUP_SQL = """
SELECT CAST(3 - (grouping(category) + grouping(subcategory) + grouping(order_year)) AS INTEGER) AS level,
       category, subcategory, order_year, CAST(sum(sales_amount) AS BIGINT) AS sales_amount, count(*) AS lines
FROM (SELECT category, subcategory, CAST(year(order_date) AS INTEGER) AS order_year, sales_amount FROM flat_sales) f
GROUP BY ROLLUP (category, subcategory, order_year)
"""
YOY_GROWTH_BY_CATEGORY_SQL = """
SELECT c.category, c.order_year, c.sales_amount, p.sales_amount AS prior_amount,
       CASE WHEN p.sales_amount != 0 THEN c.sales_amount / p.sales_amount - 1 END AS growth
FROM sales_summary c
LEFT JOIN sales_summary p ON c.category IS NOT DISTINCT FROM p.category AND p.order_year = c.order_year - 1
WHERE c.order_year IS NOT NULL
"""
PRODUCT_LINE_MIX_SQL = """
SELECT order_year, product_line, sales_amount,
       CASE WHEN sum(sales_amount) OVER (PARTITION BY order_year) != 0
            THEN sales_amount / sum(sales_amount) OVER (PARTITION BY order_year) END AS share
FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_line, CAST(sum(sales_amount) AS BIGINT) AS sales_amount
      FROM flat_sales WHERE order_date IS NOT NULL GROUP BY ALL) x
"""
CATEGORY_SHARE_BY_COUNTRY_SQL = """
SELECT country, category, sales_amount,
       CASE WHEN sum(sales_amount) OVER (PARTITION BY country) != 0
            THEN sales_amount / sum(sales_amount) OVER (PARTITION BY country) END AS share
FROM (SELECT country, category, CAST(sum(sales_amount) AS BIGINT) AS sales_amount FROM flat_sales GROUP BY ALL) x
"""
ORDER_TOTALS_SQL = """
SELECT sls_ord_num AS order_number, count(*) AS lines, CAST(sum(sls_quantity) AS BIGINT) AS quantity,
       CAST(sum(sls_sales) AS BIGINT) AS sales_amount, min(sls_cust_id) AS customer_id,
       min(sls_order_dt) AS order_date, max(sls_ship_dt) AS ship_date
FROM silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num
"""
SALES_BY_COUNTRY_MONTH_SQL = f"""
SELECT country, {_month('order_date')} AS month, CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_id) AS customers
FROM flat_sales GROUP BY ALL
"""
MONTHLY_SALES_TREND_SQL = f"""
SELECT month, sales_amount,
       CAST(sum(sales_amount) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_amount,
       avg(sales_amount) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3
FROM (SELECT {_month('order_date')} AS month, CAST(sum(sales_amount) AS BIGINT) AS sales_amount
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1) m
"""
SHIPPING_DELAY_STATS_SQL = f"""
SELECT {_month('sls_order_dt')} AS month, count(*) AS lines, avg(d) AS avg_delay, CAST(min(d) AS INTEGER) AS min_delay,
       CAST(max(d) AS INTEGER) AS max_delay, count(*) FILTER (WHERE d < 0) AS negative_lines,
       count(*) FILTER (WHERE sls_due_dt IS NOT NULL AND sls_due_dt < sls_ship_dt) / count(*) AS late_share
FROM (SELECT *, date_diff('day', sls_order_dt, sls_ship_dt) AS d FROM silver_sales
      WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL) s
GROUP BY 1
"""
SALES_BY_AGE_BAND_SQL = """
SELECT age_band, count(DISTINCT customer_id) AS customers, CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
       count(*) AS lines
FROM (
  SELECT *, CASE WHEN birthdate IS NULL OR order_date IS NULL OR age < 0 THEN 'unknown'
                 WHEN age >= 65 THEN '65 and over' WHEN age >= 55 THEN '55-64' WHEN age >= 45 THEN '45-54'
                 WHEN age >= 35 THEN '35-44' WHEN age >= 25 THEN '25-34' ELSE 'under 25' END AS age_band
  FROM (SELECT *, year(order_date) - year(birthdate)
                  - CASE WHEN month(order_date) < month(birthdate)
                              OR (month(order_date) = month(birthdate) AND day(order_date) < day(birthdate))
                         THEN 1 ELSE 0 END AS age
        FROM flat_sales) a) b
GROUP BY age_band
"""
SALES_ANOMALY_DAYS_SQL = """
WITH d AS (SELECT sls_order_dt AS order_date, coalesce(sum(sls_sales), 0) AS amount FROM silver_sales
           WHERE sls_order_dt IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series((SELECT min(order_date) FROM d), (SELECT max(order_date) FROM d),
                                         INTERVAL 1 DAY)) AS DATE) AS order_date),
s AS (SELECT c.order_date, CAST(coalesce(d.amount, 0) AS BIGINT) AS amount FROM c LEFT JOIN d USING (order_date)),
w AS (SELECT order_date, amount, count(*) OVER x AS n, avg(amount) OVER x AS mean, stddev_pop(amount) OVER x AS sd
      FROM s WINDOW x AS (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT order_date, amount, mean, sd, (amount - mean) / sd AS z FROM w
WHERE n = 28 AND sd > 0 AND abs(amount - mean) > 3 * sd
"""

BASKET_PAIRS_SQL = """
WITH oi AS (SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key)) AS p FROM silver_sales
            WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders,
       count(*) / (SELECT count(DISTINCT o) FROM oi) AS support
FROM oi a JOIN oi b ON a.o = b.o AND a.p < b.p
GROUP BY 1, 2 HAVING count(*) >= 20
"""

# Datasets other reference SQL reads by name.
REFERENCE_VIEWS = {
    "customer_sales_totals": CUSTOMER_SALES_TOTALS_SQL,
    "order_totals": ORDER_TOTALS_SQL,
    "sales_at_order_version": SALES_AT_ORDER_VERSION_SQL,
}
SALES_RECONCILIATION_SQL = """
WITH bronze AS (
  SELECT CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
              THEN CAST(date_trunc('month', try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')) AS DATE) END AS month,
         count(*) AS n, coalesce(sum(sls_sales), 0) AS amount FROM crm_sales_details GROUP BY 1),
silver AS (
  SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(*) AS n, coalesce(sum(sls_sales), 0) AS amount
  FROM silver_sales GROUP BY 1),
gold AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n, coalesce(sum(sales_amount), 0) AS amount
  FROM fact_sales GROUP BY 1)
SELECT s.month, b.n AS bronze_lines, s.n AS silver_lines, g.n AS gold_lines, CAST(b.amount AS BIGINT) AS bronze_amount,
       CAST(s.amount AS BIGINT) AS silver_amount, CAST(g.amount AS BIGINT) AS gold_amount,
       CAST(s.amount - b.amount AS BIGINT) AS repair_effect, CAST(g.amount - s.amount AS BIGINT) AS match_effect
FROM silver s JOIN bronze b ON b.month IS NOT DISTINCT FROM s.month JOIN gold g ON g.month IS NOT DISTINCT FROM s.month
"""
REFERENCE_SQL = {
    "sales_reconciliation": SALES_RECONCILIATION_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "new_vs_returning_customers": NEW_VS_RETURNING_CUSTOMERS_SQL,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES_SQL,
    "inactive_customers": INACTIVE_CUSTOMERS_SQL,
    "top_customers_share": TOP_CUSTOMERS_SHARE_SQL,
    "product_cost_changes": PRODUCT_COST_CHANGES_SQL,
    "margin_by_category_month": MARGIN_BY_CATEGORY_MONTH_SQL,
    "top_products_by_category": TOP_PRODUCTS_BY_CATEGORY_SQL,
    "sales_rollup": SALES_ROLLUP_SQL,
    "yoy_growth_by_category": YOY_GROWTH_BY_CATEGORY_SQL,
    "product_line_mix": PRODUCT_LINE_MIX_SQL,
    "category_share_by_country": CATEGORY_SHARE_BY_COUNTRY_SQL,
    "sales_by_country_month": SALES_BY_COUNTRY_MONTH_SQL,
    "monthly_sales_trend": MONTHLY_SALES_TREND_SQL,
    "shipping_delay_stats": SHIPPING_DELAY_STATS_SQL,
    "sales_by_age_band": SALES_BY_AGE_BAND_SQL,
    "sales_anomaly_days": SALES_ANOMALY_DAYS_SQL,
    "basket_pairs": BASKET_PAIRS_SQL,
}
