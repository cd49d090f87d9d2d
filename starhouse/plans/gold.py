"""Gold layer: the star schema (customer and product dimensions, sales fact)
and the reporting tables derived from it.

Surrogate keys are gap-free row numbers computed without a single-partition
window (see ``operators.surrogate``).  Fact lookups go through
``operators.joins.left_lookup``, which broadcasts a dimension only after
measuring it and splits hot keys otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.cleanse import first_known, fold_key
from starhouse.operators.joins import HOT_KEY_ROWS, Lookup, expand_copies, left_join_spreading_right, left_lookup, left_lookups
from starhouse.operators.surrogate import assign_row_keys
from starhouse.plans.silver import Silver, silver_from
from starhouse.session import checkpointed

DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
]
DIM_PRODUCT_COLUMNS = [
    "product_key", "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintenance", "cost", "product_line", "start_date",
]
FACT_COLUMNS = [
    "order_number", "product_number", "customer_key", "order_date", "shipping_date", "due_date",
    "sales_amount", "quantity", "price", "product_key",
]
FLAT_CUSTOMER_COLUMNS = ["customer_id", "country", "gender", "marital_status", "birthdate"]
FLAT_PRODUCT_COLUMNS = ["product_number", "product_name", "category", "subcategory", "product_line", "cost"]
FLAT_COLUMNS = [
    "order_number", "order_date", "shipping_date", "sales_amount", "quantity", "price", "customer_key",
    "product_key", *FLAT_CUSTOMER_COLUMNS, *FLAT_PRODUCT_COLUMNS,
]


def customer_dimension_rows(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame, max_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Silver customers with every matching demographics and location row
    (keys compared without case or trailing spaces), before numbering.

    The ERP side may repeat an id many times; such ids are spread over several
    join tasks instead of one.
    """
    c = customers.withColumn("__ck", fold_key("cst_key"))
    d = demographics.select(fold_key("cid").alias("__dk"), "bdate", "gen")
    loc = locations.select(fold_key("cid").alias("__lk"), "cntry")
    with_d = left_join_spreading_right(c, d, F.col("__ck"), F.col("__dk"), max_rows)
    joined = left_join_spreading_right(with_d, loc, F.col("__ck"), F.col("__lk"), max_rows)
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        first_known("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension numbered by customer id, then birth date, gender, country."""
    return number_customers(customer_dimension_rows(customers, demographics, locations))


def number_customers(rows: DataFrame) -> DataFrame:
    order = [F.col(c).asc_nulls_first() for c in ("customer_id", "birthdate", "gender", "country")]
    return assign_row_keys(rows, order, "customer_key").select(*DIM_CUSTOMER_COLUMNS)


def product_dimension_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with every matching category row, before numbering."""
    current = products.where(F.col("prd_end_dt").isNull())
    cats = categories.select(F.col("id").alias("__cat_id"), "cat", "subcat", "maintenance")
    joined = left_lookup(current, cats, fold_key("cat_id"), fold_key("__cat_id"))
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension numbered by start date, product number (case-blind),
    product id and subcategory."""
    return number_products(product_dimension_rows(products, categories))


def number_products(rows: DataFrame) -> DataFrame:
    order = [
        F.col("start_date").asc_nulls_first(),
        F.upper(F.col("product_number")).asc_nulls_first(),
        F.col("product_id").asc_nulls_first(),
        F.col("subcategory").asc_nulls_first(),
    ]
    return assign_row_keys(rows, order, "product_key").select(*DIM_PRODUCT_COLUMNS)


def sales_with_dimensions(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    product_cols: Sequence[str] = ("product_number",),
    customer_cols: Sequence[str] = (),
    product_rows: int | None = None,
    customer_rows: int | None = None,
) -> DataFrame:
    """Silver sales looked up against both dimensions, keeping unmatched lines.

    The product is matched on its number (case and trailing spaces ignored),
    the customer on its id; the current product version is used whatever the
    order date.  Requested dimension attributes are carried along, so the
    flat table needs no second pass over the fact.
    """
    p_keep = [c for c in ["product_key", *product_cols] if c in products.columns]
    c_keep = [c for c in ["customer_key", *customer_cols] if c in customers.columns]
    p = products.select(*[F.col(c).alias("p__" + c) for c in dict.fromkeys(p_keep + ["product_number"])])
    c = customers.select(*[F.col(c).alias("c__" + c) for c in dict.fromkeys(c_keep + ["customer_id"])])
    s = sales.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )
    out = left_lookups(s, [
        Lookup(c, F.col("sls_cust_id"), F.col("c__customer_id"), dim_rows=customer_rows),
        Lookup(p, fold_key("sls_prd_key"), fold_key("p__product_number"), dim_rows=product_rows),
    ])
    for name in dict.fromkeys(p_keep + ["product_number"]):
        out = out.withColumnRenamed("p__" + name, name)
    for name in dict.fromkeys(c_keep + ["customer_id"]):
        out = out.withColumnRenamed("c__" + name, name)
    return out


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales fact: order lines with customer and product keys."""
    return sales_with_dimensions(sales, products, customers).select(*FACT_COLUMNS)


def flat_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows with their customer and product attributes for direct reporting."""
    wide = sales_with_dimensions(sales, products, customers, FLAT_PRODUCT_COLUMNS, FLAT_CUSTOMER_COLUMNS)
    return wide.select(*FLAT_COLUMNS)


def sales_summary(flat: DataFrame) -> DataFrame:
    """Amount, quantity, distinct orders and lines by product category and order year."""
    return (
        flat.groupBy(F.col("category"), F.year("order_date").alias("order_year"))
        .agg(
            F.sum("sales_amount").alias("sales_amount"),
            F.sum("quantity").alias("quantity"),
            F.count_distinct("order_number").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


class Gold:
    """Gold datasets over one silver source.  Dimensions are numbered once per
    instance and reused by every dataset built from it."""

    def __init__(self, silver: Silver):
        self.silver = silver
        self._dims: dict[str, DataFrame] = {}
        self._rows: dict[str, int] = {}

    def _stored(self, key: str, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` once, counting its rows in the same job."""
        obs = Observation()
        stored = checkpointed(df.observe(obs, F.count(F.lit(1)).alias("n")))
        self._rows[key] = int(obs.get["n"])
        return stored

    @property
    def dim_customers(self) -> DataFrame:
        if "c" not in self._dims:
            self._dims["c"] = number_customers(self.customer_rows)
        return self._dims["c"]

    @property
    def dim_products(self) -> DataFrame:
        if "p" not in self._dims:
            self._dims["p"] = number_products(self.product_rows)
        return self._dims["p"]

    def silver_sales(self) -> DataFrame:
        return self.silver.sales.drop("dwh_create_date")

    def _counts(self) -> dict:
        """Row counts of both dimensions (numbering keeps every row)."""
        return {"product_rows": self._rows.get("products"), "customer_rows": self._rows.get("customers")}

    @property
    def fact_sales(self) -> DataFrame:
        p, c = self.dim_products, self.dim_customers
        return sales_with_dimensions(self.silver_sales(), p, c, **self._counts()).select(*FACT_COLUMNS)

    @property
    def flat_sales(self) -> DataFrame:
        p, c = self.dim_products, self.dim_customers
        wide = sales_with_dimensions(self.silver_sales(), p, c, FLAT_PRODUCT_COLUMNS, FLAT_CUSTOMER_COLUMNS, **self._counts())
        return wide.select(*FLAT_COLUMNS)

    @property
    def customer_rows(self) -> DataFrame:
        """Customer dimension rows before numbering (same rows, no key).

        Checkpointed once: the size check of the fact lookup and the lookup
        itself then read the stored rows instead of recomputing the window
        and the two ERP joins.
        """
        if "cr" not in self._dims:
            s = self.silver
            self._dims["cr"] = self._stored("customers", customer_dimension_rows(s.customers, s.demographics, s.locations))
        return self._dims["cr"]

    @property
    def product_rows(self) -> DataFrame:
        """Product dimension rows before numbering (same rows, no key), checkpointed once."""
        if "pr" not in self._dims:
            s = self.silver
            self._dims["pr"] = self._stored("products", product_dimension_rows(s.products, s.categories))
        return self._dims["pr"]

    @property
    def repeated_customers(self) -> DataFrame:
        """Ids of customers with several dimension rows, once per row.  All others leave the number of their sales as it is."""
        if "repeated" not in self._dims:
            s = self.silver
            rows = self._dims.get("cr", customer_dimension_rows(s.customers, s.demographics, s.locations))
            counts = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
            self._dims["repeated"] = self._stored("repeated", expand_copies(counts, "rows"))
        return self._dims["repeated"]

    def sales_with(self, product_cols: Sequence[str] = (), customer_cols: Sequence[str] = (), keys: bool = False) -> DataFrame:
        """Fact rows plus the named dimension attributes.

        Without ``keys`` the dimension rows are joined unnumbered: every fact
        row and its attributes are the same, but the surrogate keys (and the
        distributed numbering that produces them) are skipped.  Without
        ``customer_cols`` the result has no customer columns, keys included, and
        sales only meet the customers that multiply them.
        """
        p = self.dim_products if keys else self.product_rows
        if not customer_cols:
            repeated = self.repeated_customers
            return sales_with_dimensions(self.silver_sales(), p, repeated, product_cols, product_rows=self._rows.get("products"),
                                         customer_rows=self._rows["repeated"]).drop("customer_id")
        c = self.dim_customers if keys else self.customer_rows
        return sales_with_dimensions(self.silver_sales(), p, c, product_cols, customer_cols, **self._counts())

    def amounts_by_product(self, product_cols: Sequence[str], keys: bool = False, **by: Column) -> DataFrame:
        """``sales_amount`` summed per product and ``by`` (made from silver sales), with the named product attributes.

        Its sums are those of ``sales_with``.  Amounts are added up before they meet
        the products, so single sales lines are never shuffled to a large dimension.
        """
        p, repeated = self.dim_products if keys else self.product_rows, self.repeated_customers
        lines = self.silver_sales().select("sls_cust_id", "sls_sales", fold_key("sls_prd_key").alias("__number"), *[c.alias(n) for n, c in by.items()])
        each = left_lookup(lines, repeated, F.col("sls_cust_id"), F.col("customer_id"), dim_rows=self._rows["repeated"])
        summed = each.groupBy("__number", *by).agg(F.sum("sls_sales").alias("sales_amount"))
        wanted = p.select(*dict.fromkeys(["product_number", *(["product_key"] if keys else []), *product_cols]))
        return left_lookup(summed, wanted, F.col("__number"), fold_key("product_number"), dim_rows=self._rows["products"]).drop("__number")


def gold_from(spark: SparkSession, source_dir: str, as_of=None) -> Gold:
    return Gold(silver_from(spark, source_dir, as_of=as_of))


def build_dim_customers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return gold_from(spark, source_dir, as_of).dim_customers


def build_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_from(spark, source_dir).dim_products


def build_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_from(spark, source_dir).fact_sales


def build_flat_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_from(spark, source_dir).flat_sales


def build_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_summary(gold_from(spark, source_dir).sales_with(["category"]))


# Reference SQL (DuckDB dialect) over the silver views of ``plans.silver``.
DIM_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (
         ORDER BY customer_id NULLS FIRST, birthdate NULLS FIRST, gender NULLS FIRST, country NULLS FIRST,
                  customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST,
                  country NULLS FIRST, marital_status NULLS FIRST, gender NULLS FIRST, birthdate NULLS FIRST,
                  create_date NULLS FIRST) AS BIGINT) AS customer_key, *
FROM (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
         coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, d.bdate AS birthdate,
         c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON upper(rtrim(d.cid)) = upper(rtrim(c.cst_key))
  LEFT JOIN silver_locations l ON upper(rtrim(l.cid)) = upper(rtrim(c.cst_key))) r
"""

DIM_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (
         ORDER BY start_date NULLS FIRST, upper(product_number) NULLS FIRST, product_id NULLS FIRST,
                  subcategory NULLS FIRST, product_id NULLS FIRST, product_number NULLS FIRST,
                  product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST,
                  maintenance NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST, start_date NULLS FIRST)
       AS BIGINT) AS product_key, *
FROM (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
         c.cat AS category, c.subcat AS subcategory, c.maintenance, p.prd_cost AS cost,
         p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM silver_products p
  LEFT JOIN silver_categories c ON upper(rtrim(c.id)) = upper(rtrim(p.cat_id))
  WHERE p.prd_end_dt IS NULL) r
"""

FACT_SALES_SQL = """
SELECT s.sls_ord_num AS order_number, p.product_number, c.customer_key, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS price, p.product_key
FROM silver_sales s
LEFT JOIN dim_products p ON upper(rtrim(p.product_number)) = upper(rtrim(s.sls_prd_key))
LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
"""

FLAT_SALES_SQL = """
SELECT f.order_number, f.order_date, f.shipping_date, f.sales_amount, f.quantity, f.price, f.customer_key,
       f.product_key, c.customer_id, c.country, c.gender, c.marital_status, c.birthdate, p.product_number,
       p.product_name, p.category, p.subcategory, p.product_line, p.cost
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_products p ON p.product_key = f.product_key
"""

SALES_SUMMARY_SQL = """
SELECT category, CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT order_number) AS orders, count(*) AS lines
FROM flat_sales
GROUP BY ALL
"""
