"""Reference SQL (DuckDB dialect) stating what the warehouse queries return.

The statements read the source tables as views named after them and restate
each query in plain SQL, written independently of the DataFrame code (for
example with ``ROW_NUMBER`` where the DataFrame code uses a grouped minimum),
so tests can compare the two. Load timestamps are left out: a run's load time
cannot be restated.

``statement(name)`` returns a full SQL statement for a query name.
"""

from __future__ import annotations

AS_OF = "DATE '2025-12-31'"

# Silver tables without the load stamp, as the cleansing code computes them.
SILVER_CUSTOMERS = """
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
         AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
       cst_create_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date {date_order},
           cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
           cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info
) WHERE rn = 1
"""

SILVER_PRODUCTS = """
SELECT prd_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7, 100000) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead({basis}) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST,
            prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST)
            AS DATE) - 1 AS prd_end_dt
FROM crm_prd_info
"""

_DATE = "CASE WHEN {c} BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"

SILVER_SALES = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_DATE.format(c='sls_order_dt')} AS sls_order_dt,
       {_DATE.format(c='sls_ship_dt')} AS sls_ship_dt,
       {_DATE.format(c='sls_due_dt')} AS sls_due_dt,
       new_sales AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN CAST(new_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS sls_price
FROM (
  SELECT *, CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
                 THEN CAST(sls_quantity * abs(sls_price) AS INTEGER) ELSE sls_sales END AS new_sales
  FROM crm_sales_details
)
"""

SILVER_DEMOGRAPHICS = f"""
SELECT CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4, 100000) ELSE cid END AS cid,
       CASE WHEN bdate > {AS_OF} THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
            WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female' ELSE 'n/a' END AS gen
FROM erp_cust_az12
"""

SILVER_LOCATIONS = """
SELECT replace(trim(cid, ' '), '-', '') AS cid,
       CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            ELSE trim(cntry, ' ') END AS cntry
FROM erp_loc_a101
"""

SILVER_CATEGORIES = "SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2"

_LEADING_PAD = "(rtrim({c}, ' ') <> trim({c}, ' '))"

CTES = {
    "s_cust": SILVER_CUSTOMERS.format(date_order="ASC NULLS FIRST"),
    "s_cust_latest": SILVER_CUSTOMERS.format(date_order="DESC NULLS LAST"),
    "s_prd": SILVER_PRODUCTS.format(basis="prd_end_dt"),
    "s_prd_next_start": SILVER_PRODUCTS.format(basis="prd_start_dt"),
    "s_sales": SILVER_SALES,
    "s_demo": SILVER_DEMOGRAPHICS,
    "s_loc": SILVER_LOCATIONS,
    "s_cat": SILVER_CATEGORIES,
    "dim_customer": """
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
       c.cst_lastname AS last_name, c.cst_marital_status AS marital_status,
       CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.g, 'n/a') END AS gender,
       d.b AS birthdate, coalesce(l.cn, 'n/a') AS country, c.cst_create_date AS create_date
FROM s_cust_latest c
LEFT JOIN (SELECT cid, min(bdate) AS b, min(CASE WHEN gen <> 'n/a' THEN gen END) AS g FROM s_demo GROUP BY cid) d
  ON c.cst_key = d.cid
LEFT JOIN (SELECT cid, min(CASE WHEN cntry <> 'n/a' THEN cntry END) AS cn FROM s_loc GROUP BY cid) l
  ON c.cst_key = l.cid
WHERE c.cst_id IS NOT NULL
""",
    "dim_product": """
SELECT p.prd_key AS product_key, p.prd_id AS product_id, p.prd_nm AS product_name, p.cat_id AS category_id,
       CASE WHEN k.id IS NULL THEN 'n/a' ELSE k.cat END AS category,
       CASE WHEN k.id IS NULL THEN 'n/a' ELSE k.subcat END AS subcategory,
       CASE WHEN k.id IS NULL THEN 'n/a' ELSE k.maintenance END AS maintenance,
       p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
FROM (SELECT *, row_number() OVER (PARTITION BY prd_key ORDER BY prd_start_dt DESC NULLS LAST,
        prd_id DESC NULLS LAST, cat_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST,
        prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST) AS rn FROM s_prd_next_start) p
LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY cat ASC NULLS LAST,
        subcat ASC NULLS LAST, maintenance ASC NULLS LAST) AS rn FROM s_cat WHERE id IS NOT NULL) WHERE rn = 1) k
  ON p.cat_id = k.id
WHERE p.rn = 1
""",
    "fact_sales": """
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_key, s.sls_cust_id AS customer_id,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS ship_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price,
       coalesce(c.country, 'n/a') AS country,
       CASE WHEN p.product_key IS NULL THEN 'n/a' ELSE p.category END AS category,
       CASE WHEN p.product_key IS NULL THEN 'n/a' ELSE p.subcategory END AS subcategory
FROM s_sales s
LEFT JOIN dim_customer c ON s.sls_cust_id = c.customer_id
LEFT JOIN dim_product p ON s.sls_prd_key = p.product_key
""",
    "sales_in_scope": "SELECT * FROM fact_sales WHERE order_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'",
}

QUERIES = {
    "check_t01": "SELECT cst_id, count(*) AS row_count FROM s_cust GROUP BY cst_id "
                 "HAVING count(*) > 1 OR cst_id IS NULL",
    "check_t02": f"SELECT cst_firstname FROM s_cust WHERE {_LEADING_PAD.format(c='cst_firstname')}",
    "check_t03": f"SELECT cst_lastname FROM s_cust WHERE {_LEADING_PAD.format(c='cst_lastname')}",
    "check_t04": "SELECT DISTINCT cst_gndr FROM s_cust",
    "check_t05": "SELECT DISTINCT cst_marital_status FROM s_cust",
    "check_t06": "SELECT prd_id, count(*) AS row_count FROM s_prd GROUP BY prd_id "
                 "HAVING count(*) > 1 OR prd_id IS NULL",
    "check_t07": f"SELECT prd_nm FROM s_prd WHERE {_LEADING_PAD.format(c='prd_nm')}",
    "check_t08": "SELECT prd_cost FROM s_prd WHERE prd_cost < 0 OR prd_cost IS NULL",
    "check_t09": "SELECT DISTINCT prd_line FROM s_prd",
    "check_t10": "SELECT * FROM s_prd WHERE prd_end_dt < prd_start_dt",
    "check_t11": "SELECT * FROM s_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt",
    "check_t12": """
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM s_sales
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * sls_price
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
""",
    "check_t13": f"SELECT DISTINCT bdate FROM s_demo WHERE bdate < DATE '1924-01-01' OR bdate > {AS_OF}",
    "check_t14": "SELECT DISTINCT gen FROM s_demo",
    "check_t15": "SELECT DISTINCT cntry FROM s_loc ORDER BY cntry NULLS FIRST",
    "check_t16": "SELECT * FROM s_cat WHERE " + " OR ".join(
        _LEADING_PAD.format(c=c) for c in ("cat", "subcat", "maintenance")),
    "check_t17": "SELECT DISTINCT maintenance FROM s_cat",
    "check_padding_both_ends": """
SELECT * FROM (
  SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value FROM s_cust
  UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM s_cust
  UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM s_prd
  UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM s_cat
  UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM s_cat
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM s_cat
) WHERE starts_with(value, ' ') OR ends_with(value, ' ')
""",
    "check_erp_keys": """
SELECT table_name, key_value, sum(n) AS row_count, count(*) AS distinct_rows FROM (
  SELECT 'erp_cust_az12' AS table_name, cid AS key_value, count(*) AS n FROM s_demo GROUP BY cid, bdate, gen
  UNION ALL SELECT 'erp_loc_a101', cid, count(*) FROM s_loc GROUP BY cid, cntry
  UNION ALL SELECT 'erp_px_cat_g1v2', id, count(*) FROM s_cat GROUP BY id, cat, subcat, maintenance
) GROUP BY table_name, key_value HAVING sum(n) > 1 OR key_value IS NULL
""",
    "check_referential_integrity": """
SELECT 'sales_customer' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM s_cust p WHERE p.cst_id = c.sls_cust_id)) AS orphan_rows,
       count(DISTINCT sls_cust_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM s_cust p WHERE p.cst_id = c.sls_cust_id))
         AS orphan_keys
FROM s_sales c
UNION ALL
SELECT 'sales_product', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM s_prd p WHERE p.prd_key = c.sls_prd_key)),
       count(DISTINCT sls_prd_key) FILTER (WHERE NOT EXISTS (SELECT 1 FROM s_prd p WHERE p.prd_key = c.sls_prd_key))
FROM s_sales c
UNION ALL
SELECT 'product_category', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM s_cat p WHERE p.id = c.cat_id)),
       count(DISTINCT cat_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM s_cat p WHERE p.id = c.cat_id))
FROM s_prd c
UNION ALL
SELECT 'demographics_customer', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM s_cust p WHERE p.cst_key = c.cid)),
       count(DISTINCT cid) FILTER (WHERE NOT EXISTS (SELECT 1 FROM s_cust p WHERE p.cst_key = c.cid))
FROM s_demo c
UNION ALL
SELECT 'location_customer', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM s_cust p WHERE p.cst_key = c.cid)),
       count(DISTINCT cid) FILTER (WHERE NOT EXISTS (SELECT 1 FROM s_cust p WHERE p.cst_key = c.cid))
FROM s_loc c
""",
    "dim_customer": "SELECT * FROM dim_customer",
    "dim_product": "SELECT * FROM dim_product",
    "fact_sales": "SELECT * FROM fact_sales",
    "sales_in_scope": "SELECT * FROM sales_in_scope",
    "sales_by_product": """
SELECT product_key, min(category) AS category, min(subcategory) AS subcategory,
       sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity, count(*) AS order_lines
FROM sales_in_scope GROUP BY product_key
""",
    "sales_by_region": """
SELECT country, sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(*) AS order_lines, count(DISTINCT order_number) AS orders
FROM sales_in_scope GROUP BY country
""",
    "sales_by_month": """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS period_start, sum(sales_amount)::BIGINT AS total_sales,
       sum(quantity)::BIGINT AS total_quantity, count(*) AS order_lines, count(DISTINCT order_number) AS orders
FROM sales_in_scope GROUP BY 1
""",
    "sales_by_quarter": """
SELECT CAST(date_trunc('quarter', order_date) AS DATE) AS period_start, sum(sales_amount)::BIGINT AS total_sales,
       sum(quantity)::BIGINT AS total_quantity, count(*) AS order_lines, count(DISTINCT order_number) AS orders
FROM sales_in_scope GROUP BY 1
""",
    "sales_by_year": """
SELECT CAST(date_trunc('year', order_date) AS DATE) AS period_start, sum(sales_amount)::BIGINT AS total_sales,
       sum(quantity)::BIGINT AS total_quantity, count(*) AS order_lines, count(DISTINCT order_number) AS orders
FROM sales_in_scope GROUP BY 1
""",
    "key_metrics": """
SELECT sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT product_key) AS total_products,
       CASE WHEN count(DISTINCT order_number) > 0
            THEN sum(sales_amount)::DOUBLE / count(DISTINCT order_number) END AS avg_order_value
FROM sales_in_scope
""",
    "customer_behavior": f"""
SELECT customer_id, count(DISTINCT order_number) AS orders, sum(sales_amount)::BIGINT AS total_sales,
       sum(quantity)::BIGINT AS total_quantity, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       CAST({AS_OF} - max(order_date) AS INTEGER) AS days_since_last,
       CAST((year(max(order_date)) * 12 + month(max(order_date)))
            - (year(min(order_date)) * 12 + month(min(order_date))) AS INTEGER) AS lifespan_months
FROM sales_in_scope WHERE customer_id IS NOT NULL GROUP BY customer_id
""",
}

QUERIES["customer_segments"] = f"""
WITH b AS ({QUERIES['customer_behavior']}),
l AS (SELECT *, CASE WHEN lifespan_months < 12 THEN 'New'
                     WHEN total_sales > 5000 THEN 'VIP' ELSE 'Regular' END AS segment FROM b)
SELECT segment, count(*) AS customers, sum(total_sales)::BIGINT AS total_sales,
       sum(total_sales)::DOUBLE / count(*) AS avg_sales_per_customer
FROM l GROUP BY segment
"""

QUERIES["sales_trend_monthly"] = """
WITH m AS (SELECT CAST(d AS DATE) AS period_start FROM range(DATE '2020-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)),
s AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS p, sum(sales_amount) AS v FROM sales_in_scope GROUP BY 1),
f AS (SELECT period_start, coalesce(v, 0)::BIGINT AS total_sales FROM m LEFT JOIN s ON m.period_start = s.p)
SELECT period_start, total_sales,
       total_sales - lag(total_sales) OVER (ORDER BY period_start) AS change_from_prior,
       sum(total_sales) OVER (ORDER BY period_start ROWS UNBOUNDED PRECEDING)::BIGINT AS running_total
FROM f
"""

QUERIES["sales_trend_yearly"] = """
WITH m AS (SELECT CAST(d AS DATE) AS period_start FROM range(DATE '2020-01-01', DATE '2025-01-01', INTERVAL 1 YEAR) t(d)),
s AS (SELECT CAST(date_trunc('year', order_date) AS DATE) AS p, sum(sales_amount) AS v FROM sales_in_scope GROUP BY 1),
f AS (SELECT period_start, coalesce(v, 0)::BIGINT AS total_sales FROM m LEFT JOIN s ON m.period_start = s.p),
g AS (SELECT *, lag(total_sales) OVER (ORDER BY period_start) AS prior FROM f)
SELECT period_start, total_sales, total_sales - prior AS change_from_prior,
       CASE WHEN prior <> 0 THEN (total_sales - prior)::DOUBLE / prior END AS growth_rate,
       sum(total_sales) OVER (ORDER BY period_start ROWS UNBOUNDED PRECEDING)::BIGINT AS running_total
FROM g
"""

QUERIES["top_products_by_category"] = f"""
SELECT category, CAST(rn AS INTEGER) AS rank, product_key, total_sales FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST, product_key ASC NULLS FIRST) AS rn
  FROM ({QUERIES['sales_by_product']})
) WHERE rn <= 5
"""

QUERIES["top_customers"] = f"""
SELECT CAST(rn AS INTEGER) AS rank, b.customer_id, d.customer_number, d.country, b.orders, b.total_sales FROM (
  SELECT *, row_number() OVER (ORDER BY total_sales DESC NULLS LAST, customer_id) AS rn
  FROM ({QUERIES['customer_behavior']})
) b LEFT JOIN dim_customer d ON b.customer_id = d.customer_id
WHERE rn <= 100
"""

QUERIES["sales_rollup_by_category"] = """
SELECT CASE grouping(category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       category, subcategory, sum(sales_amount)::BIGINT AS total_sales, count(*) AS order_lines
FROM sales_in_scope GROUP BY ROLLUP (category, subcategory)
"""

QUERIES["sales_cube_country_year"] = """
SELECT country, year, grouping(country) = 1 AS country_total, grouping(year) = 1 AS year_total,
       sum(sales_amount)::BIGINT AS total_sales, count(*) AS order_lines
FROM (SELECT *, CAST(year(order_date) AS INTEGER) AS year FROM sales_in_scope) GROUP BY CUBE (country, year)
"""

QUERIES["sales_pivot_category_year"] = """
SELECT category,
       coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2020), 0)::BIGINT AS y2020,
       coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2021), 0)::BIGINT AS y2021,
       coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2022), 0)::BIGINT AS y2022,
       coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2023), 0)::BIGINT AS y2023,
       coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2024), 0)::BIGINT AS y2024,
       coalesce(sum(sales_amount), 0)::BIGINT AS total
FROM sales_in_scope GROUP BY category
"""

QUERIES["yoy_growth_by_category"] = """
WITH c AS (SELECT DISTINCT category FROM sales_in_scope),
y AS (SELECT CAST(range AS INTEGER) AS year FROM range(2020, 2025)),
s AS (SELECT category, year(order_date) AS year, sum(sales_amount) AS v FROM sales_in_scope GROUP BY 1, 2),
f AS (SELECT c.category, y.year, coalesce(s.v, 0)::BIGINT AS total_sales FROM c, y
      LEFT JOIN s ON s.category IS NOT DISTINCT FROM c.category AND s.year = y.year),
g AS (SELECT *, lag(total_sales) OVER (PARTITION BY category ORDER BY year) AS prior_year_sales,
             sum(total_sales) OVER (PARTITION BY year) AS yt FROM f)
SELECT category, year, total_sales, prior_year_sales,
       CASE WHEN prior_year_sales <> 0 THEN (total_sales - prior_year_sales)::DOUBLE / prior_year_sales END
         AS growth_rate,
       CASE WHEN yt <> 0 THEN total_sales::DOUBLE / yt END AS share_of_year
FROM g
"""

QUERIES["cohort_retention_monthly"] = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m
           FROM sales_in_scope WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY customer_id),
x AS (SELECT c.cohort_month,
             CAST((year(a.m) * 12 + month(a.m)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER)
               AS months_since,
             count(*) AS active_customers
      FROM a JOIN c USING (customer_id) GROUP BY 1, 2),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT x.cohort_month, months_since, cohort_size, active_customers, active_customers::DOUBLE / cohort_size AS retention
FROM x JOIN z USING (cohort_month)
"""

QUERIES["repeat_purchase_gaps"] = """
WITH d AS (SELECT DISTINCT customer_id, order_date FROM sales_in_scope
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT *, CAST(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS INTEGER)
             AS gap FROM d)
SELECT customer_id, count(*) AS order_days, avg(gap) AS avg_gap_days, min(gap) AS min_gap_days,
       max(gap) AS max_gap_days
FROM g GROUP BY customer_id
"""

QUERIES["order_value_percentiles"] = """
WITH o AS (SELECT order_number, sum(sales_amount) AS v, CAST(year(min(order_date)) AS INTEGER) AS year
           FROM sales_in_scope WHERE order_number IS NOT NULL GROUP BY order_number),
r AS (SELECT year, v, row_number() OVER (PARTITION BY year ORDER BY v) AS pos, count(*) OVER (PARTITION BY year) AS n
      FROM o WHERE v IS NOT NULL)
SELECT year, max(n) AS orders,
       max(CASE WHEN pos = CAST(ceil(n * 25 / 100.0) AS BIGINT) THEN v END)::BIGINT AS p25,
       max(CASE WHEN pos = CAST(ceil(n * 50 / 100.0) AS BIGINT) THEN v END)::BIGINT AS p50,
       max(CASE WHEN pos = CAST(ceil(n * 75 / 100.0) AS BIGINT) THEN v END)::BIGINT AS p75,
       max(CASE WHEN pos = CAST(ceil(n * 90 / 100.0) AS BIGINT) THEN v END)::BIGINT AS p90,
       max(CASE WHEN pos = CAST(ceil(n * 99 / 100.0) AS BIGINT) THEN v END)::BIGINT AS p99,
       max(v)::BIGINT AS max_value
FROM r GROUP BY year
"""

QUERIES["shipping_lead_times"] = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS period_start, count(*) AS lines,
       avg(ship_date - order_date) AS avg_ship_days, CAST(max(ship_date - order_date) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE ship_date > due_date) AS shipped_after_due,
       count(*) FILTER (WHERE ship_date < order_date) AS ship_before_order,
       count(*) FILTER (WHERE ship_date IS NULL) AS missing_ship_date
FROM sales_in_scope GROUP BY 1
"""

QUERIES["sales_by_age_band"] = f"""
WITH j AS (SELECT s.*, d.birthdate,
                  CASE WHEN d.birthdate IS NULL THEN NULL
                       ELSE CAST(floor(((year({AS_OF}) * 10000 + month({AS_OF}) * 100 + day({AS_OF}))
                         - (year(d.birthdate) * 10000 + month(d.birthdate) * 100 + day(d.birthdate))) / 10000) AS INTEGER)
                  END AS age
           FROM sales_in_scope s LEFT JOIN dim_customer d ON s.customer_id = d.customer_id)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN 'under 25' WHEN age <= 34 THEN '25-34'
            WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64'
            ELSE '65 and over' END AS age_band,
       count(DISTINCT customer_id) AS customers, sum(sales_amount)::BIGINT AS total_sales, count(*) AS order_lines
FROM j GROUP BY 1
"""

QUERIES["sales_by_gender_marital"] = """
SELECT coalesce(d.gender, 'n/a') AS gender, coalesce(d.marital_status, 'n/a') AS marital_status,
       count(DISTINCT s.customer_id) AS customers, sum(s.sales_amount)::BIGINT AS total_sales, count(*) AS order_lines
FROM sales_in_scope s LEFT JOIN dim_customer d ON s.customer_id = d.customer_id
GROUP BY 1, 2
"""

QUERIES["sales_by_product_line"] = """
SELECT CASE WHEN p.product_key IS NULL THEN 'n/a' ELSE p.product_line END AS product_line,
       count(DISTINCT s.product_key) AS products, sum(s.sales_amount)::BIGINT AS total_sales,
       sum(s.quantity)::BIGINT AS total_quantity, count(*) AS order_lines
FROM sales_in_scope s LEFT JOIN dim_product p ON s.product_key = p.product_key
GROUP BY 1
"""

QUERIES["customer_360"] = f"""
WITH b AS ({QUERIES['customer_behavior']})
SELECT d.customer_id, d.customer_number, d.gender, d.birthdate, d.country,
       coalesce(b.orders, 0) AS orders, b.total_sales, b.first_order_date, b.last_order_date,
       CASE WHEN b.customer_id IS NULL THEN NULL WHEN b.lifespan_months < 12 THEN 'New'
            WHEN b.total_sales > 5000 THEN 'VIP' ELSE 'Regular' END AS segment
FROM dim_customer d LEFT JOIN b ON d.customer_id = b.customer_id
"""

# Silver tables as queries, without the load stamp.
SILVER_QUERIES = {
    "silver_crm_cust_info": "SELECT * FROM s_cust",
    "silver_crm_cust_info_latest": "SELECT * FROM s_cust_latest",
    "silver_crm_prd_info": "SELECT * FROM s_prd",
    "silver_crm_prd_info_next_start": "SELECT * FROM s_prd_next_start",
    "silver_crm_sales_details": "SELECT * FROM s_sales",
    "silver_crm_sales_details_lenient_dates": "SELECT * FROM s_sales",
    "silver_erp_cust_az12": "SELECT * FROM s_demo",
    "silver_erp_loc_a101": "SELECT * FROM s_loc",
    "silver_erp_px_cat_g1v2": "SELECT * FROM s_cat",
}


def _with_ctes(body: str) -> str:
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in CTES.items())
    body = body.strip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:]}"
    return f"WITH {ctes}\n{body}"


def statement(name: str) -> str:
    """The full reference statement for query ``name``."""
    body = QUERIES.get(name) or SILVER_QUERIES[name]
    return _with_ctes(body)


def names() -> list[str]:
    """Queries whose whole result the reference SQL states (silver tables carry a load stamp, so they are excluded)."""
    return list(QUERIES)


# Daily extract files.
_INT = "(f[{i}] = '' OR (regexp_full_match(f[{i}], '-?[0-9]+') AND try_cast(f[{i}] AS {t}) IS NOT NULL))"
_TYPES = ["VARCHAR", "VARCHAR", "BIGINT", "INTEGER", "INTEGER", "INTEGER", "INTEGER", "INTEGER", "INTEGER"]
_NAMES = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
          "sls_sales", "sls_quantity", "sls_price"]
_BAD_INT = " OR ".join(f"NOT {_INT.format(i=i + 1, t=t)}" for i, t in enumerate(_TYPES) if t != "VARCHAR")
_TYPED = ",\n       ".join(
    (f"nullif(f[{i + 1}], '') AS {n}" if t == "VARCHAR" else f"try_cast(nullif(f[{i + 1}], '') AS {t}) AS {n}")
    for i, (n, t) in enumerate(zip(_NAMES, _TYPES)))

CTES["x_parsed"] = f"""
SELECT file_name, received_at, line_no, line, body, f,
       CASE WHEN body = '' THEN 'blank'
            WHEN len(f) <> 9 THEN 'field_count'
            WHEN {_BAD_INT} THEN 'bad_integer'
            WHEN length(f[1]) > 50 OR length(f[2]) > 50 THEN 'too_long' END AS reason
FROM (SELECT *, string_split(body, ',') AS f FROM (
  SELECT *, CASE WHEN ends_with(line, chr(13)) THEN substring(line, 1, length(line) - 1) ELSE line END AS body
  FROM sales_extract_lines WHERE line_no > 1))
"""
CTES["x_ok"] = f"""
SELECT file_name, line_no, {_TYPED}, received_at FROM x_parsed WHERE reason IS NULL
"""
_BD = ("CASE WHEN regexp_extract(file_name, 'sales_details_([0-9]{8})', 1) <> '' THEN "
       "CAST(try_strptime(regexp_extract(file_name, 'sales_details_([0-9]{8})', 1), '%Y%m%d') AS DATE) END")
_OD = ("CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999 THEN "
       "CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END")

QUERIES["load_sales_extract_files"] = "SELECT * EXCLUDE (received_at) FROM x_ok"
QUERIES["sales_extract_rejects"] = "SELECT file_name, line_no, line, reason FROM x_parsed WHERE reason IS NOT NULL"
QUERIES["late_extract_lines"] = f"""
SELECT file_name, line_no, sls_ord_num, od AS order_date, bd AS business_date, CAST(bd - od AS INTEGER) AS days_late
FROM (SELECT *, {_OD} AS od, {_BD} AS bd FROM x_ok) WHERE bd - od > 7
"""
QUERIES["extract_file_inventory"] = f"""
WITH f AS (SELECT file_name, max(received_at) AS received_at, bool_or(ends_with(line, chr(13))) AS crlf,
                  coalesce(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS bom
           FROM sales_extract_lines GROUP BY file_name),
d AS (SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
             count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM x_parsed GROUP BY file_name),
l AS (SELECT file_name, count(*) AS late_rows FROM (SELECT *, {_OD} AS od, {_BD} AS bd FROM x_ok)
      WHERE bd - od > 7 GROUP BY file_name)
SELECT f.file_name, f.received_at, {_BD.replace('file_name', 'f.file_name')} AS business_date,
       coalesce(d.data_lines, 0) AS data_lines, coalesce(d.accepted, 0) AS accepted,
       coalesce(d.rejected, 0) AS rejected, coalesce(l.late_rows, 0) AS late_rows, f.crlf, f.bom,
       CAST(CAST(f.received_at AS DATE) - {_BD.replace('file_name', 'f.file_name')} AS INTEGER) AS arrival_lag_days
FROM f LEFT JOIN d USING (file_name) LEFT JOIN l USING (file_name)
"""
QUERIES["duplicate_extract_files"] = """
WITH c AS (SELECT file_name, max(received_at) AS received_at, count(*) AS data_lines,
                  string_agg(CAST(line_no AS VARCHAR) || ':' || body, chr(10) ORDER BY line_no) AS content
           FROM x_parsed GROUP BY file_name),
r AS (SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY received_at, file_name) AS original_file
      FROM c)
SELECT file_name, original_file, data_lines FROM r WHERE file_name <> original_file
"""
CTES["x_upserts"] = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price FROM (
  SELECT *, row_number() OVER (PARTITION BY sls_ord_num, sls_prd_key
                               ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
  FROM x_ok WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price FROM x_ok WHERE sls_ord_num IS NULL OR sls_prd_key IS NULL
"""
CTES["x_merged"] = """
SELECT * FROM crm_sales_details t WHERE NOT EXISTS (
  SELECT 1 FROM x_ok x WHERE x.sls_ord_num = t.sls_ord_num AND x.sls_prd_key = t.sls_prd_key)
UNION ALL SELECT * FROM x_upserts
"""
QUERIES["merge_sales_corrections"] = "SELECT * FROM x_merged"
QUERIES["incremental_silver_sales"] = SILVER_SALES.replace("FROM crm_sales_details", "FROM x_merged")


# Quarantine, product versions and profiles.
QUERIES["quarantine_sales"] = """
SELECT s.*, list_sort(list_filter([
         CASE WHEN sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0
                   OR sls_quantity <= 0 OR sls_price <= 0
                   OR CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * sls_price
              THEN 'amount_inconsistent' END,
         CASE WHEN sls_due_dt < sls_order_dt THEN 'due_before_order' END,
         CASE WHEN sls_order_dt IS NULL THEN 'no_order_date' END,
         CASE WHEN sls_ship_dt < sls_order_dt THEN 'ship_before_order' END,
         CASE WHEN NOT EXISTS (SELECT 1 FROM s_cust_latest c WHERE c.cst_id = s.sls_cust_id)
              THEN 'unknown_customer' END,
         CASE WHEN NOT EXISTS (SELECT 1 FROM s_prd_next_start p WHERE p.prd_key = s.sls_prd_key)
              THEN 'unknown_product' END], lambda x: x IS NOT NULL)) AS reasons
FROM s_sales s
"""

QUERIES["product_version_at_order"] = """
WITH m AS (
  SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, s.sls_sales, s.sls_quantity, s.rid,
         p.prd_id, p.cat_id, p.prd_cost,
         row_number() OVER (PARTITION BY s.rid ORDER BY p.prd_start_dt DESC, p.prd_id DESC,
                            p.cat_id DESC NULLS FIRST, p.prd_cost DESC NULLS FIRST) AS rn
  FROM (SELECT *, row_number() OVER () AS rid FROM s_sales) s
  LEFT JOIN s_prd_next_start p
    ON p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt
   AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt))
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_sales, sls_quantity, prd_id, cat_id, prd_cost,
       CAST(sls_sales AS BIGINT) - CAST(sls_quantity AS BIGINT) * prd_cost AS margin
FROM m WHERE rn = 1
"""

QUERIES["overlapping_product_versions"] = """
WITH v AS (SELECT DISTINCT prd_key, prd_id, prd_start_dt AS s, prd_end_dt AS e FROM s_prd
           WHERE prd_key IS NOT NULL AND prd_id IS NOT NULL AND prd_start_dt IS NOT NULL),
p AS (SELECT a.prd_key, a.prd_id AS prd_id_a, b.prd_id AS prd_id_b, greatest(a.s, b.s) AS overlap_start,
             CASE WHEN a.e IS NULL AND b.e IS NULL THEN NULL
                  ELSE least(coalesce(a.e, b.e), coalesce(b.e, a.e)) END AS overlap_end,
             a.e IS NULL AND b.e IS NULL AS open
      FROM v a JOIN v b ON a.prd_key = b.prd_key AND a.prd_id < b.prd_id
      WHERE a.s <= coalesce(b.e, DATE '9999-12-31') AND b.s <= coalesce(a.e, DATE '9999-12-31'))
SELECT prd_key, prd_id_a, prd_id_b, min(overlap_start) AS overlap_start,
       CASE WHEN bool_or(open) THEN NULL ELSE max(overlap_end) END AS overlap_end
FROM p GROUP BY ALL
"""

QUERIES["product_cost_history"] = """
WITH d AS (SELECT DISTINCT * FROM s_prd_next_start),
f AS (SELECT prd_key, prd_start_dt, prd_cost,
             row_number() OVER (PARTITION BY prd_key ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST,
                                prd_cost NULLS FIRST) AS a,
             row_number() OVER (PARTITION BY prd_key ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST,
                                prd_cost DESC NULLS LAST) AS z
      FROM d)
SELECT g.prd_key, g.versions, fa.prd_start_dt AS first_start, fz.prd_start_dt AS latest_start,
       fa.prd_cost AS first_cost, fz.prd_cost AS latest_cost, CAST(fz.prd_cost - fa.prd_cost AS INTEGER) AS cost_change,
       CASE WHEN fa.prd_cost <> 0 THEN (fz.prd_cost - fa.prd_cost)::DOUBLE / fa.prd_cost END AS cost_change_pct
FROM (SELECT prd_key, count(DISTINCT prd_id) AS versions FROM d GROUP BY prd_key) g
JOIN f fa ON fa.prd_key IS NOT DISTINCT FROM g.prd_key AND fa.a = 1
JOIN f fz ON fz.prd_key IS NOT DISTINCT FROM g.prd_key AND fz.z = 1
"""

_SILVER_OF = {"crm_cust_info": "s_cust", "crm_prd_info": "s_prd", "crm_sales_details": "s_sales",
              "erp_cust_az12": "s_demo", "erp_loc_a101": "s_loc", "erp_px_cat_g1v2": "s_cat"}

QUERIES["bronze_silver_reconciliation"] = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS bronze_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS bronze_distinct_rows, "
    f"(SELECT count(*) FROM {s}) AS silver_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM {s}) AS rows_dropped"
    for t, s in _SILVER_OF.items())

# Source columns and whether they hold text, in table order.
_SOURCE_COLUMNS = {
    "crm_cust_info": [("cst_id", 0), ("cst_key", 1), ("cst_firstname", 1), ("cst_lastname", 1),
                      ("cst_marital_status", 1), ("cst_gndr", 1), ("cst_create_date", 0)],
    "crm_prd_info": [("prd_id", 0), ("prd_key", 1), ("prd_nm", 1), ("prd_cost", 0), ("prd_line", 1),
                     ("prd_start_dt", 0), ("prd_end_dt", 0)],
    "crm_sales_details": [("sls_ord_num", 1), ("sls_prd_key", 1), ("sls_cust_id", 0), ("sls_order_dt", 0),
                          ("sls_ship_dt", 0), ("sls_due_dt", 0), ("sls_sales", 0), ("sls_quantity", 0),
                          ("sls_price", 0)],
    "erp_cust_az12": [("cid", 1), ("bdate", 0), ("gen", 1)],
    "erp_loc_a101": [("cid", 1), ("cntry", 1)],
    "erp_px_cat_g1v2": [("id", 1), ("cat", 1), ("subcat", 1), ("maintenance", 1)],
}


def _profile_one(t: str, c: str, is_text: int) -> str:
    text = (f"count(*) FILTER (WHERE trim({c}, ' ') = '')::BIGINT, "
            f"count(*) FILTER (WHERE starts_with({c}, ' ') OR ends_with({c}, ' '))::BIGINT, "
            f"CAST(min(length({c})) AS INTEGER), CAST(max(length({c})) AS INTEGER)") if is_text else \
        "NULL::BIGINT, NULL::BIGINT, NULL::INTEGER, NULL::INTEGER"
    return (f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(DISTINCT {c}) AS distinct_values, "
            f"{text} FROM {t}")


QUERIES["column_profile"] = "SELECT table_name, column_name, rows, nulls, distinct_values, " \
    "col5 AS blanks, col6 AS padded, col7 AS min_length, col8 AS max_length FROM (\n" + \
    "\nUNION ALL\n".join(_profile_one(t, c, s) for t, cols in _SOURCE_COLUMNS.items() for c, s in cols) + \
    ") AS p(table_name, column_name, rows, nulls, distinct_values, col5, col6, col7, col8)"

QUERIES["overlong_values"] = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE length({c}) > 50) AS n_rows, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM {t}"
    for t, cols in _SOURCE_COLUMNS.items() for c, s in cols if s) + "\n) WHERE n_rows > 0"

QUERIES["customer_version_profile"] = """
WITH g AS (SELECT cst_id, count(*) AS rows, count(DISTINCT (cst_id, cst_key, cst_firstname, cst_lastname,
                  cst_marital_status, cst_gndr, cst_create_date)) AS distinct_rows,
                  count(DISTINCT cst_create_date) AS distinct_create_dates,
                  count(*) FILTER (WHERE cst_create_date IS NULL) AS null_create_dates
           FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id HAVING count(*) > 1)
SELECT g.*, coalesce(NOT (e.cst_key IS NOT DISTINCT FROM l.cst_key AND e.cst_firstname IS NOT DISTINCT FROM l.cst_firstname
         AND e.cst_lastname IS NOT DISTINCT FROM l.cst_lastname
         AND e.cst_marital_status IS NOT DISTINCT FROM l.cst_marital_status
         AND e.cst_gndr IS NOT DISTINCT FROM l.cst_gndr
         AND e.cst_create_date IS NOT DISTINCT FROM l.cst_create_date), false) AS choice_matters
FROM g LEFT JOIN s_cust e ON e.cst_id = g.cst_id LEFT JOIN s_cust_latest l ON l.cst_id = g.cst_id
"""

QUERIES["crm_erp_match_rates"] = """
WITH c AS (SELECT cst_id, cst_key FROM s_cust WHERE cst_id IS NOT NULL),
x AS (SELECT c.cst_id,
        (SELECT count(*) FROM s_demo d WHERE d.cid = c.cst_key) AS nd,
        (SELECT count(*) FROM s_loc l WHERE l.cid = c.cst_key) AS nl,
        (SELECT count(*) FROM (SELECT DISTINCT bdate, gen FROM s_demo d WHERE d.cid = c.cst_key)) AS vd,
        (SELECT count(*) FROM (SELECT DISTINCT cntry FROM s_loc l WHERE l.cid = c.cst_key)) AS vl
      FROM c)
SELECT count(*) AS customers, count(*) FILTER (WHERE nd > 0) AS with_demographics,
       count(*) FILTER (WHERE nl > 0) AS with_location, count(*) FILTER (WHERE nd > 0 AND nl > 0) AS with_both,
       count(*) FILTER (WHERE vd > 1) AS demographics_conflicts, count(*) FILTER (WHERE vl > 1) AS location_conflicts,
       (SELECT count(*) FROM s_demo d WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.cst_key = d.cid))
       + (SELECT count(*) FROM s_loc l WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.cst_key = l.cid))
         AS unmatched_erp_rows
FROM x
"""


# Reports over other queries' results.
_CHECK_TABLES = {"t01": "crm_cust_info", "t02": "crm_cust_info", "t03": "crm_cust_info", "t04": "crm_cust_info",
                 "t05": "crm_cust_info", "t06": "crm_prd_info", "t07": "crm_prd_info", "t08": "crm_prd_info",
                 "t09": "crm_prd_info", "t10": "crm_prd_info", "t11": "crm_sales_details",
                 "t12": "crm_sales_details", "t13": "erp_cust_az12", "t14": "erp_cust_az12", "t15": "erp_loc_a101",
                 "t16": "erp_px_cat_g1v2", "t17": "erp_px_cat_g1v2"}
_LISTINGS = ("t04", "t05", "t09", "t14", "t15", "t17")

QUERIES["quality_report"] = "\nUNION ALL\n".join(
    f"SELECT '{cid}' AS check_id, '{t}' AS table_name, (SELECT count(*) FROM ({QUERIES['check_' + cid]})) "
    f"AS offending_rows, "
    + ("CAST(NULL AS BOOLEAN)" if cid in _LISTINGS else
       f"(SELECT count(*) FROM ({QUERIES['check_' + cid]})) = 0")
    + " AS passed"
    for cid, t in _CHECK_TABLES.items())

QUERIES["load_silver"] = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'loaded' AS status, (SELECT count(*) FROM {s}) AS rows_written"
    for t, s in _SILVER_OF.items())

_VIEWS = ("sales_by_product", "sales_by_region", "sales_by_month", "sales_by_quarter", "sales_by_year",
          "customer_behavior", "customer_segments", "sales_trend_monthly", "sales_trend_yearly", "key_metrics")
QUERIES["publish_report_views"] = "\nUNION ALL\n".join(
    f"SELECT '{v}' AS view_name, (SELECT count(*) FROM ({QUERIES[v]})) AS rows" for v in _VIEWS)


# Reports added beyond the original report list.
QUERIES["monthly_sales_by_category"] = """
WITH c AS (SELECT DISTINCT category FROM sales_in_scope),
m AS (SELECT CAST(d AS DATE) AS period_start FROM range(DATE '2020-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)),
s AS (SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS p, sum(sales_amount) AS v, count(*) AS n
      FROM sales_in_scope GROUP BY 1, 2),
f AS (SELECT c.category, m.period_start, coalesce(s.v, 0)::BIGINT AS total_sales, coalesce(s.n, 0)::BIGINT AS order_lines
      FROM c, m LEFT JOIN s ON s.category IS NOT DISTINCT FROM c.category AND s.p = m.period_start)
SELECT *, CASE WHEN sum(total_sales) OVER (PARTITION BY period_start) <> 0
               THEN total_sales::DOUBLE / sum(total_sales) OVER (PARTITION BY period_start) END AS share_of_month
FROM f
"""

QUERIES["customer_churn_risk"] = f"""
WITH g AS ({QUERIES['repeat_purchase_gaps']}),
l AS (SELECT customer_id, max(order_date) AS last_order_date FROM sales_in_scope
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT g.customer_id, g.order_days, g.avg_gap_days, l.last_order_date,
       CAST({AS_OF} - l.last_order_date AS INTEGER) AS days_since_last,
       CASE WHEN g.avg_gap_days > 0 THEN ({AS_OF} - l.last_order_date) / g.avg_gap_days END AS gap_ratio,
       CASE WHEN g.avg_gap_days > 0 THEN ({AS_OF} - l.last_order_date) / g.avg_gap_days > 2.0 END AS at_risk
FROM g JOIN l USING (customer_id)
"""


# Deliveries, customer versions, baskets and restatements.
QUERIES["customer_history"] = """
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cst_id, cst_create_date ORDER BY cst_key NULLS FIRST,
             cst_firstname NULLS FIRST, cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) AS rn
           FROM crm_cust_info WHERE cst_id IS NOT NULL) WHERE rn = 1),
c AS (SELECT cst_id AS customer_id, cst_create_date AS valid_from, cst_key AS customer_number,
             trim(cst_firstname, ' ') AS first_name, trim(cst_lastname, ' ') AS last_name,
             CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
               AS marital_status,
             CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS gender FROM v),
p AS (SELECT *, row_number() OVER w AS n, lag(customer_number) OVER w AS a, lag(first_name) OVER w AS b,
             lag(last_name) OVER w AS c, lag(marital_status) OVER w AS d, lag(gender) OVER w AS e
      FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)),
k AS (SELECT * FROM p WHERE n = 1 OR a IS DISTINCT FROM customer_number OR b IS DISTINCT FROM first_name
        OR c IS DISTINCT FROM last_name OR d <> marital_status OR e <> gender)
SELECT customer_id, valid_from, CAST(lead(valid_from) OVER w - 1 AS DATE) AS valid_to, lead(n) OVER w IS NULL AS is_current,
       customer_number, first_name, last_name, marital_status, gender
FROM k WINDOW w AS (PARTITION BY customer_id ORDER BY n)
"""

_NUMBER = "replace(regexp_replace(upper(trim({c}, ' ')), '^NAS', ''), '-', '')"
QUERIES["customer_key_crosswalk"] = f"""
WITH u AS (SELECT 'erp_cust_az12' AS source, cid FROM erp_cust_az12 UNION ALL SELECT 'erp_loc_a101', cid FROM erp_loc_a101),
g AS (SELECT source, cid, {_NUMBER.format(c='cid')} AS customer_number, count(*) AS source_rows FROM u GROUP BY source, cid)
SELECT source, cid, customer_number, min(cst_id) AS customer_id, count(DISTINCT cst_id) AS candidates,
       any_value(source_rows) AS source_rows
FROM g LEFT JOIN crm_cust_info ON customer_number = {_NUMBER.format(c='cst_key')} AND customer_number <> ''
GROUP BY source, cid, customer_number
"""

QUERIES["deduplicate_sales_lines"] = "SELECT *, count(*) AS copies FROM s_sales GROUP BY ALL"

QUERIES["product_affinity"] = """
WITH b AS (SELECT DISTINCT order_number AS o, product_key AS p FROM sales_in_scope
           WHERE order_number IS NOT NULL AND product_key IS NOT NULL),
s AS (SELECT p, count(*) AS n FROM b GROUP BY p),
t AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.o = y.o AND x.p < y.p GROUP BY ALL)
SELECT product_a, product_b, orders_together, sa.n AS orders_a, sb.n AS orders_b,
       orders_together / sa.n AS confidence_a_to_b, orders_together / sb.n AS confidence_b_to_a,
       orders_together * (SELECT count(DISTINCT o) FROM b)::DOUBLE / (sa.n * sb.n) AS lift
FROM t JOIN s sa ON sa.p = product_a JOIN s sb ON sb.p = product_b
"""

QUERIES["product_profitability"] = f"""
WITH l AS ({QUERIES['product_version_at_order']}),
c AS (SELECT *, coalesce(margin IS NOT NULL AND prd_cost > 0, false) AS costed FROM l
      WHERE sls_order_dt BETWEEN DATE '2020-01-01' AND DATE '2024-12-31')
SELECT sls_prd_key AS product_key, CAST(year(sls_order_dt) AS INTEGER) AS year, sum(sls_sales)::BIGINT AS total_sales,
       count(*) FILTER (WHERE costed) AS costed_lines, count(*) FILTER (WHERE NOT costed) AS uncosted_lines,
       (sum(margin) FILTER (WHERE costed))::BIGINT AS gross_margin,
       (sum(margin) FILTER (WHERE costed))::DOUBLE / nullif(sum(sls_sales) FILTER (WHERE costed), 0) AS margin_rate
FROM c GROUP BY 1, 2
"""

QUERIES["sales_restatements"] = f"""
WITH a AS ({QUERIES['incremental_silver_sales']}),
k AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM crm_sales_details
      WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
nulls AS (SELECT sls_order_dt, sls_sales FROM s_sales WHERE sls_ord_num IS NULL OR sls_prd_key IS NULL),
r AS (SELECT sls_order_dt AS d, 1 AS lb, 0 AS la, sls_sales AS sb, 0 AS sa, 0 AS nw FROM s_sales
      UNION ALL SELECT sls_order_dt, 0, 1, 0, sls_sales, CASE WHEN k.o IS NULL THEN sls_sales ELSE 0 END
                FROM a LEFT JOIN k ON k.o = a.sls_ord_num AND k.p = a.sls_prd_key
      -- Given lines without a whole key stay as they are; they are not new.
      UNION ALL SELECT sls_order_dt, 0, 0, 0, 0, -sls_sales FROM nulls),
g AS (SELECT CAST(date_trunc('month', d) AS DATE) AS order_month, sum(lb)::BIGINT AS lines_before,
             sum(la)::BIGINT AS lines_after, coalesce(sum(sb), 0)::BIGINT AS sales_before,
             coalesce(sum(sa), 0)::BIGINT AS sales_after, coalesce(sum(nw), 0)::BIGINT AS new_sales FROM r GROUP BY 1)
SELECT *, sales_after - new_sales - sales_before AS restated_sales FROM g
"""

QUERIES["verify_extract_completeness"] = """
WITH f AS (SELECT file_name, count(*) FILTER (WHERE line_no > 1) AS delivered,
                  greatest(max(line_no), 0) - count(DISTINCT line_no) FILTER (WHERE line_no >= 1) AS missing
           FROM sales_extract_lines GROUP BY file_name),
n AS (SELECT file_name FROM f UNION SELECT file_name FROM extract_deliveries WHERE source_table = 'sales_extract_lines')
SELECT n.file_name, coalesce(delivered, 0) AS delivered, record_count AS announced, coalesce(missing, 0) AS missing_lines,
       CASE WHEN f.file_name IS NULL THEN 'not_delivered' WHEN d.file_name IS NULL THEN 'not_announced'
            WHEN record_count IS NULL THEN 'no_count' WHEN delivered < record_count THEN 'short'
            WHEN delivered > record_count THEN 'long' WHEN missing > 0 THEN 'gaps' ELSE 'complete' END AS status
FROM n LEFT JOIN f USING (file_name) LEFT JOIN extract_deliveries d USING (file_name)
"""

QUERIES["data_freshness_report"] = """
WITH l AS (SELECT file_name, min(received_at) AS came FROM sales_extract_lines GROUP BY file_name),
f AS (SELECT coalesce(d.file_name, l.file_name) AS name, coalesce(source_table, 'sales_extract_lines') AS source_table,
             CASE WHEN d.file_name IS NULL
                  THEN CAST(try_strptime(regexp_extract(l.file_name, 'sales_details_([0-9]{8})', 1), '%Y%m%d') AS DATE)
                  ELSE business_date END AS newest_business_date,
             due_at, coalesce(received_at, came) AS received_at
      FROM extract_deliveries d FULL JOIN l ON d.file_name = l.file_name),
s AS (SELECT *, CAST(floor((epoch_us(received_at) - epoch_us(due_at)) / 60000000) AS BIGINT) AS lag_minutes,
             CASE WHEN received_at IS NULL THEN 'missing' WHEN due_at IS NULL THEN 'unscheduled'
                  WHEN received_at > due_at THEN 'late' ELSE 'on_time' END AS status FROM f),
t AS (SELECT *, row_number() OVER (PARTITION BY source_table ORDER BY received_at IS NULL,
               newest_business_date DESC NULLS LAST, received_at DESC, name DESC) AS rn,
             max(CASE WHEN received_at IS NULL THEN newest_business_date END) OVER (PARTITION BY source_table) AS gone FROM s)
SELECT 'file' AS level, name, source_table, newest_business_date, due_at, received_at, lag_minutes, status FROM s
UNION ALL
SELECT 'table', source_table, source_table, CASE WHEN received_at IS NOT NULL THEN newest_business_date END,
       CASE WHEN received_at IS NOT NULL THEN due_at END, received_at, lag_minutes,
       CASE WHEN gone > newest_business_date THEN 'missing' ELSE status END
FROM t WHERE rn = 1
"""
