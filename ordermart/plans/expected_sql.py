"""Expected-result SQL (DuckDB dialect) stating what each query returns.

These are test oracles, written independently of the Spark plans: they run
over the landing tables registered as views under their own names
(``order_docs``, ``flat_stage``, ``wh_category``, ...) and use window
functions over explicit document order instead of the library's operators.
Names equal ignoring case and accents are compared as
``lower(strip_accents(name))``.
"""

from __future__ import annotations

# White space stripped from tag ends: the Unicode White_Space characters
# (tab to carriage return, space, U+0085, U+00A0, U+1680, U+2000 to U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000) plus U+001C to U+001F.
_WS = r"[\t-\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _dec(expr: str, p: int, s: int) -> str:
    """Round a double half away from zero from its shortest text; overflow gives null."""
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL({p},{s}))"


_LINES = """
lines AS (
  SELECT batch_date, received_at, id, customer,
         generate_subscripts(products, 1) - 1 AS line_pos, unnest(products) AS line
  FROM order_docs
)"""

_CATEGORIES = """
cat_src AS (
  SELECT line.category AS name, lower(strip_accents(line.category)) AS k,
         batch_date, received_at, id, line_pos FROM lines
),
cat_first AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY batch_date, received_at, id, line_pos, name) AS rn
  FROM cat_src
),
dim_category AS (
  SELECT CAST(row_number() OVER (ORDER BY batch_date, received_at, id, line_pos, name) AS INTEGER) AS category_id,
         name AS category_name
  FROM cat_first WHERE rn = 1
)"""

_TAGS = f"""
tag_raw AS (
  SELECT line.id AS product_id, batch_date, received_at, id, line_pos,
         generate_subscripts(line.tags, 1) AS tag_pos, unnest(line.tags) AS raw
  FROM lines
),
tag_src AS (
  SELECT *, regexp_replace(raw, '^{_WS}+|{_WS}+$', '', 'g') AS tag FROM tag_raw
),
tag_clean AS (
  SELECT *, lower(strip_accents(tag)) AS k FROM tag_src WHERE tag IS NOT NULL AND length(tag) > 0
),
tag_first AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY batch_date, received_at, id, line_pos, tag_pos, tag) AS rn
  FROM tag_clean
),
dim_tag AS (
  SELECT CAST(row_number() OVER (ORDER BY tag) AS INTEGER) AS tag_id, tag AS tag_name
  FROM tag_first WHERE rn = 1
)"""

_PRODUCTS = f"""
prod_first AS (
  SELECT line, row_number() OVER (PARTITION BY line.id ORDER BY batch_date, received_at, id, line_pos) AS rn
  FROM lines
),
dim_product AS (
  SELECT line.id AS product_id, line.title AS product_title, line.description AS product_description,
         {_dec('line.price', 10, 2)} AS product_price, {_dec('line.rating', 3, 2)} AS product_rating,
         line.stock AS product_stock, {_dec('line.weight', 10, 2)} AS product_weight,
         {_dec('line.dimensions.height', 10, 2)} AS product_height,
         {_dec('line.dimensions.width', 10, 2)} AS product_width,
         {_dec('line.dimensions.depth', 10, 2)} AS product_depth,
         line.sku AS product_sku, c.category_id,
         line.price AS raw_price, line.rating AS raw_rating, line.weight AS raw_weight,
         line.dimensions.height AS raw_height, line.dimensions.width AS raw_width,
         line.dimensions.depth AS raw_depth
  FROM prod_first p
  LEFT JOIN dim_category c
    ON lower(strip_accents(p.line.category)) IS NOT DISTINCT FROM lower(strip_accents(c.category_name))
  WHERE rn = 1
)"""

_FACT = f"""
sale_src AS (
  SELECT id AS order_key, line.id AS product_id, customer.id AS customer_id, line.quantity AS quantity,
         line.total AS total, line.discountedTotal AS disc, batch_date, received_at, id, line_pos
  FROM lines
),
sale_first AS (
  SELECT *, row_number() OVER (PARTITION BY order_key, product_id, customer_id, quantity, total, disc
                               ORDER BY batch_date, received_at, id, line_pos) AS rn
  FROM sale_src
),
fact_sales AS (
  SELECT row_number() OVER (ORDER BY batch_date, received_at, id, line_pos) AS sale_id,
         CAST(order_key AS VARCHAR) AS order_id, product_id, customer_id, quantity,
         {_dec('total', 10, 2)} AS sales_total, {_dec('disc', 10, 2)} AS discount_total,
         total AS raw_total, disc AS raw_disc
  FROM sale_first WHERE rn = 1
)"""

_REVIEWS = f"""
rev_lines AS (
  SELECT batch_date, received_at, id, line_pos, line.id AS product_id,
         CASE WHEN len(coalesce(line.reviews, [])) = 0 THEN [NULL] ELSE line.reviews END AS rs
  FROM lines
),
rev_src AS (
  SELECT batch_date, received_at, id, line_pos, product_id,
         generate_subscripts(rs, 1) AS review_pos, unnest(rs) AS r
  FROM rev_lines
),
rev_first AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, r.rating, r.comment, r.date, r.reviewerName, r.reviewerEmail
                               ORDER BY batch_date, received_at, id, line_pos, review_pos) AS rn
  FROM rev_src
),
dim_product_review AS (
  SELECT row_number() OVER (ORDER BY batch_date, received_at, id, line_pos, review_pos) AS review_id,
         product_id, {_dec('r.rating', 3, 2)} AS review_rating, r.comment AS review_comment,
         CASE WHEN regexp_matches(r.date,
              '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?$')
              THEN CAST(try_strptime(substr(r.date, 1, 10), '%Y-%m-%d') AS DATE) END AS review_date,
         r.reviewerName AS reviewer_name, r.reviewerEmail AS reviewer_email,
         r.rating AS raw_rating, r.date AS raw_date
  FROM rev_first WHERE rn = 1
)"""

_CUSTOMERS = f"""
cust_first AS (
  SELECT customer.id AS customer_id, customer,
         row_number() OVER (PARTITION BY customer.id ORDER BY batch_date, received_at, id) AS rn
  FROM order_docs
),
cust AS (SELECT * FROM cust_first WHERE rn = 1),
dim_customer_demo AS (
  SELECT customer_id AS demographics_id,
         CASE WHEN regexp_matches(customer.birthDate, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
              THEN CAST(try_strptime(customer.birthDate, '%Y-%m-%d') AS DATE) END AS customer_birthdate,
         upper(substr(customer.gender, 1, 1)) || lower(substr(customer.gender, 2)) AS customer_gender,
         customer.company.title AS customer_job, customer.birthDate AS raw_birthdate
  FROM cust
),
dim_address AS (
  SELECT customer_id AS address_id, customer.address.address AS address_line,
         customer.address.city AS city, customer.address.state AS state,
         customer.address.postalCode AS postal_code, customer.address.country AS country,
         {_dec('customer.address.coordinates.lat', 10, 6)} AS coordinates_lat,
         {_dec('customer.address.coordinates.lng', 10, 6)} AS coordinates_lng,
         customer.address.coordinates.lat AS raw_lat, customer.address.coordinates.lng AS raw_lng
  FROM cust
),
dim_customer AS (
  SELECT customer_id, customer.firstName AS first_name, customer.lastName AS last_name,
         customer.email AS email, customer_id AS demographics_id, customer_id AS address_id
  FROM cust
)"""

_BRIDGE = """
bridge_product_tag AS (
  SELECT DISTINCT t.product_id, d.tag_id
  FROM tag_clean t JOIN dim_tag d ON t.k = lower(strip_accents(d.tag_name))
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


DIM_CATEGORY_SQL = _with(_LINES, _CATEGORIES) + "SELECT * FROM dim_category"
DIM_TAG_SQL = _with(_LINES, _TAGS) + "SELECT * FROM dim_tag"
DIM_PRODUCT_SQL = _with(_LINES, _CATEGORIES, _PRODUCTS) + "SELECT product_id, product_title, product_description, product_price, product_rating, product_stock, product_weight, product_height, product_width, product_depth, product_sku, category_id FROM dim_product"
BRIDGE_PRODUCT_TAG_SQL = _with(_LINES, _TAGS, _BRIDGE) + "SELECT * FROM bridge_product_tag"
DIM_PRODUCT_REVIEW_SQL = _with(_LINES, _REVIEWS) + "SELECT review_id, product_id, review_rating, review_comment, review_date, reviewer_name, reviewer_email FROM dim_product_review"
DIM_CUSTOMER_DEMO_SQL = _with(_CUSTOMERS) + "SELECT demographics_id, customer_birthdate, customer_gender, customer_job FROM dim_customer_demo"
DIM_ADDRESS_SQL = _with(_CUSTOMERS) + "SELECT address_id, address_line, city, state, postal_code, country, coordinates_lat, coordinates_lng FROM dim_address"
DIM_CUSTOMER_SQL = _with(_CUSTOMERS) + "SELECT * FROM dim_customer"
FACT_SALES_SQL = _with(_LINES, _FACT) + "SELECT sale_id, order_id, product_id, customer_id, quantity, sales_total, discount_total FROM fact_sales"

SALES_BY_CATEGORY_SQL = _with(_LINES, _CATEGORIES, _PRODUCTS, _FACT) + """
SELECT c.category_name, CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.sales_total) AS DECIMAL(20,2)) AS gross, CAST(sum(f.discount_total) AS DECIMAL(20,2)) AS net
FROM fact_sales f
JOIN dim_product p ON f.product_id IS NOT DISTINCT FROM p.product_id
JOIN dim_category c ON p.category_id = c.category_id
GROUP BY c.category_id, c.category_name"""

SALES_BY_CUSTOMER_SQL = _with(_LINES, _FACT, _CUSTOMERS) + """
SELECT f.customer_id, c.first_name, c.last_name,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS n_orders, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.sales_total) AS DECIMAL(20,2)) AS gross, CAST(sum(f.discount_total) AS DECIMAL(20,2)) AS net
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
WHERE f.customer_id IS NOT NULL
GROUP BY f.customer_id, c.first_name, c.last_name"""

TOP_PRODUCTS_BY_REVENUE_SQL = _with(_LINES, _CATEGORIES, _PRODUCTS, _FACT) + """
, net AS (
  SELECT product_id, sum(discount_total) AS net FROM fact_sales
  WHERE product_id IS NOT NULL GROUP BY product_id HAVING sum(discount_total) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY net DESC, n.product_id) AS INTEGER) AS rank, n.product_id,
       p.product_title, CAST(net AS DECIMAL(20,2)) AS net
FROM net n LEFT JOIN dim_product p ON n.product_id = p.product_id
ORDER BY net DESC, n.product_id LIMIT 10"""

SALES_BY_COUNTRY_SQL = _with(_LINES, _FACT, _CUSTOMERS) + """
SELECT a.country, a.state, CAST(count(DISTINCT f.customer_id) AS BIGINT) AS n_customers,
       CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(f.discount_total) AS DECIMAL(20,2)) AS net
FROM fact_sales f
LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN dim_address a ON c.address_id = a.address_id
GROUP BY a.country, a.state"""

TAG_SALES_SQL = _with(_LINES, _TAGS, _BRIDGE, _FACT) + """
, per_product AS (
  SELECT product_id, count(*) AS n_lines, sum(quantity) AS units, sum(discount_total) AS net
  FROM fact_sales GROUP BY product_id
)
SELECT b.tag_id, t.tag_name, CAST(count(DISTINCT b.product_id) AS BIGINT) AS n_products,
       CAST(coalesce(sum(p.n_lines), 0) AS BIGINT) AS n_lines,
       CAST(coalesce(sum(p.units), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(p.net), 0) AS DECIMAL(20,2)) AS net
FROM bridge_product_tag b JOIN dim_tag t ON b.tag_id = t.tag_id
LEFT JOIN per_product p ON b.product_id = p.product_id
GROUP BY b.tag_id, t.tag_name"""

REVIEW_SUMMARY_BY_PRODUCT_SQL = _with(_LINES, _REVIEWS) + """
SELECT product_id, CAST(count(*) AS BIGINT) AS n_review_rows, CAST(count(review_rating) AS BIGINT) AS n_reviews,
       CAST(avg(review_rating) AS DOUBLE) AS avg_rating,
       min(review_date) AS first_review_date, max(review_date) AS last_review_date
FROM dim_product_review GROUP BY product_id"""

WAREHOUSE_ROW_COUNTS_SQL = _with(_LINES, _CATEGORIES, _TAGS, _BRIDGE, _PRODUCTS, _REVIEWS, _CUSTOMERS, _FACT) + """
SELECT 'dim_category' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM dim_category
UNION ALL SELECT 'dim_tag', count(*) FROM dim_tag
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'bridge_product_tag', count(*) FROM bridge_product_tag
UNION ALL SELECT 'dim_product_review', count(*) FROM dim_product_review
UNION ALL SELECT 'dim_customer_demo', count(*) FROM dim_customer_demo
UNION ALL SELECT 'dim_address', count(*) FROM dim_address
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales"""

DAILY_BATCH_VOLUME_SQL = """
SELECT batch_date, CAST(count(*) AS BIGINT) AS n_documents, CAST(count(DISTINCT id) AS BIGINT) AS n_orders,
       CAST(sum(coalesce(len(products), 0)) AS BIGINT) AS n_lines,
       CAST(sum(coalesce(list_sum([coalesce(p.quantity, 0) FOR p IN products]), 0)) AS BIGINT) AS units,
       CAST(count(DISTINCT customer.id) AS BIGINT) AS n_customers
FROM order_docs GROUP BY batch_date"""

LATE_ARRIVALS_BY_BATCH_SQL = """
SELECT batch_date, CAST(count(*) AS BIGINT) AS n_documents,
       CAST(count(*) FILTER (WHERE batch_date - CAST(received_at AS DATE) >= 2) AS BIGINT) AS n_late,
       CAST(max(batch_date - CAST(received_at AS DATE)) AS INTEGER) AS max_delay_days
FROM order_docs GROUP BY batch_date"""

DOCUMENT_REPLAYS_SQL = """
SELECT id AS order_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT batch_date) AS BIGINT) AS n_batches,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch,
       count(DISTINCT (products, total, discountedTotal, totalProducts, totalQuantity, customer)) = 1 AS identical
FROM order_docs GROUP BY id HAVING count(*) > 1"""

ORDER_TOTAL_RECONCILIATION_SQL = f"""
WITH firsts AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_date, received_at) AS rn FROM order_docs
),
sums AS (
  SELECT id,
         {_dec('total', 12, 2)} AS declared_total,
         CAST(coalesce(list_sum([coalesce({_dec('p.total', 12, 2)}, 0) FOR p IN products]), 0) AS DECIMAL(12,2)) AS lines_total,
         totalQuantity AS declared_quantity,
         CAST(coalesce(list_sum([coalesce(p.quantity, 0) FOR p IN products]), 0) AS BIGINT) AS lines_quantity,
         totalProducts AS declared_products,
         CAST(coalesce(len(products), 0) AS INTEGER) AS n_lines
  FROM firsts WHERE rn = 1
)
SELECT id AS order_id, declared_total, lines_total, declared_quantity, lines_quantity, declared_products, n_lines
FROM sums
WHERE declared_total IS DISTINCT FROM lines_total
   OR CAST(declared_quantity AS BIGINT) IS DISTINCT FROM lines_quantity
   OR declared_products IS DISTINCT FROM n_lines"""

PRODUCT_ATTRIBUTE_CONFLICTS_SQL = _with(_LINES) + """
, v AS (
  SELECT line.id AS product_id, line.price AS price,
         (line.title, line.description, line.category, line.price, line.rating, line.stock, line.sku,
          line.weight, line.dimensions) AS version,
         row_number() OVER (PARTITION BY line.id ORDER BY batch_date, received_at, id, line_pos) AS rn
  FROM lines WHERE line.id IS NOT NULL
)
SELECT product_id, CAST(count(DISTINCT version) AS BIGINT) AS n_versions,
       CAST(count(DISTINCT price) AS BIGINT) AS n_prices, min(price) AS min_price, max(price) AS max_price,
       max(price) FILTER (WHERE rn = 1) AS first_price
FROM v GROUP BY product_id HAVING count(DISTINCT version) > 1"""

CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = """
WITH d AS (
  SELECT customer.id AS customer_id, customer.email AS email, batch_date, received_at, id FROM order_docs
  WHERE customer.id IS NOT NULL
),
e AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_date, received_at, id) AS first_rn,
         row_number() OVER (PARTITION BY customer_id ORDER BY batch_date DESC, received_at DESC, id DESC) AS last_rn
  FROM d WHERE email IS NOT NULL
),
counts AS (SELECT customer_id, count(*) AS n_documents FROM d GROUP BY customer_id)
SELECT e.customer_id, CAST(count(DISTINCT email) AS BIGINT) AS n_emails, CAST(max(c.n_documents) AS BIGINT) AS n_documents,
       max(email) FILTER (WHERE first_rn = 1) AS first_email, max(email) FILTER (WHERE last_rn = 1) AS last_email
FROM e JOIN counts c ON e.customer_id = c.customer_id
GROUP BY e.customer_id HAVING count(DISTINCT email) > 1"""

EXPLODE_PRODUCTS_SQL = """
WITH padded AS (
  SELECT *, CASE WHEN len(coalesce(products, [])) = 0 THEN [NULL] ELSE products END AS ps FROM order_docs
),
l AS (
  SELECT id, customer, batch_date, received_at, len(products) AS n,
         generate_subscripts(ps, 1) - 1 AS pos, unnest(ps) AS line FROM padded
)
SELECT id AS order_id, CASE WHEN coalesce(n, 0) > 0 THEN CAST(pos AS INTEGER) END AS line_pos,
       line.id AS product_id, line.title AS product_title, line.category AS product_category,
       line.price AS product_price, line.quantity AS product_quantity, line.total AS product_total,
       line.discountedTotal AS product_discountedTotal,
       CAST(len(line.tags) AS INTEGER) AS n_tags, CAST(len(line.reviews) AS INTEGER) AS n_reviews,
       customer.id AS customer_id, batch_date, received_at
FROM l"""

CAPITALIZE_GENDER_SQL = """
SELECT raw_gender, g AS gender, CASE WHEN g IS NOT NULL THEN g IN ('Male', 'Female') END AS allowed
FROM (SELECT DISTINCT customer.gender AS raw_gender,
             upper(substr(customer.gender, 1, 1)) || lower(substr(customer.gender, 2)) AS g
      FROM order_docs)"""

STRIP_TAGS_SQL = f"""
WITH t AS (SELECT DISTINCT unnest(line.tags) AS raw_tag FROM (SELECT unnest(products) AS line FROM order_docs))
SELECT raw_tag, regexp_replace(raw_tag, '^{_WS}+|{_WS}+$', '', 'g') AS tag FROM t WHERE raw_tag IS NOT NULL"""

REVIEW_DATE_SQL = """
WITH t AS (
  SELECT DISTINCT r.date AS date_text
  FROM (SELECT unnest(line.reviews) AS r FROM (SELECT unnest(products) AS line FROM order_docs))
  WHERE r.date IS NOT NULL
),
d AS (
  SELECT date_text,
         CASE WHEN regexp_matches(date_text,
              '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$')
              THEN CAST(try_strptime(substr(date_text, 1, 10), '%Y-%m-%d') AS DATE) END AS review_date
  FROM t
)
SELECT date_text, review_date, review_date IS NOT NULL AS valid FROM d"""

CONTINUE_KEYS_SQL = _with(_LINES) + """
, inc AS (
  SELECT line.category AS name, lower(strip_accents(line.category)) AS k, batch_date, received_at, id, line_pos
  FROM lines WHERE line.category IS NOT NULL
),
new_first AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY batch_date, received_at, id, line_pos, name) AS rn
  FROM inc WHERE k NOT IN (SELECT lower(strip_accents(category_name)) FROM wh_category)
)
SELECT category_id, category_name FROM wh_category
UNION ALL
SELECT CAST((SELECT coalesce(max(category_id), 0) FROM wh_category)
            + row_number() OVER (ORDER BY batch_date, received_at, id, line_pos, name) AS INTEGER), name
FROM new_first WHERE rn = 1"""

CHECK_RATING_RANGE_SQL = _with(_LINES, _REVIEWS) + """
SELECT 'dim_product_review' AS table_name, 'rating_range' AS rule, 'review_rating' AS column_name,
       CAST(review_id AS VARCHAR) AS row_key
FROM dim_product_review WHERE review_rating < 0 OR review_rating > 5"""

CHECK_GENDER_DOMAIN_SQL = _with(_CUSTOMERS) + """
SELECT DISTINCT 'dim_customer_demo' AS table_name, 'gender_domain' AS rule, 'customer_gender' AS column_name,
       CAST(demographics_id AS VARCHAR) AS row_key
FROM dim_customer_demo WHERE customer_gender IS NOT NULL AND customer_gender NOT IN ('Male', 'Female')"""

# Number text in the extract: trimmed, decimal with sign, fraction and exponent.
_NUM = "TRY_CAST(trim({c}) AS DECIMAL({p},{s}))"


def _num(c: str, p: int, s: int) -> str:
    return _NUM.format(c=c, p=p, s=s)


def _int(c: str, t: str) -> str:
    return f"TRY_CAST({_num(c, 38, 0)} AS {t})"


COERCE_TYPES_SQL = f"""
SELECT row_no, order_id, {_int('product_id', 'BIGINT')} AS product_id,
       {_num('product_price', 10, 2)} AS product_price, {_num('product_rating', 3, 2)} AS product_rating,
       {_int('product_stock', 'INTEGER')} AS product_stock, {_num('product_weight', 10, 2)} AS product_weight,
       {_num('product_review_rating', 3, 2)} AS review_rating, {_int('product_quantity', 'INTEGER')} AS product_quantity,
       {_num('product_total', 10, 2)} AS product_total,
       {_num('product_discountedTotal', 10, 2)} AS product_discountedTotal,
       {_int('customer_id', 'BIGINT')} AS customer_id,
       CASE WHEN regexp_matches(customer_birthDate, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
            THEN CAST(try_strptime(customer_birthDate, '%Y-%m-%d') AS DATE) END AS birth_date,
       {_num('customer_address_coordinates_lat', 10, 6)} AS coordinates_lat,
       {_num('customer_address_coordinates_lng', 10, 6)} AS coordinates_lng
FROM flat_stage"""

FACT_SALES_FROM_STAGE_SQL = f"""
WITH typed AS (
  SELECT row_no, order_id, {_int('product_id', 'BIGINT')} AS product_id, {_int('customer_id', 'BIGINT')} AS customer_id,
         {_int('product_quantity', 'INTEGER')} AS quantity, {_num('product_total', 10, 2)} AS sales_total,
         {_num('product_discountedTotal', 10, 2)} AS discount_total
  FROM flat_stage
),
firsts AS (
  SELECT order_id, product_id, customer_id, quantity, sales_total, discount_total, min(row_no) AS first_row
  FROM typed WHERE product_id IS NOT NULL
  GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY first_row) AS sale_id, order_id, product_id, customer_id, quantity,
       sales_total, discount_total
FROM firsts"""

_ALL_TABLES = (_LINES, _CATEGORIES, _TAGS, _BRIDGE, _PRODUCTS, _REVIEWS, _CUSTOMERS, _FACT)

CHECK_NOT_NULL_SQL = _with(*_ALL_TABLES) + """
SELECT DISTINCT * FROM (
  SELECT 'dim_category' AS table_name, 'not_null' AS rule, 'category_name' AS column_name,
         CAST(category_id AS VARCHAR) AS row_key FROM dim_category WHERE category_name IS NULL
  UNION ALL SELECT 'dim_product', 'not_null', 'product_id', NULL FROM dim_product WHERE product_id IS NULL
  UNION ALL SELECT 'dim_product', 'not_null', 'product_title', CAST(product_id AS VARCHAR)
            FROM dim_product WHERE product_title IS NULL
  UNION ALL SELECT 'dim_product', 'not_null', 'product_price', CAST(product_id AS VARCHAR)
            FROM dim_product WHERE raw_price IS NULL
  UNION ALL SELECT 'bridge_product_tag', 'not_null', 'product_id', NULL FROM bridge_product_tag WHERE product_id IS NULL
  UNION ALL SELECT 'dim_customer_demo', 'not_null', 'demographics_id', NULL FROM dim_customer_demo
            WHERE demographics_id IS NULL
  UNION ALL SELECT 'dim_customer_demo', 'not_null', 'customer_birthdate', CAST(demographics_id AS VARCHAR)
            FROM dim_customer_demo WHERE raw_birthdate IS NULL
  UNION ALL SELECT 'dim_customer_demo', 'not_null', 'customer_gender', CAST(demographics_id AS VARCHAR)
            FROM dim_customer_demo WHERE customer_gender IS NULL
  UNION ALL SELECT 'dim_address', 'not_null', 'address_id', NULL FROM dim_address WHERE address_id IS NULL
  UNION ALL SELECT 'dim_customer', 'not_null', 'customer_id', NULL FROM dim_customer WHERE customer_id IS NULL
)"""


def _too_long(table: str, column: str, key: str, limit: int) -> str:
    return (f"SELECT '{table}', 'value_fits', '{column}', CAST({key} AS VARCHAR) FROM {table} "
            f"WHERE length({column}) > {limit}")


def _too_many_bytes(table: str, column: str, key: str) -> str:
    return (f"SELECT '{table}', 'value_fits', '{column}', CAST({key} AS VARCHAR) FROM {table} "
            f"WHERE strlen({column}) > 65535")


def _lost(table: str, column: str, raw: str, key: str) -> str:
    return (f"SELECT '{table}', 'value_fits', '{column}', CAST({key} AS VARCHAR) FROM {table} "
            f"WHERE {raw} IS NOT NULL AND {column} IS NULL")


CHECK_VALUE_FITS_SQL = _with(*_ALL_TABLES) + "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join([
    _too_long("dim_category", "category_name", "category_id", 255),
    _too_long("dim_tag", "tag_name", "tag_id", 255),
    _too_long("dim_product", "product_title", "product_id", 255),
    _too_many_bytes("dim_product", "product_description", "product_id"),
    _lost("dim_product", "product_price", "raw_price", "product_id"),
    _lost("dim_product", "product_rating", "raw_rating", "product_id"),
    _lost("dim_product", "product_weight", "raw_weight", "product_id"),
    _lost("dim_product", "product_height", "raw_height", "product_id"),
    _lost("dim_product", "product_width", "raw_width", "product_id"),
    _lost("dim_product", "product_depth", "raw_depth", "product_id"),
    _too_long("dim_product", "product_sku", "product_id", 100),
    _lost("dim_product_review", "review_rating", "raw_rating", "review_id"),
    _too_many_bytes("dim_product_review", "review_comment", "review_id"),
    _lost("dim_product_review", "review_date", "raw_date", "review_id"),
    _too_long("dim_product_review", "reviewer_name", "review_id", 255),
    _too_long("dim_product_review", "reviewer_email", "review_id", 255),
    _lost("dim_customer_demo", "customer_birthdate", "raw_birthdate", "demographics_id"),
    _too_long("dim_customer_demo", "customer_job", "demographics_id", 255),
    _too_long("dim_address", "address_line", "address_id", 255),
    _too_long("dim_address", "city", "address_id", 100),
    _too_long("dim_address", "state", "address_id", 100),
    _too_long("dim_address", "postal_code", "address_id", 20),
    _too_long("dim_address", "country", "address_id", 100),
    _lost("dim_address", "coordinates_lat", "raw_lat", "address_id"),
    _lost("dim_address", "coordinates_lng", "raw_lng", "address_id"),
    _too_long("dim_customer", "first_name", "customer_id", 100),
    _too_long("dim_customer", "last_name", "customer_id", 100),
    _too_long("dim_customer", "email", "customer_id", 255),
    _too_long("fact_sales", "order_id", "sale_id", 100),
    _lost("fact_sales", "sales_total", "raw_total", "sale_id"),
    _lost("fact_sales", "discount_total", "raw_disc", "sale_id"),
]) + "\n)"


FLATTEN_STRUCTS_SQL = """
SELECT id AS order_id, customer.id AS customer_id, customer.firstName AS customer_firstName,
       customer.lastName AS customer_lastName, customer.gender AS customer_gender,
       customer.email AS customer_email, customer.birthDate AS customer_birthDate,
       customer.address.address AS customer_address_address, customer.address.city AS customer_address_city,
       customer.address.state AS customer_address_state, customer.address.stateCode AS customer_address_stateCode,
       customer.address.postalCode AS customer_address_postalCode,
       customer.address.coordinates.lat AS customer_address_coordinates_lat,
       customer.address.coordinates.lng AS customer_address_coordinates_lng,
       customer.address.country AS customer_address_country, customer.company.title AS customer_company_title,
       customer.company.department AS customer_company_department, customer.password AS customer_password,
       customer.ssn AS customer_ssn, customer.bank.cardNumber AS customer_bank_cardNumber,
       customer.bank.currency AS customer_bank_currency, total AS order_total,
       discountedTotal AS order_discountedTotal, totalProducts AS order_totalProducts,
       totalQuantity AS order_totalQuantity, batch_date, received_at
FROM order_docs"""

EXPLODE_REVIEWS_SQL = """
WITH padded AS (
  SELECT *, CASE WHEN len(coalesce(products, [])) = 0 THEN [NULL] ELSE products END AS ps FROM order_docs
),
l AS (
  SELECT id, customer, batch_date, len(products) AS n,
         generate_subscripts(ps, 1) - 1 AS pos, unnest(ps) AS line FROM padded
),
l2 AS (
  SELECT *, len(line.reviews) AS nr,
         CASE WHEN len(coalesce(line.reviews, [])) = 0 THEN [NULL] ELSE line.reviews END AS rs FROM l
),
r AS (SELECT *, generate_subscripts(rs, 1) - 1 AS rpos, unnest(rs) AS rv FROM l2)
SELECT id AS order_id, CASE WHEN coalesce(n, 0) > 0 THEN CAST(pos AS INTEGER) END AS line_pos,
       CASE WHEN coalesce(nr, 0) > 0 THEN CAST(rpos AS INTEGER) END AS review_pos,
       line.id AS product_id, rv.rating AS review_rating, rv.comment AS review_comment,
       rv.date AS review_date, rv.reviewerName AS reviewer_name, rv.reviewerEmail AS reviewer_email,
       customer.id AS customer_id, batch_date
FROM r"""

_CONTINUED_CATEGORIES = """
inc AS (
  SELECT line.category AS name, lower(strip_accents(line.category)) AS k, batch_date, received_at, id, line_pos
  FROM lines WHERE line.category IS NOT NULL
),
new_first AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY batch_date, received_at, id, line_pos, name) AS rn
  FROM inc WHERE k NOT IN (SELECT lower(strip_accents(category_name)) FROM wh_category)
),
continued AS (
  SELECT category_id, category_name FROM wh_category
  UNION ALL
  SELECT CAST((SELECT coalesce(max(category_id), 0) FROM wh_category)
              + row_number() OVER (ORDER BY batch_date, received_at, id, line_pos, name) AS INTEGER), name
  FROM new_first WHERE rn = 1
)"""

INSERT_IF_ABSENT_SQL = _with(_LINES, _CONTINUED_CATEGORIES) + f"""
, prod_first AS (
  SELECT line, row_number() OVER (PARTITION BY line.id ORDER BY batch_date, received_at, id, line_pos) AS rn
  FROM lines
)
SELECT * FROM wh_product
UNION ALL
SELECT line.id, line.title, line.description, {_dec('line.price', 10, 2)}, {_dec('line.rating', 3, 2)},
       line.stock, {_dec('line.weight', 10, 2)}, {_dec('line.dimensions.height', 10, 2)},
       {_dec('line.dimensions.width', 10, 2)}, {_dec('line.dimensions.depth', 10, 2)}, line.sku, c.category_id
FROM prod_first p
LEFT JOIN continued c ON lower(strip_accents(p.line.category)) = lower(strip_accents(c.category_name))
WHERE rn = 1 AND line.id IS NOT NULL AND line.id NOT IN (SELECT product_id FROM wh_product)"""

CHECK_FOREIGN_KEYS_SQL = _with(*_ALL_TABLES) + """
SELECT DISTINCT * FROM (
  SELECT 'dim_product' AS table_name, 'foreign_key' AS rule, 'category_id' AS column_name,
         CAST(product_id AS VARCHAR) AS row_key
  FROM dim_product WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM dim_category)
  UNION ALL SELECT 'bridge_product_tag', 'foreign_key', 'product_id', CAST(product_id AS VARCHAR) || '|' || CAST(tag_id AS VARCHAR)
  FROM bridge_product_tag WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'bridge_product_tag', 'foreign_key', 'tag_id', CAST(product_id AS VARCHAR) || '|' || CAST(tag_id AS VARCHAR)
  FROM bridge_product_tag WHERE tag_id NOT IN (SELECT tag_id FROM dim_tag)
  UNION ALL SELECT 'dim_product_review', 'foreign_key', 'product_id', CAST(review_id AS VARCHAR)
  FROM dim_product_review WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'dim_customer', 'foreign_key', 'demographics_id', CAST(customer_id AS VARCHAR)
  FROM dim_customer WHERE demographics_id IS NOT NULL AND demographics_id NOT IN (SELECT demographics_id FROM dim_customer_demo WHERE demographics_id IS NOT NULL)
  UNION ALL SELECT 'dim_customer', 'foreign_key', 'address_id', CAST(customer_id AS VARCHAR)
  FROM dim_customer WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM dim_address WHERE address_id IS NOT NULL)
  UNION ALL SELECT 'fact_sales', 'foreign_key', 'product_id', CAST(sale_id AS VARCHAR)
  FROM fact_sales WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'fact_sales', 'foreign_key', 'customer_id', CAST(sale_id AS VARCHAR)
  FROM fact_sales WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
)"""


def _union_distinct(*queries: str) -> str:
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(f"SELECT * FROM ({q})" for q in queries) + "\n)"



EXPLODE_TAGS_SQL = _with(_LINES) + """
, t AS (
  SELECT id, line_pos, line.id AS product_id, generate_subscripts(line.tags, 1) - 1 AS tag_pos,
         unnest(line.tags) AS tag
  FROM lines
)
SELECT id AS order_id, CAST(line_pos AS INTEGER) AS line_pos, CAST(tag_pos AS INTEGER) AS tag_pos,
       product_id, tag
FROM t"""

DISTINCT_TAGS_SQL = _with(_LINES, _TAGS) + "SELECT DISTINCT tag FROM tag_clean"

UNIQUE_NAMES_SQL = _with(_LINES) + """
, c AS (
  SELECT line.category AS name, lower(strip_accents(line.category)) AS k,
         row_number() OVER (PARTITION BY lower(strip_accents(line.category))
                            ORDER BY batch_date, received_at, id, line_pos, line.category) AS rn
  FROM lines WHERE line.category IS NOT NULL
)
SELECT max(name) FILTER (WHERE rn = 1) AS category_name, CAST(count(DISTINCT name) AS BIGINT) AS n_spellings
FROM c GROUP BY k"""

SURROGATE_KEYS_SQL = """
WITH f AS (
  SELECT id, batch_date, received_at,
         row_number() OVER (PARTITION BY id ORDER BY batch_date, received_at) AS rn
  FROM order_docs
)
SELECT row_number() OVER (ORDER BY batch_date, received_at, id) AS order_key, id AS order_id
FROM f WHERE rn = 1"""

DROP_NULL_TAGS_SQL = """
SELECT row_no, product_id, product_tags FROM flat_stage WHERE product_tags IS NOT NULL"""

COPY_KEY_SQL = """
SELECT DISTINCT customer.id AS customer_id, customer.id AS demographics_id, customer.id AS address_id
FROM order_docs"""

FIRST_PER_KEY_SQL = _with(_LINES) + """
, p AS (
  SELECT line, row_number() OVER (PARTITION BY line.id ORDER BY batch_date, received_at, id, line_pos) AS rn
  FROM lines
)
SELECT line.id AS product_id, line.title AS product_title, line.description AS product_description,
       line.category AS category, line.price AS price, line.rating AS rating, line.stock AS product_stock,
       line.sku AS product_sku, line.weight AS weight, line.dimensions.height AS height,
       line.dimensions.width AS width, line.dimensions.depth AS depth
FROM p WHERE rn = 1"""

LOOKUP_CATEGORY_SQL = _with(_LINES, _CATEGORIES) + """
SELECT l.id AS order_id, CAST(l.line_pos AS INTEGER) AS line_pos, l.line.id AS product_id,
       l.line.category AS category, c.category_id
FROM lines l LEFT JOIN dim_category c
  ON lower(strip_accents(l.line.category)) IS NOT DISTINCT FROM lower(strip_accents(c.category_name))"""

DISTINCT_ROWS_SQL = _with(_LINES) + """
, s AS (
  SELECT id AS order_id, line.id AS product_id, customer.id AS customer_id, line.quantity AS quantity,
         line.total AS total, line.discountedTotal AS discountedTotal, batch_date, received_at, line_pos,
         row_number() OVER (PARTITION BY id, line.id, customer.id, line.quantity, line.total, line.discountedTotal
                            ORDER BY batch_date, received_at, id, line_pos) AS rn
  FROM lines
)
SELECT order_id, product_id, customer_id, quantity, total, discountedTotal,
       batch_date AS first_batch_date, received_at AS first_received_at,
       CAST(line_pos AS INTEGER) AS first_line_pos
FROM s WHERE rn = 1"""

LOAD_WAREHOUSE_SQL = _union_distinct(CHECK_NOT_NULL_SQL, CHECK_RATING_RANGE_SQL, CHECK_GENDER_DOMAIN_SQL,
                                     CHECK_VALUE_FITS_SQL, CHECK_FOREIGN_KEYS_SQL)

CUSTOMER_RETENTION_SQL = """
WITH p AS (
  SELECT id, customer.id AS c, CAST(date_trunc('week', min(received_at)) AS DATE) AS week
  FROM order_docs WHERE len(products) > 0 AND customer.id IS NOT NULL GROUP BY ALL
),
w AS (SELECT DISTINCT c, week, min(week) OVER (PARTITION BY c) AS cohort_week FROM p),
s AS (SELECT cohort_week, count(DISTINCT c) AS cohort_size FROM w GROUP BY 1)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_since, count(*) AS n_customers,
       cohort_size, count(*) / cohort_size AS share
FROM w JOIN s USING (cohort_week) GROUP BY cohort_week, week, cohort_size"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _with(_LINES, _FACT) + """
, o AS (SELECT DISTINCT order_id, product_id FROM fact_sales WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM o GROUP BY 1),
p AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS n FROM o a JOIN o b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2 HAVING count(*) > 1)
SELECT a AS product_a, b AS product_b, p.n AS n_orders, x.n AS n_orders_a, y.n AS n_orders_b,
       p.n * (SELECT count(DISTINCT order_id) FROM o) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM p JOIN n x ON a = x.product_id JOIN n y ON b = y.product_id"""

DIM_CUSTOMER_HISTORY_SQL = f"""
WITH d AS (
  SELECT id, batch_date, received_at, customer FROM order_docs WHERE customer.id IS NOT NULL
  UNION ALL SELECT id, batch_date, received_at, customer FROM customer_docs WHERE customer.id IS NOT NULL
),
v AS (
  SELECT customer.id AS customer_id, batch_date, received_at, id, {{{{
    'first_name': customer.firstName, 'last_name': customer.lastName, 'email': customer.email,
    'address_line': customer.address.address, 'city': customer.address.city, 'state': customer.address.state,
    'postal_code': customer.address.postalCode, 'country': customer.address.country,
    'coordinates_lat': {_dec('customer.address.coordinates.lat', 10, 6)},
    'coordinates_lng': {_dec('customer.address.coordinates.lng', 10, 6)}}}}} AS a
  FROM d
),
l AS (SELECT *, lag(a) OVER w AS b, row_number() OVER w AS rn FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY batch_date, received_at, id)),
k AS (SELECT *, row_number() OVER w AS version, lead(batch_date) OVER w AS valid_to FROM l WHERE rn = 1 OR a IS DISTINCT FROM b
      WINDOW w AS (PARTITION BY customer_id ORDER BY batch_date, received_at, id))
SELECT customer_id, CAST(version AS INTEGER) AS version, a.*,
       CASE WHEN version = 1 THEN [] ELSE list_filter([{{changed}}], lambda x: x IS NOT NULL) END AS changed,
       batch_date AS valid_from, valid_to
FROM k""".format(changed=", ".join(
    f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in (
        "first_name", "last_name", "email", "address_line", "city", "state", "postal_code", "country",
        "coordinates_lat", "coordinates_lng")))

SALES_MART_SQL = _with(_LINES, _CATEGORIES, _TAGS, _BRIDGE, _PRODUCTS, _CUSTOMERS, _FACT) + """
, days AS (
  SELECT order_key, product_id, customer_id, quantity, total, disc, CAST(min(received_at) AS DATE) AS sale_date FROM sale_src GROUP BY ALL
),
names AS (SELECT product_id, list_sort(list(DISTINCT tag_name)) AS tags FROM bridge_product_tag JOIN dim_tag USING (tag_id) GROUP BY 1)
SELECT f.sale_id, d.sale_date, f.order_id, f.product_id, p.product_title, c.category_name, coalesce(n.tags, []) AS tags,
       f.customer_id, e.customer_gender, e.customer_job, a.city, a.state, a.country, f.quantity, f.sales_total, f.discount_total
FROM fact_sales f
JOIN days d ON f.order_id = CAST(d.order_key AS VARCHAR) AND f.product_id IS NOT DISTINCT FROM d.product_id
  AND f.customer_id IS NOT DISTINCT FROM d.customer_id AND f.quantity IS NOT DISTINCT FROM d.quantity
  AND f.raw_total IS NOT DISTINCT FROM d.total AND f.raw_disc IS NOT DISTINCT FROM d.disc
LEFT JOIN dim_product p ON f.product_id = p.product_id LEFT JOIN dim_category c USING (category_id)
LEFT JOIN names n ON f.product_id = n.product_id
LEFT JOIN dim_customer_demo e ON f.customer_id = e.demographics_id LEFT JOIN dim_address a ON f.customer_id = a.address_id"""

EXPECTED_SQL: dict[str, str] = {
    "dim_category": DIM_CATEGORY_SQL,
    "dim_tag": DIM_TAG_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "bridge_product_tag": BRIDGE_PRODUCT_TAG_SQL,
    "dim_product_review": DIM_PRODUCT_REVIEW_SQL,
    "dim_customer_demo": DIM_CUSTOMER_DEMO_SQL,
    "dim_address": DIM_ADDRESS_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "fact_sales": FACT_SALES_SQL,
    "sales_by_category": SALES_BY_CATEGORY_SQL,
    "sales_by_customer": SALES_BY_CUSTOMER_SQL,
    "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE_SQL,
    "sales_by_country": SALES_BY_COUNTRY_SQL,
    "tag_sales": TAG_SALES_SQL,
    "review_summary_by_product": REVIEW_SUMMARY_BY_PRODUCT_SQL,
    "warehouse_row_counts": WAREHOUSE_ROW_COUNTS_SQL,
    "daily_batch_volume": DAILY_BATCH_VOLUME_SQL,
    "late_arrivals_by_batch": LATE_ARRIVALS_BY_BATCH_SQL,
    "document_replays": DOCUMENT_REPLAYS_SQL,
    "order_total_reconciliation": ORDER_TOTAL_RECONCILIATION_SQL,
    "product_attribute_conflicts": PRODUCT_ATTRIBUTE_CONFLICTS_SQL,
    "customer_attribute_conflicts": CUSTOMER_ATTRIBUTE_CONFLICTS_SQL,
    "explode_products": EXPLODE_PRODUCTS_SQL,
    "capitalize_gender": CAPITALIZE_GENDER_SQL,
    "strip_tags": STRIP_TAGS_SQL,
    "review_date": REVIEW_DATE_SQL,
    "continue_keys": CONTINUE_KEYS_SQL,
    "check_rating_range": CHECK_RATING_RANGE_SQL,
    "check_gender_domain": CHECK_GENDER_DOMAIN_SQL,
    "coerce_types": COERCE_TYPES_SQL,
    "fact_sales_from_stage": FACT_SALES_FROM_STAGE_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_value_fits": CHECK_VALUE_FITS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "flatten_structs": FLATTEN_STRUCTS_SQL,
    "explode_reviews": EXPLODE_REVIEWS_SQL,
    "insert_if_absent": INSERT_IF_ABSENT_SQL,
    "load_warehouse": LOAD_WAREHOUSE_SQL,
    "explode_tags": EXPLODE_TAGS_SQL,
    "distinct_tags": DISTINCT_TAGS_SQL,
    "unique_names": UNIQUE_NAMES_SQL,
    "surrogate_keys": SURROGATE_KEYS_SQL,
    "drop_null_tags": DROP_NULL_TAGS_SQL,
    "copy_key": COPY_KEY_SQL,
    "first_per_key": FIRST_PER_KEY_SQL,
    "lookup_category": LOOKUP_CATEGORY_SQL,
    "distinct_rows": DISTINCT_ROWS_SQL,
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "dim_customer_history": DIM_CUSTOMER_HISTORY_SQL,
    "sales_mart": SALES_MART_SQL,
}
