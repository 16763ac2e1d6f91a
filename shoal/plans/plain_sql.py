"""Reference SQL implementations of the relational jobs over the source tables.

The queries target DuckDB and favour clarity over scalability. Tests compare job output against them.
"""

from shoal.features.orders import PATTERN_FEATURES
from shoal.features.products import PRODUCT_FEATURES
from shoal.features.suppliers import SUPPLIER_FEATURES


def _per_product_feature(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(feature) for feature in PRODUCT_FEATURES)


WAREHOUSE_ORDER_LINES_SQL = """
SELECT l_orderkey AS order_id, l_partkey AS product_id, l_suppkey AS supplier_id,
       l_extendedprice / nullif(l_quantity, 0) AS unit_price, l_quantity AS quantity
FROM lineitem
"""

PRODUCT_FEATURES_TEMPLATE = """
SELECT p.product_id, p.product_name, avg(d.unit_price) AS avg_price, count(DISTINCT d.order_id) AS order_count,
       avg(d.quantity) AS avg_quantity_per_order, count(DISTINCT h.customer_id) AS unique_customers
FROM products p
LEFT JOIN {lines} d ON d.product_id = p.product_id
LEFT JOIN order_headers h ON h.order_id = d.order_id
GROUP BY p.product_id, p.product_name
"""
PRODUCT_FEATURES_SQL = PRODUCT_FEATURES_TEMPLATE.format(lines="order_details")

SUPPLIER_FEATURES_TEMPLATE = """
SELECT s.supplier_id, s.company_name, count(DISTINCT p.product_id) AS product_count,
       coalesce(sum(d.quantity), 0) AS total_sales, coalesce(avg(p.unit_price), 0) AS avg_price,
       count(DISTINCT d.order_id) AS customer_count
FROM suppliers s
LEFT JOIN {products} p ON p.supplier_id = s.supplier_id
LEFT JOIN order_details d ON d.product_id = p.product_id
GROUP BY s.supplier_id, s.company_name
"""
SUPPLIER_FEATURES_SQL = SUPPLIER_FEATURES_TEMPLATE.format(products="products")

COUNTRY_FEATURES_SQL = """
SELECT country, count(DISTINCT order_id) AS total_orders, avg(unit_price * quantity) AS avg_order_amount,
       avg(quantity) AS avg_products_per_order
FROM customers JOIN order_headers USING (customer_id) JOIN order_details USING (order_id)
GROUP BY country
"""

PREPARED_PRODUCTS_SQL = f"""
SELECT product_id, {_per_product_feature("coalesce(nullif({0}::DOUBLE, 'NaN'::DOUBLE), 0) AS {0}")}
FROM ({PRODUCT_FEATURES_SQL})
"""

_Z_SCORE = "coalesce(({0} - avg({0}) OVER ()) / nullif(stddev_pop({0}) OVER (), 0), 0) AS z_{0}"
STANDARDIZED_PRODUCTS_SQL = f"SELECT product_id, {_per_product_feature(_Z_SCORE)} FROM ({PREPARED_PRODUCTS_SQL})"

_ROBUST_SCORE = (
    "({0} - q_{0}[2]) / if(q_{0}[3] - q_{0}[1] < 1e-9, 1, q_{0}[3] - q_{0}[1]) AS r_{0}"
)
ROBUSTLY_SCALED_PRODUCTS_SQL = f"""
SELECT product_id, {_per_product_feature(_ROBUST_SCORE)}
FROM (
    SELECT *, {_per_product_feature("quantile_cont({0}, [0.25, 0.5, 0.75]) OVER () AS q_{0}")}
    FROM ({PREPARED_PRODUCTS_SQL})
)
"""

PRODUCT_NEIGHBOR_DISTANCES_SQL = f"""
WITH points AS MATERIALIZED ({STANDARDIZED_PRODUCTS_SQL}),
nearest AS (
    SELECT a.product_id, min(sqrt({_per_product_feature("(a.z_{0} - b.z_{0}) ** 2", " + ")}), 5) AS distances
    FROM points a, points b
    GROUP BY a.product_id
)
SELECT product_id, unnest([1, 2, 3, 4, 5]) AS rank, unnest(distances) AS distance FROM nearest
"""

PRODUCT_DISTANCE_CURVE_SQL = f"""
SELECT row_number() OVER (ORDER BY distance) - 1 AS position, distance AS k_distance
FROM ({PRODUCT_NEIGHBOR_DISTANCES_SQL}) WHERE rank = 5
"""

SLOW_SELLING_PRODUCTS_SQL = f"""
WITH features AS (SELECT *, count(*) OVER (ORDER BY order_count) AS up_to_here FROM ({PRODUCT_FEATURES_SQL})),
last_orders AS (
    SELECT product_id, max(order_date)::DATE AS last_order_day
    FROM order_details JOIN order_headers USING (order_id) GROUP BY product_id
)
SELECT * FROM (
    SELECT product_id, product_name, order_count, unique_customers, last_order_day,
           (SELECT min(order_count) FROM features WHERE 5 * up_to_here >= (SELECT count(*) FROM features)) AS threshold
    FROM features LEFT JOIN last_orders USING (product_id)
) WHERE order_count <= threshold
"""

PRODUCT_PARTNERS_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_details SEMI JOIN products USING (product_id)),
pairs AS (
    SELECT a.product_id, b.product_id AS partner, count(*) AS shared
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id != b.product_id
    GROUP BY ALL
),
ranked AS (SELECT *, max(shared) OVER (PARTITION BY product_id) AS most FROM pairs)
SELECT product_id, count(partner) AS n_partners, count(*) FILTER (shared = 1) AS one_off_partners,
       count(*) FILTER (shared = 1) / nullif(count(partner), 0) AS one_off_share,
       min(partner) FILTER (shared = most) AS top_partner_id, coalesce(max(shared), 0) AS top_partner_orders
FROM products LEFT JOIN ranked USING (product_id)
GROUP BY product_id
"""

LOW_CONTRIBUTION_SUPPLIERS_SQL = f"""
WITH sums AS (
    SELECT *, sum(total_sales) OVER () AS everything, sum(total_sales) OVER (ORDER BY total_sales) AS up_to_here
    FROM ({SUPPLIER_FEATURES_SQL})
),
usable AS (SELECT *, if(isfinite(everything) AND everything > 0, everything, NULL) AS total FROM sums)
SELECT supplier_id, company_name, total_sales, total_sales / total AS sales_share,
       up_to_here / total AS cumulative_share, up_to_here / total <= 0.05 AS is_low
FROM usable
"""

_FEATURE_VALUES = " UNION ALL ".join(
    f"SELECT '{flow}' AS flow, '{feature}' AS feature, nullif({feature}::DOUBLE, 'NaN'::DOUBLE) AS known FROM of_{flow}"
    for flow, features in {
        "products": PRODUCT_FEATURES,
        "suppliers": SUPPLIER_FEATURES,
        "countries": PATTERN_FEATURES,
    }.items()
    for feature in features
)
FEATURE_DIAGNOSTICS_SQL = f"""
WITH of_products AS ({PRODUCT_FEATURES_SQL}),
of_suppliers AS ({SUPPLIER_FEATURES_SQL}),
of_countries AS ({COUNTRY_FEATURES_SQL}),
filled AS (SELECT *, if(flow = 'products', coalesce(known, 0), known) AS x FROM ({_FEATURE_VALUES})),
centred AS (SELECT *, (x - avg(x) OVER (PARTITION BY flow, feature)) ** 2 AS square FROM filled)
SELECT flow, feature, count(*) AS n_entities, count(*) - count(known) AS n_missing, avg(x) AS mean,
       sqrt(avg(square)) AS deviation, min(x) AS min_value, max(x) AS max_value,
       if(min(x) = max(x), NULL, max(square) / sum(square)) AS top_share
FROM centred GROUP BY flow, feature
"""

YEARLY_PRODUCT_FEATURES_SQL = """
SELECT year(order_date)::INT AS order_year, product_id, avg(unit_price) AS avg_price,
       count(DISTINCT order_id) AS order_count, avg(quantity) AS avg_quantity_per_order,
       count(DISTINCT customer_id) AS unique_customers
FROM order_details JOIN order_headers USING (order_id) SEMI JOIN products USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
"""

FEATURE_DRIFT_SQL = f"""
WITH yearly AS ({YEARLY_PRODUCT_FEATURES_SQL}),
raw AS ({_per_product_feature("SELECT order_year, '{0}' AS feature, {0}::DOUBLE AS x FROM yearly", " UNION ALL ")}),
sides AS (
    SELECT order_year - later AS from_year, feature, round(x, 8) AS x, later
    FROM raw, (VALUES (0), (1)) offsets(later) WHERE isfinite(x)
),
gaps AS (
    SELECT *, abs(sum(1 - later) OVER so_far / sum(1 - later) OVER whole
                  - sum(later) OVER so_far / sum(later) OVER whole) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY from_year, feature), so_far AS (PARTITION BY from_year, feature ORDER BY x)
)
SELECT from_year, feature, sum(1 - later)::BIGINT AS n_from, sum(later)::BIGINT AS n_to, max(gap) AS max_gap
FROM gaps GROUP BY from_year, feature HAVING n_from > 0 AND n_to > 0
"""

MERGED_CATALOG_SQL = """
WITH latest AS (
    SELECT * FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT product_id, product_name, supplier_id, unit_price, category_id, NULL::BIGINT AS last_change_id
FROM products ANTI JOIN latest USING (product_id)
UNION ALL
SELECT product_id, product_name, supplier_id, unit_price, category_id, change_id FROM latest WHERE op != 'delete'
"""

REFRESHED_PRODUCT_FEATURES_SQL = f"""
WITH latest AS (
    SELECT * FROM order_detail_changes
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY changed_at DESC, change_id DESC) = 1
),
corrected AS (
    SELECT order_id, product_id, unit_price, quantity FROM order_details ANTI JOIN latest USING (order_id, product_id)
    UNION ALL
    SELECT order_id, product_id, unit_price, quantity FROM latest WHERE op != 'delete'
)
SELECT *, product_id IN (SELECT product_id FROM latest) AS touched
FROM ({PRODUCT_FEATURES_TEMPLATE.format(lines="corrected")})
"""

SUPPLIER_EXIT_TEMPLATE = f"""
WITH judged AS ({LOW_CONTRIBUTION_SUPPLIERS_SQL}),
sold AS (
    SELECT points.*, supplier_id, category_id, is_low
    FROM ({STANDARDIZED_PRODUCTS_SQL}) points JOIN products USING (product_id) JOIN judged USING (supplier_id)
    WHERE product_id IN (SELECT product_id FROM order_details)
),
replaceable AS (
    SELECT a.product_id FROM sold a JOIN sold b ON a.category_id IS NOT DISTINCT FROM b.category_id AND NOT b.is_low
    WHERE sqrt({_per_product_feature("(a.z_{0} - b.z_{0}) ** 2", " + ")}) <= {{eps}} * (1 + 1e-10)
),
risks AS (
    SELECT supplier_id, count(DISTINCT product_id) AS products, sum(unit_price * quantity) AS revenue,
           count(DISTINCT customer_id) AS customers
    FROM sold ANTI JOIN replaceable USING (product_id) JOIN order_details USING (product_id)
    LEFT JOIN order_headers USING (order_id)
    GROUP BY supplier_id
)
SELECT supplier_id, (SELECT count(*) FROM sold WHERE sold.supplier_id = judged.supplier_id) AS n_sold,
       coalesce(products, 0) AS n_irreplaceable, coalesce(revenue, 0) AS revenue_at_risk,
       coalesce(customers, 0) AS customers_at_risk
FROM judged LEFT JOIN risks USING (supplier_id) WHERE is_low
"""

# `country_labels` is the result of the country segmentation.
PEER_RECOMMENDATIONS_SQL = """
WITH members AS (
    SELECT customer_id, dense_rank() OVER (ORDER BY cluster, if(cluster = -1, c.country, '')) AS market
    FROM customers c JOIN country_labels l ON c.country IS NOT DISTINCT FROM l.country
),
bought AS (
    SELECT DISTINCT customer_id, market, product_id
    FROM members JOIN order_headers USING (customer_id) JOIN order_details USING (order_id)
    SEMI JOIN products USING (product_id)
),
popular AS (SELECT market, product_id, count(*) AS n_buyers FROM bought GROUP BY ALL)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY n_buyers DESC, product_id))::INT AS rank,
       product_id, n_buyers
FROM members JOIN popular USING (market) ANTI JOIN bought USING (customer_id, product_id)
QUALIFY rank <= 5
"""

MISPRICED_ORDER_LINES_SQL = """
SELECT order_id, product_id, unit_price, quantity, median(unit_price) OVER (PARTITION BY product_id) AS median_price,
       unit_price / median_price AS price_ratio
FROM order_details WHERE unit_price > 0 AND isfinite(unit_price)
QUALIFY price_ratio NOT BETWEEN 0.25 AND 4
"""

_BAD_ROW_COUNT_TEMPLATES = {
    "null": "count(*) - count({column})",
    "unknown": "count({column}) FILTER ({column} NOT IN (SELECT {column} FROM {owner}))",
    "out_of_range": "count(*) FILTER ({column} <= 0 OR NOT isfinite({column}))",
    "repeated": "count(*) - (SELECT count(*) FROM (SELECT DISTINCT {column} FROM {table}))",
}
_PARENT_TABLES = {
    "product_id": "products",
    "supplier_id": "suppliers",
    "customer_id": "customers",
    "order_id": "order_headers",
}
_CHECKS = {
    "products": {
        "product_id": "repeated",
        "supplier_id": "null unknown",
        "unit_price": "null out_of_range",
    },
    "suppliers": {"supplier_id": "repeated"},
    "customers": {"customer_id": "repeated", "country": "null"},
    "order_headers": {"order_id": "repeated", "customer_id": "null unknown"},
    "order_details": {
        "*": "repeated",
        "order_id": "unknown",
        "product_id": "unknown",
        "unit_price": "null out_of_range",
        "quantity": "null out_of_range",
    },
}
VALIDATION_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS problem, "
    f"{_BAD_ROW_COUNT_TEMPLATES[check].format(table=table, column=column, owner=_PARENT_TABLES.get(column))} AS bad_rows, "
    f"count(*) AS total_rows FROM {table}"
    for table, columns in _CHECKS.items()
    for column, checks in columns.items()
    for check in checks.split()
)
