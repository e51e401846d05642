"""DuckDB reference queries for the ingestion and data quality jobs."""

from churnspark.plans.common_sql import (
    AMOUNT,
    HAS_KEY,
    MONTH_START,
    MONTHLY_RELEASES,
    PANEL,
    render_for_each,
    with_current_features,
)

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_HEADERS = (
    "customer_id",
    "date",
    "transaction_amount",
    "plan_type",
    "churn",
    "issuing_date",
    "remark",
)
_COLUMNS = ("customer_id", "obs_date", *_HEADERS[2:])
_DATE_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"

PARSED_PANEL_LINES = rf"""
WITH split_lines AS (
    SELECT file_name, line_no, regexp_full_match(line_text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') AS well_quoted,
        [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line_text, ',({_FIELD_PATTERN})', 1)] AS fields
    FROM panel_csv_lines WHERE line_text <> ''
),
bound AS (
    SELECT l.file_name, l.line_no, l.well_quoted AND len(l.fields) = len(h.fields) AS well_shaped,
        [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL') THEN field END
            FOR field IN l.fields] AS texts,
        {render_for_each("texts[list_position(h.fields, '{f}')] AS {f}_text", _HEADERS)}
    FROM split_lines l JOIN split_lines h ON h.file_name = l.file_name AND h.line_no = 1
    WHERE l.line_no > 1
),
typed AS (
    SELECT *, customer_id_text AS customer_id, plan_type_text AS plan_type, remark_text AS remark,
        CASE WHEN regexp_full_match(date_text, '{_DATE_PATTERN}') AND date_text >= '0001'
            THEN try_cast(date_text AS DATE) END AS obs_date,
        CASE WHEN regexp_full_match(issuing_date_text, '{_DATE_PATTERN}') AND issuing_date_text >= '0001'
            THEN try_cast(issuing_date_text AS DATE) END AS issuing_date,
        CASE WHEN regexp_full_match(transaction_amount_text, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(transaction_amount_text AS DOUBLE) END AS transaction_amount,
        CASE WHEN regexp_full_match(churn_text, '-?[0-9]+(\.0)?') THEN try_cast(churn_text AS INT) END AS churn,
        CASE
            WHEN NOT well_shaped THEN 'bad_shape'
            WHEN (date_text IS NOT NULL AND obs_date IS NULL)
                OR (issuing_date_text IS NOT NULL AND issuing_date IS NULL) THEN 'bad_date'
            WHEN (transaction_amount_text IS NOT NULL AND transaction_amount IS NULL)
                OR (churn_text IS NOT NULL AND churn IS NULL) THEN 'bad_number'
            WHEN NOT ({HAS_KEY}) THEN 'missing_key'
        END AS reject_reason
    FROM bound
)
SELECT file_name, line_no, {render_for_each("CASE WHEN reject_reason IS NULL THEN {f} END AS {f}", _COLUMNS)}, reject_reason
FROM typed
"""

CURRENT_PRICE_LEVELS = f"""
SELECT series_id, index_year, obs_month, arg_max(index_value, released_on) AS cpi,
    max(released_on) AS released_on, arg_min(index_value, released_on) AS first_cpi, count(*) AS n_releases
FROM ({MONTHLY_RELEASES}) GROUP BY ALL
"""

# The all-null placeholder row is not counted; it ensures every rule appears even when the table is empty.
RULE_VIOLATION_COUNTS = f"""
WITH tested AS (
    SELECT row_id,
        NOT ({HAS_KEY}) AS missing_key,
        {HAS_KEY} AND row_id > min(row_id) OVER (PARTITION BY customer_id, obs_date) AS repeated_key,
        {AMOUNT} IS NULL AS missing_amount,
        plan_type_encoded IS NULL AS unknown_plan,
        churn IS NULL OR churn NOT IN (0, 1) AS bad_label,
        issuing_date IS NULL AS missing_issuing_date,
        months_since_issuing < 0 AS negative_tenure,
        obs_date IS NOT NULL AND cpi IS NULL AS no_cpi
    FROM ({with_current_features("SELECT * FROM customer_months")})
    UNION ALL BY NAME SELECT NULL AS row_id
)
SELECT rule_name, count(*) FILTER (broken) AS n_rows, min(row_id) FILTER (broken) AS first_row_id
FROM tested UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE (row_id))))
GROUP BY ALL
"""

DUPLICATE_CUSTOMER_MONTHS = f"""
SELECT customer_id, {MONTH_START} AS month_start, count(*) AS n_rows, count(DISTINCT obs_date) AS n_dates,
    count(DISTINCT (transaction_amount, plan_type, churn, issuing_date)) AS n_versions,
    max(row_id) AS last_row_id
FROM ({PANEL}) GROUP BY ALL HAVING count(*) > 1
"""

CALENDAR_GAPS = f"""
WITH seen AS (SELECT DISTINCT customer_id, {MONTH_START} AS month_start FROM ({PANEL})),
steps AS (SELECT *, lag(month_start) OVER (PARTITION BY customer_id ORDER BY month_start) AS earlier FROM seen)
SELECT customer_id, (earlier + INTERVAL 1 MONTH)::DATE AS first_missing,
    (month_start - INTERVAL 1 MONTH)::DATE AS last_missing,
    (date_diff('month', earlier, month_start) - 1)::INT AS n_months
FROM steps WHERE n_months > 0
"""

SORT_POSITIONS = """
SELECT row_id, customer_id, obs_date,
    row_number() OVER (ORDER BY customer_id NULLS LAST, obs_date NULLS LAST, row_id) AS sort_position
FROM customer_months
"""
