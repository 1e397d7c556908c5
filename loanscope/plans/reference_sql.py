"""Reference SQL for the reports, written for DuckDB over the raw tables.

Each constant is a complete query over views named like the raw tables
(``loans``, ``customers``, ``institutions``, ``dim_city``, ``dim_state``,
``loan_status_events``). They restate what each report returns in plain SQL so
tests can compare the Spark plans against an independent engine. Rounding uses
the same exact integer recipe as ``loanscope.functions.exact``.
"""

from __future__ import annotations


def _r(num: str, den: str, places: int = 2) -> str:
    """SQL for num/den rounded half-up to ``places`` decimals, exactly."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    scale = 2 * 10**places
    q = f"(({scale} * abs({n}) + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    unit = "0.01" if places == 2 else "1"
    body = f"CAST(CAST({signed} AS DECIMAL(20,0)) * {unit} AS DECIMAL(18,{places}))"
    return f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE {body} END)"


def _pct(part: str, whole: str) -> str:
    return _r(f"({part}) * 100", whole)


def _lakhs(x: str) -> str:
    return _r(x, "100000")


def _crores(x: str) -> str:
    return _r(x, "10000000")


BOOK = """
book AS (
    SELECT * FROM (SELECT DISTINCT * FROM loans WHERE loan_id IS NULL)
    UNION ALL
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC) AS rn
        FROM loans WHERE loan_id IS NOT NULL) WHERE rn = 1
),
disb AS (SELECT * FROM book WHERE disbursement_date IS NOT NULL),
borrowers AS (
    SELECT customer_id, full_name, city_id, employemnet_type AS employment_type,
           annual_income, cibil_score, updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
          FROM customers) WHERE rn = 1
),
partners AS (SELECT DISTINCT institution_id, institution_name FROM institutions)
"""

_D = "SUM(CASE WHEN loan_status = 'Defaulted' THEN 1 ELSE 0 END)"
_LOSS = "COALESCE(SUM(CASE WHEN loan_status = 'Defaulted' THEN loan_amount END), 0)"

STATUS_DISTRIBUTION_SQL = f"""
WITH {BOOK}
SELECT loan_status, CAST(COUNT(*) AS BIGINT) AS loan_count,
       {_pct("COUNT(*)", "SUM(COUNT(*)) OVER ()")} AS percentage_of_portfolio
FROM disb GROUP BY loan_status
"""

PORTFOLIO_KPIS_SQL = f"""
WITH {BOOK}
SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS total_unique_customers,
       CAST(COUNT(loan_id) AS BIGINT) AS total_loans,
       CAST(SUM(loan_amount) AS DECIMAL(28,2)) AS total_portfolio_value,
       CAST(SUM(loan_amount) AS DOUBLE) / COUNT(loan_amount) AS average_loan_size
FROM disb
"""

PORTFOLIO_RISK_RATES_SQL = f"""
WITH {BOOK}
SELECT CAST(SUM(CASE WHEN loan_status = 'Active' THEN 1 ELSE 0 END) AS BIGINT) AS active_count,
       CAST(SUM(CASE WHEN loan_status = 'Closed' THEN 1 ELSE 0 END) AS BIGINT) AS closed_count,
       CAST({_D} AS BIGINT) AS defaulted_count,
       CAST(SUM(CASE WHEN loan_status = 'Overdue' THEN 1 ELSE 0 END) AS BIGINT) AS overdue_count,
       {_pct(_D, "COUNT(*)")} AS default_rate_pct,
       {_pct("SUM(CASE WHEN loan_status IN ('Defaulted', 'Overdue') THEN 1 ELSE 0 END)", "COUNT(*)")}
           AS portfolio_at_risk_pct
FROM disb
"""

STATUS_VALUE_SHARE_SQL = f"""
WITH {BOOK}
SELECT loan_status, CAST(SUM(loan_amount) AS DECIMAL(28,2)) AS total_monetary_value,
       {_pct("SUM(loan_amount)", "SUM(SUM(loan_amount)) OVER ()")} AS percentage_of_total_value
FROM disb GROUP BY loan_status
"""

PORTFOLIO_HEALTH_SUMMARY_SQL = f"""
WITH {BOOK}
SELECT loan_status, CAST(COUNT(loan_id) AS BIGINT) AS loan_count,
       {_pct("COUNT(loan_id)", "SUM(COUNT(loan_id)) OVER ()")} AS pct_of_count,
       {_crores("SUM(loan_amount)")} AS value_in_crores,
       {_pct("SUM(loan_amount)", "SUM(SUM(loan_amount)) OVER ()")} AS pct_of_value,
       CASE loan_status WHEN 'Active' THEN 'Healthy' WHEN 'Closed' THEN 'Completed'
            WHEN 'Defaulted' THEN 'Loss Category' WHEN 'Overdue' THEN 'High Risk' END
           AS health_classification,
       CASE loan_status WHEN 'Active' THEN 'Maintain & Monitor' WHEN 'Closed' THEN 'Incentivize Renewal'
            WHEN 'Defaulted' THEN 'Immediate Legal Action' WHEN 'Overdue' THEN 'Aggressive Collection' END
           AS board_action
FROM disb GROUP BY loan_status
"""

RISK_METRICS_BY_STATUS_SQL = f"""
WITH {BOOK}
SELECT loan_status, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(loan_id) AS BIGINT) AS loans,
       CAST(SUM(CASE WHEN loan_status = 'Active' THEN 1 ELSE 0 END) AS BIGINT) AS active,
       CAST(SUM(CASE WHEN loan_status = 'Closed' THEN 1 ELSE 0 END) AS BIGINT) AS closed,
       CAST(SUM(CASE WHEN loan_status = 'Overdue' THEN 1 ELSE 0 END) AS BIGINT) AS overdue,
       CAST({_D} AS BIGINT) AS defaulted,
       CAST(SUM(loan_amount) AS DECIMAL(28,2)) AS amount,
       CAST(COUNT(loan_amount) AS BIGINT) AS amounts,
       CAST({_LOSS} AS DECIMAL(28,2)) AS loss
FROM disb GROUP BY loan_status
"""

NORMALIZED_STATUS_DISTRIBUTION_SQL = f"""
WITH {BOOK}
SELECT lower(trim(loan_status)) AS status_key, CAST(COUNT(*) AS BIGINT) AS loan_count,
       {_pct("COUNT(*)", "SUM(COUNT(*)) OVER ()")} AS percentage_of_portfolio
FROM disb GROUP BY 1
"""

DISBURSEMENT_VINTAGE_DEFAULT_RATES_SQL = f"""
WITH {BOOK}
SELECT CAST(year(disbursement_date) AS INTEGER) AS vintage_year, CAST(COUNT(loan_id) AS BIGINT) AS total_loans,
       CAST({_D} AS BIGINT) AS defaulted_loans, {_pct(_D, "COUNT(loan_id)")} AS default_rate_pct,
       {_crores("SUM(loan_amount)")} AS portfolio_crores, {_crores(_LOSS)} AS losses_crores
FROM disb GROUP BY 1
"""

_CITY_ROWS = """
city_rows AS (
    SELECT l.*, c.city_name, c.tier_classification, c.state_id
    FROM disb l JOIN borrowers b ON l.customer_id = b.customer_id JOIN dim_city c ON b.city_id = c.city_id
)
"""

CITY_VOLUME_SQL = f"""
WITH {BOOK}, {_CITY_ROWS}
SELECT city_name, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS number_of_customers,
       CAST(COUNT(DISTINCT loan_id) AS BIGINT) AS number_of_loans
FROM city_rows GROUP BY city_name
"""

CITY_DEFAULT_RATES_SQL = f"""
WITH {BOOK}, {_CITY_ROWS}
SELECT city_name, CAST(COUNT(loan_id) AS BIGINT) AS total_loan, CAST({_D} AS BIGINT) AS defaulted_loans,
       {_pct(_D, "COUNT(loan_id)")} AS default_rate_percentage
FROM city_rows GROUP BY city_name HAVING COUNT(loan_id) >= 100
"""

CITY_EXPOSURE_SQL = f"""
WITH {BOOK}, {_CITY_ROWS}
SELECT city_name, {_crores("SUM(loan_amount)")} AS total_portfolio_crores,
       {_crores(_LOSS)} AS total_defaulted_crores
FROM city_rows GROUP BY city_name
"""

CITY_RISK_TIERS_SQL = f"""
WITH {BOOK}, {_CITY_ROWS}
SELECT city_name, {_pct(_D, "COUNT(loan_id)")} AS default_rate_pct,
       CASE WHEN COUNT(loan_id) > 0 AND {_D} * 100 > 15 * COUNT(loan_id) THEN 'CRITICAL'
            WHEN COUNT(loan_id) > 0 AND {_D} * 100 > 10 * COUNT(loan_id) THEN 'HIGH RISK'
            WHEN COUNT(loan_id) > 0 AND {_D} * 100 > 5 * COUNT(loan_id) THEN 'MONITOR'
            ELSE 'SAFE' END AS risk_tier
FROM city_rows GROUP BY city_name
"""

CITY_RISK_DASHBOARD_SQL = f"""
WITH {BOOK}, {_CITY_ROWS},
m AS (
    SELECT city_name, CAST(COUNT(loan_id) AS BIGINT) AS loan_volume,
           {_pct(_D, "COUNT(loan_id)")} AS default_rate,
           {_crores("SUM(loan_amount)")} AS portfolio_cr, {_crores(_LOSS)} AS losses_cr
    FROM city_rows GROUP BY city_name
)
SELECT *, CASE WHEN default_rate > 15 THEN 'CRITICAL' WHEN default_rate > 10 THEN 'HIGH RISK'
               WHEN default_rate > 5 THEN 'MONITOR' ELSE 'SAFE' END AS risk_class
FROM m
"""

TOP3_CITIES_TO_HALT_SQL = f"""
WITH {BOOK}, {_CITY_ROWS},
m AS (
    SELECT city_name, CAST(COUNT(loan_id) AS BIGINT) AS loan_volume,
           {_pct(_D, "COUNT(loan_id)")} AS default_rate,
           {_crores("SUM(loan_amount)")} AS portfolio_cr, {_crores(_LOSS)} AS losses_cr
    FROM city_rows GROUP BY city_name
),
d AS (
    SELECT *, CASE WHEN default_rate > 15 THEN 'CRITICAL' WHEN default_rate > 10 THEN 'HIGH RISK'
                   WHEN default_rate > 5 THEN 'MONITOR' ELSE 'SAFE' END AS risk_class,
           CAST(row_number() OVER (ORDER BY losses_cr DESC, city_name) AS INTEGER) AS rank
    FROM m
)
SELECT rank, city_name, loan_volume, default_rate, portfolio_cr, losses_cr, risk_class FROM d WHERE rank <= 3
"""

_PLACE_COLS = f"""CAST(COUNT(loan_id) AS BIGINT) AS total_loans, {_pct(_D, "COUNT(loan_id)")} AS default_rate_pct,
       {_crores("SUM(loan_amount)")} AS portfolio_crores, {_crores(_LOSS)} AS losses_crores"""

STATE_RISK_SUMMARY_SQL = f"""
WITH {BOOK}, {_CITY_ROWS}
SELECT s.state_id, s.state_name, s.region, {_PLACE_COLS}
FROM city_rows r JOIN dim_state s ON r.state_id = s.state_id
GROUP BY s.state_id, s.state_name, s.region
"""

REGION_RISK_SUMMARY_SQL = f"""
WITH {BOOK}, {_CITY_ROWS}
SELECT s.region, {_PLACE_COLS}
FROM city_rows r JOIN dim_state s ON r.state_id = s.state_id
GROUP BY s.region
"""

CITY_TIER_RISK_SUMMARY_SQL = f"""
WITH {BOOK}, {_CITY_ROWS}
SELECT tier_classification, {_PLACE_COLS}
FROM city_rows GROUP BY tier_classification
"""

GEOGRAPHY_RISK_ROLLUP_SQL = f"""
WITH {BOOK}, {_CITY_ROWS}
SELECT CASE GROUPING(s.region, s.state_name, r.city_name) WHEN 0 THEN 'city' WHEN 1 THEN 'state'
            WHEN 3 THEN 'region' ELSE 'total' END AS level,
       s.region, s.state_name, r.city_name,
       CAST(COUNT(loan_id) AS BIGINT) AS total_loans, CAST({_D} AS BIGINT) AS defaulted_loans,
       {_pct(_D, "COUNT(loan_id)")} AS default_rate_pct
FROM city_rows r JOIN dim_state s ON r.state_id = s.state_id
GROUP BY ROLLUP (s.region, s.state_name, r.city_name)
"""

TOP_BORROWERS_PER_CITY_SQL = f"""
WITH {BOOK}, {_CITY_ROWS},
per AS (
    SELECT r.city_name, r.customer_id, SUM(r.loan_amount) AS disbursed
    FROM city_rows r WHERE r.loan_amount IS NOT NULL GROUP BY r.city_name, r.customer_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY disbursed DESC, customer_id) AS rank FROM per
)
SELECT k.city_name, CAST(k.rank AS INTEGER) AS rank, k.customer_id, b.full_name,
       {_lakhs("k.disbursed")} AS disbursed_lakhs
FROM ranked k JOIN borrowers b ON k.customer_id = b.customer_id WHERE k.rank <= 10
"""

_CUST_DISB = """
cust_rows AS (SELECT l.*, b.full_name, b.employment_type, b.annual_income, b.cibil_score
              FROM disb l JOIN borrowers b ON l.customer_id = b.customer_id)
"""
_CUST_ALL = """
cust_all AS (SELECT l.*, b.full_name, b.cibil_score
             FROM book l JOIN borrowers b ON l.customer_id = b.customer_id)
"""

CUSTOMER_LOAN_SUMMARY_SQL = f"""
WITH {BOOK}, {_CUST_DISB}
SELECT customer_id, full_name, CAST(COUNT(loan_id) AS BIGINT) AS total_loan_count,
       {_lakhs("SUM(loan_amount)")} AS total_disbursed_amount_lakhs,
       {_r("SUM(loan_amount)", "COUNT(loan_amount) * 100000")} AS average_loan_size_lakhs
FROM cust_rows GROUP BY customer_id, full_name
"""

CUSTOMER_DEFAULTERS_SQL = f"""
WITH {BOOK}, {_CUST_ALL}
SELECT customer_id, full_name, CAST(COUNT(loan_id) AS BIGINT) AS total_loans_held,
       CAST({_D} AS BIGINT) AS defaulted_loan_count, {_lakhs(_LOSS)} AS total_defaulted_amount_lakhs
FROM cust_all GROUP BY customer_id, full_name HAVING {_D} >= 1
"""

CUSTOMER_HIGH_EXPOSURE_SQL = f"""
WITH {BOOK}, {_CUST_ALL}
SELECT customer_id, full_name, CAST({_D} AS BIGINT) AS defaulted_loan_count,
       {_lakhs(_LOSS)} AS total_defaulted_amount_lakhs
FROM cust_all GROUP BY customer_id, full_name HAVING {_LOSS} > 500000
"""

COLLECTION_PRIORITY_SQL = f"""
WITH {BOOK}, {_CUST_ALL}
SELECT customer_id, full_name, cibil_score, {_lakhs(_LOSS)} AS total_defaulted_lakhs,
       CAST({_r(f"{_LOSS} * (1000 - cibil_score)", "100000", 0)} AS BIGINT) AS collection_priority_score
FROM cust_all GROUP BY customer_id, full_name, cibil_score HAVING {_D} >= 1
"""

_BRACKET = """CASE WHEN annual_income < 500000 THEN 'Low Income (<5L)'
            WHEN annual_income BETWEEN 500000 AND 1500000 THEN 'Mid Income (5L-15L)'
            ELSE 'High Income (>15L)' END"""

SEGMENT_DEFAULT_RATES_SQL = f"""
WITH {BOOK}, {_CUST_DISB}
SELECT employment_type, {_BRACKET} AS income_bracket, CAST(COUNT(loan_id) AS BIGINT) AS total_loans,
       {_pct(_D, "COUNT(loan_id)")} AS default_rate_pct
FROM cust_rows GROUP BY employment_type, annual_income
"""

INCOME_BRACKET_DEFAULT_RATES_SQL = f"""
WITH {BOOK}, {_CUST_DISB}
SELECT employment_type, {_BRACKET} AS income_bracket, CAST(COUNT(loan_id) AS BIGINT) AS total_loans,
       {_pct(_D, "COUNT(loan_id)")} AS default_rate_pct
FROM cust_rows GROUP BY 1, 2
"""

NORMALIZED_SEGMENT_DEFAULT_RATES_SQL = f"""
WITH {BOOK}, {_CUST_DISB}
SELECT lower(trim(employment_type)) AS employment_key, {_BRACKET} AS income_bracket,
       CAST(COUNT(loan_id) AS BIGINT) AS total_loans, {_pct(_D, "COUNT(loan_id)")} AS default_rate_pct
FROM cust_rows GROUP BY 1, 2
"""

CIBIL_BAND_DEFAULT_RATES_SQL = f"""
WITH {BOOK}, {_CUST_DISB}
SELECT CAST(50 * floor(cibil_score / 50) AS INTEGER) AS score_band_start,
       CAST(COUNT(loan_id) AS BIGINT) AS total_loans, {_pct(_D, "COUNT(loan_id)")} AS default_rate_pct
FROM cust_rows GROUP BY 1
"""

CUSTOMERS_WITHOUT_LOANS_SQL = f"""
WITH {BOOK}
SELECT customer_id, full_name, city_id FROM borrowers b
WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.customer_id = b.customer_id)
"""

CUSTOMER_HISTORY_SCD2_SQL = """
WITH v AS (SELECT DISTINCT customer_id, full_name, city_id, employemnet_type AS employment_type,
                  annual_income, cibil_score, updated_at FROM customers)
SELECT customer_id, full_name, city_id, employment_type, annual_income, cibil_score,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL AS is_current
FROM v
"""

_PARTNER_ROWS = """
partner_rows AS (SELECT l.*, p.institution_name FROM disb l JOIN partners p ON l.institution_id = p.institution_id)
"""

INSTITUTION_VOLUME_SQL = f"""
WITH {BOOK}, {_PARTNER_ROWS}
SELECT institution_name, CAST(COUNT(loan_id) AS BIGINT) AS total_loan_volume,
       {_crores("SUM(loan_amount)")} AS total_funding_crores,
       {_r("SUM(loan_amount)", "COUNT(loan_amount) * 100000")} AS avg_ticket_size_lakhs
FROM partner_rows GROUP BY institution_name
"""

INSTITUTION_DEFAULT_RATES_SQL = f"""
WITH {BOOK}, {_PARTNER_ROWS}
SELECT institution_name, CAST(COUNT(loan_id) AS BIGINT) AS total_student_loans,
       {_pct(_D, "COUNT(loan_id)")} AS default_rate_pct,
       {_r("SUM(loan_amount)", "COUNT(loan_amount) * 100000")} AS avg_student_debt_lakhs
FROM partner_rows GROUP BY institution_name HAVING COUNT(loan_id) >= 50
"""

INSTITUTION_LOSS_CONTRIBUTION_SQL = f"""
WITH {BOOK}, {_PARTNER_ROWS}
SELECT institution_name, {_crores("SUM(loan_amount)")} AS total_funded_crores,
       {_lakhs(_LOSS)} AS defaulted_value_lakhs, {_pct(_LOSS, f"SUM({_LOSS}) OVER ()")} AS loss_contribution_pct
FROM partner_rows GROUP BY institution_name
"""

INSTITUTION_PARTNER_STATUS_SQL = f"""
WITH {BOOK}, {_PARTNER_ROWS}
SELECT institution_name, CAST(COUNT(loan_id) AS BIGINT) AS total_loans_processed,
       {_pct(_D, "COUNT(loan_id)")} AS default_rate_pct,
       CASE WHEN {_D} * 100 > 15 * COUNT(loan_id) THEN 'BLACKLIST CANDIDATE'
            WHEN {_D} * 100 >= 5 * COUNT(loan_id) THEN 'PROBATION' ELSE 'PREFERRED PARTNER' END
           AS partnership_status
FROM partner_rows GROUP BY institution_name HAVING COUNT(loan_id) >= 50
"""

_SCORECARD = f"""
card AS (
    SELECT institution_name, CAST(COUNT(loan_id) AS BIGINT) AS total_loans,
           {_crores("SUM(loan_amount)")} AS total_funding_cr, {_lakhs(_LOSS)} AS total_loss_lakhs,
           {_pct(_D, "COUNT(loan_id)")} AS default_rate_pct
    FROM partner_rows GROUP BY institution_name HAVING COUNT(loan_id) >= 50
),
scored AS (
    SELECT *, CASE WHEN default_rate_pct > 15 THEN 'BLACKLIST' WHEN default_rate_pct > 10 THEN 'PROBATION'
                   ELSE 'PREFERRED' END AS final_status FROM card
)
"""

INSTITUTION_SCORECARD_SQL = f"""
WITH {BOOK}, {_PARTNER_ROWS}, {_SCORECARD}
SELECT * FROM scored
"""

TOP5_INSTITUTIONS_TO_BLACKLIST_SQL = f"""
WITH {BOOK}, {_PARTNER_ROWS}, {_SCORECARD},
ranked AS (SELECT CAST(row_number() OVER (ORDER BY default_rate_pct DESC, institution_name NULLS LAST)
                       AS INTEGER) AS rank, * FROM scored)
SELECT * FROM ranked WHERE rank <= 5
"""

INSTITUTION_CONCENTRATION_INDEX_SQL = f"""
WITH {BOOK}, {_PARTNER_ROWS},
v AS (SELECT institution_name, CAST(SUM(loan_amount) AS DOUBLE) AS value FROM partner_rows GROUP BY 1),
t AS (SELECT SUM(value) AS total FROM v)
SELECT CAST(COUNT(*) AS BIGINT) AS partners, SUM((value / total) * (value / total)) AS hhi,
       MAX(value / total) AS top_share
FROM v, t
"""

INSTITUTION_DEFAULT_RATE_INTERVALS_SQL = f"""
WITH {BOOK}, {_PARTNER_ROWS},
m AS (SELECT institution_name, COUNT(loan_id) AS n, {_D} AS d FROM partner_rows GROUP BY 1 HAVING COUNT(loan_id) >= 1),
p AS (SELECT *, d::DOUBLE / n AS p, 1.959964 AS z FROM m)
SELECT institution_name, CAST(n AS BIGINT) AS loans, CAST(d AS BIGINT) AS defaults, p AS rate,
       (p + z * z / (2 * n)) / (1 + z * z / n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n)
           AS lower,
       (p + z * z / (2 * n)) / (1 + z * z / n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n)
           AS upper
FROM p
"""

INSTITUTION_CITY_EXPOSURE_SQL = f"""
WITH {BOOK}, {_CITY_ROWS}
SELECT p.institution_name, r.city_name, CAST(COUNT(loan_id) AS BIGINT) AS total_loans,
       {_lakhs("SUM(loan_amount)")} AS portfolio_lakhs, {_pct(_D, "COUNT(loan_id)")} AS default_rate_pct
FROM city_rows r JOIN partners p ON r.institution_id = p.institution_id
GROUP BY 1, 2
"""

# Change feed

_FIRST = """
firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM loan_status_events
    ) WHERE rn = 1
)
"""

DEDUPE_STATUS_EVENTS_SQL = f"""
WITH {_FIRST}
SELECT event_id, loan_id, loan_status, event_time, received_at, channel FROM firsts
"""

LOAN_STATUS_AS_OF_SQL = """
SELECT loan_id, loan_status, event_time FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC, event_id DESC) AS rn
    FROM loan_status_events
    WHERE event_time IS NOT NULL AND event_time <= TIMESTAMP '2026-01-01 00:00:00'
) WHERE rn = 1
"""

_ORDERED = f"""
{_FIRST},
ordered AS (
    SELECT *, lead(loan_status) OVER (PARTITION BY loan_id ORDER BY event_time, event_id) AS next_status
    FROM firsts WHERE event_time IS NOT NULL
)
"""

STATUS_TRANSITION_MATRIX_SQL = f"""
WITH {_ORDERED}
SELECT loan_status AS from_status, next_status AS to_status, CAST(COUNT(*) AS BIGINT) AS transitions
FROM ordered WHERE next_status IS NOT NULL GROUP BY 1, 2
"""

CURE_RATE_BY_MONTH_SQL = f"""
WITH {_ORDERED}
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS overdue_events,
       CAST(SUM(CASE WHEN next_status = 'Active' THEN 1 ELSE 0 END) AS BIGINT) AS cured,
       {_pct("SUM(CASE WHEN next_status = 'Active' THEN 1 ELSE 0 END)", "COUNT(*)")} AS cure_rate_pct
FROM ordered WHERE loan_status = 'Overdue' GROUP BY 1
"""

_LATE_US = "(epoch_us(received_at) - epoch_us(event_time))"

EVENT_LATENESS_PROFILE_SQL = f"""
WITH {_FIRST}
SELECT channel, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(SUM(CASE WHEN {_LATE_US} > 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_events,
       {_pct(f"SUM(CASE WHEN {_LATE_US} > 86400000000 THEN 1 ELSE 0 END)", "COUNT(*)")} AS late_share_pct,
       CAST(floor(MAX({_LATE_US}) / 1000000) AS BIGINT) AS max_lateness_seconds
FROM firsts WHERE event_time IS NOT NULL GROUP BY channel
"""

_CURRENT = """
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC) AS rn
        FROM loans WHERE loan_id IS NOT NULL) WHERE rn = 1
)
"""

TIME_TO_DEFAULT_SQL = f"""
WITH {_CURRENT},
f AS (SELECT loan_id, MIN(event_time) AS first_default_time FROM loan_status_events
      WHERE loan_status = 'Defaulted' AND event_time IS NOT NULL GROUP BY loan_id)
SELECT c.loan_id, c.disbursement_date, f.first_default_time,
       CAST(date_diff('day', c.disbursement_date, CAST(f.first_default_time AS DATE)) AS INTEGER) AS days_to_default
FROM cur c JOIN f ON c.loan_id = f.loan_id WHERE c.disbursement_date IS NOT NULL
"""

DAILY_NEW_DEFAULTS_TREND_SQL = """
WITH t AS (SELECT CAST(event_time AS DATE) AS d, * FROM loan_status_events WHERE event_time IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS event_date FROM t),
per AS (SELECT d, COUNT(DISTINCT loan_id) AS n FROM t WHERE loan_status = 'Defaulted' GROUP BY d),
filled AS (SELECT event_date, CAST(COALESCE(n, 0) AS BIGINT) AS defaults FROM days LEFT JOIN per ON per.d = days.event_date)
SELECT event_date, defaults,
       AVG(CAST(defaults AS DOUBLE)) OVER (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM filled
"""

APPLY_LOAN_STATUS_FEED_SQL = f"""
WITH {_CURRENT},
last AS (
    SELECT * FROM (
        SELECT loan_id, loan_status, event_time,
               row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC, event_id DESC) AS rn
        FROM loan_status_events WHERE event_time IS NOT NULL) WHERE rn = 1
)
SELECT c.loan_id,
       CASE WHEN l.event_time > c.updated_at THEN l.loan_status ELSE c.loan_status END AS loan_status,
       CASE WHEN l.event_time > c.updated_at THEN 'feed' ELSE 'snapshot' END AS status_source,
       CASE WHEN l.event_time > c.updated_at THEN l.event_time ELSE c.updated_at END AS status_time
FROM cur c LEFT JOIN last l ON c.loan_id = l.loan_id
"""

CUSTOMER_PROFILE_AT_LOAN_SNAPSHOT_SQL = f"""
WITH {_CURRENT},
v AS (SELECT DISTINCT customer_id, updated_at, city_id, annual_income, cibil_score FROM customers),
m AS (
    SELECT * FROM (
        SELECT c.loan_id, v.updated_at, v.city_id, v.annual_income, v.cibil_score,
               row_number() OVER (PARTITION BY c.loan_id ORDER BY v.updated_at DESC) AS rn
        FROM cur c JOIN v ON c.customer_id = v.customer_id AND v.updated_at <= c.updated_at
    ) WHERE rn = 1
)
SELECT c.loan_id, c.customer_id, c.updated_at AS loan_updated_at, m.updated_at AS customer_version_at,
       m.city_id, m.annual_income, m.cibil_score
FROM cur c LEFT JOIN m ON c.loan_id = m.loan_id
"""

# Ingestion and data quality

INGEST_LOAN_SNAPSHOT_SQL = f"""
WITH {_CURRENT}
SELECT loan_id, customer_id, institution_id, loan_amount, loan_status, disbursement_date, updated_at FROM cur
"""

INGEST_CUSTOMER_SNAPSHOT_SQL = """
SELECT customer_id, full_name, city_id, employemnet_type AS employment_type, annual_income, cibil_score, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn FROM customers)
WHERE rn = 1
"""

INGEST_INSTITUTIONS_SQL = """
SELECT institution_id, MIN(institution_name) AS institution_name FROM institutions
WHERE institution_id IS NOT NULL GROUP BY institution_id
"""

BUILD_GEOGRAPHY_DIMENSION_SQL = """
SELECT c.city_id, c.city_name, c.state_id, s.state_name, s.region, c.tier_classification
FROM dim_city c LEFT JOIN dim_state s ON c.state_id = s.state_id
"""

QUARANTINE_INVALID_LOANS_SQL = """
WITH r AS (
    SELECT l.*,
        CASE WHEN loan_id IS NULL THEN 'null_loan_id'
             WHEN loan_amount IS NULL OR loan_amount <= 0 THEN 'bad_amount'
             WHEN loan_status IS NULL OR loan_status NOT IN ('Active', 'Closed', 'Overdue', 'Defaulted') THEN 'bad_status'
             WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = l.customer_id) THEN 'unknown_customer'
             WHEN NOT EXISTS (SELECT 1 FROM institutions i WHERE i.institution_id = l.institution_id)
                 THEN 'unknown_institution'
        END AS reason
    FROM loans l
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

ORPHAN_LOAN_REFERENCES_SQL = """
WITH t AS (SELECT DISTINCT loan_id, customer_id, institution_id FROM loans),
f AS (
    SELECT t.*,
        NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = t.customer_id) AS missing_customer,
        NOT EXISTS (SELECT 1 FROM institutions i WHERE i.institution_id = t.institution_id) AS missing_institution
    FROM t
)
SELECT * FROM f WHERE missing_customer OR missing_institution
"""

CONFLICTING_LOAN_SNAPSHOTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM loans WHERE loan_id IS NOT NULL),
m AS (
    SELECT loan_id, CAST(COUNT(*) AS BIGINT) AS snapshot_rows,
           arg_min_null(loan_status, updated_at) AS first_status, arg_max_null(loan_status, updated_at) AS last_status
    FROM d GROUP BY loan_id HAVING COUNT(*) >= 2
)
SELECT *, first_status IS DISTINCT FROM last_status AS status_changed FROM m
"""

NAMESAKE_INSTITUTIONS_SQL = """
WITH d AS (SELECT DISTINCT institution_id, institution_name FROM institutions WHERE institution_name IS NOT NULL),
k AS (SELECT *, lower(trim(regexp_replace(institution_name, '[\\s\\x{00A0}\\x{2007}\\x{202F}]+', ' ', 'g'))) AS name_key
      FROM d)
SELECT name_key, CAST(COUNT(DISTINCT institution_id) AS BIGINT) AS ids,
       CAST(COUNT(DISTINCT institution_name) AS BIGINT) AS spellings
FROM k GROUP BY name_key HAVING COUNT(DISTINCT institution_id) >= 2
"""

# Distributions

BORROWER_CONCENTRATION_SQL = f"""
WITH {BOOK},
e AS (SELECT customer_id, SUM(loan_amount) AS exposure FROM disb WHERE loan_amount IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY exposure DESC, customer_id) AS rk, COUNT(*) OVER () AS n,
             SUM(exposure) OVER () AS total FROM e),
p AS (SELECT unnest([1, 5, 10]) AS top_pct)
SELECT CAST(p.top_pct AS INTEGER) AS top_pct, CAST((p.top_pct * MAX(n) + 99) // 100 AS BIGINT) AS borrowers,
       {_pct("COALESCE(SUM(CASE WHEN rk <= (p.top_pct * n + 99) // 100 THEN exposure END), 0)", "MAX(total)")}
           AS share_pct
FROM p, r GROUP BY p.top_pct
"""

INSTITUTION_LOSS_PARETO_SQL = f"""
WITH {BOOK}, {_PARTNER_ROWS},
l AS (SELECT institution_name, {_LOSS} AS loss FROM partner_rows GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY loss DESC, institution_name NULLS LAST) AS rk,
             SUM(loss) OVER (ORDER BY loss DESC, institution_name NULLS LAST
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
             SUM(loss) OVER () AS total
      FROM l WHERE loss > 0)
SELECT CAST(rk AS INTEGER) AS rank, institution_name, {_lakhs("loss")} AS loss_lakhs,
       {_pct("running", "total")} AS cumulative_share_pct
FROM r
"""


def _interpolated(value: str, num: int, den: int) -> str:
    """Exact linear interpolation at p = num/den over rows ranked ``rk`` among ``n``."""
    pos = f"((n - 1) * {num})"
    lo = f"({pos} // {den} + 1)"
    frac = f"({pos} % {den})"
    hi = f"(CASE WHEN {frac} > 0 THEN {lo} + 1 ELSE {lo} END)"
    lo_v = f"MAX(CASE WHEN rk = {lo} THEN {value} END)"
    hi_v = f"MAX(CASE WHEN rk = {hi} THEN {value} END)"
    return _r(f"{lo_v} * {den} + ({hi_v} - {lo_v}) * MAX({frac})", str(den))


LOAN_AMOUNT_PERCENTILES_BY_INSTITUTION_SQL = f"""
WITH {BOOK}, {_PARTNER_ROWS},
r AS (SELECT institution_name, loan_amount,
             row_number() OVER (PARTITION BY institution_name ORDER BY loan_amount) AS rk,
             COUNT(*) OVER (PARTITION BY institution_name) AS n
      FROM partner_rows WHERE loan_amount IS NOT NULL)
SELECT institution_name, CAST(MAX(n) AS BIGINT) AS loans,
       {_interpolated("loan_amount", 1, 2)} AS p50_amount, {_interpolated("loan_amount", 9, 10)} AS p90_amount
FROM r GROUP BY institution_name
"""

MEDIAN_INCOME_BY_EMPLOYMENT_SQL = f"""
WITH {BOOK},
c AS (SELECT employment_type, COUNT(*) AS borrowers, COUNT(annual_income) AS with_income
      FROM borrowers GROUP BY 1),
r AS (SELECT employment_type, annual_income,
             row_number() OVER (PARTITION BY employment_type ORDER BY annual_income) AS rk,
             COUNT(*) OVER (PARTITION BY employment_type) AS n
      FROM borrowers WHERE annual_income IS NOT NULL),
m AS (SELECT employment_type, {_interpolated("annual_income", 1, 2)} AS median_income FROM r GROUP BY 1)
SELECT c.employment_type, CAST(c.borrowers AS BIGINT) AS borrowers, CAST(c.with_income AS BIGINT) AS with_income,
       m.median_income
FROM c LEFT JOIN m ON c.employment_type IS NOT DISTINCT FROM m.employment_type
"""

FREQUENT_PARTNERS_APPROX_SQL = """
WITH c AS (SELECT institution_id, COUNT(*) AS approx_rows FROM loans GROUP BY 1)
SELECT institution_id, CAST(approx_rows AS BIGINT) AS approx_rows FROM c
WHERE approx_rows >= 0.01 * (SELECT COUNT(*) FROM loans)
"""

# Streaming jobs: their final results over the whole input

STREAM_LOAN_SNAPSHOT_INGEST_SQL = INGEST_LOAN_SNAPSHOT_SQL

STREAM_LOAN_STATUS_FEED_SQL = """
SELECT loan_id, loan_status, event_time, event_id FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC, event_id DESC) AS rn
    FROM loan_status_events WHERE event_time IS NOT NULL
) WHERE rn = 1
"""

STREAM_STATUS_EVENT_COUNTS_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, loan_status, CAST(COUNT(DISTINCT event_id) AS BIGINT) AS events
FROM loan_status_events WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

STREAM_LATE_EVENT_QUARANTINE_SQL = f"""
WITH {_FIRST}
SELECT event_id, loan_id, event_time, received_at,
       CAST(floor({_LATE_US} / 1000000) AS BIGINT) AS lateness_seconds
FROM firsts WHERE event_time IS NULL OR {_LATE_US} > 86400000000
"""

STREAM_CITY_DEFAULT_ALERTS_SQL = f"""
WITH {_CURRENT},
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
                     FROM customers) WHERE rn = 1)
SELECT c.city_name, CAST(e.event_time AS DATE) AS event_date, CAST(COUNT(DISTINCT e.loan_id) AS BIGINT) AS new_defaults
FROM loan_status_events e JOIN cur l ON e.loan_id = l.loan_id JOIN b ON l.customer_id = b.customer_id
JOIN dim_city c ON b.city_id = c.city_id
WHERE e.loan_status = 'Defaulted' AND e.event_time IS NOT NULL
GROUP BY 1, 2
"""

STREAM_INSTITUTION_DEFAULT_WATCH_SQL = f"""
WITH {_CURRENT},
p AS (SELECT DISTINCT institution_id, institution_name FROM institutions)
SELECT p.institution_name, CAST(COUNT(DISTINCT e.loan_id) AS BIGINT) AS defaulted_loans,
       MAX(e.event_time) AS last_default_time
FROM loan_status_events e JOIN cur l ON e.loan_id = l.loan_id JOIN p ON l.institution_id = p.institution_id
WHERE e.loan_status = 'Defaulted'
GROUP BY 1
"""

# The manifest of the twenty-report run: each report's row count.

_RISK_REPORT_SQL = {
    "status_distribution": STATUS_DISTRIBUTION_SQL,
    "portfolio_kpis": PORTFOLIO_KPIS_SQL,
    "portfolio_risk_rates": PORTFOLIO_RISK_RATES_SQL,
    "status_value_share": STATUS_VALUE_SHARE_SQL,
    "portfolio_health_summary": PORTFOLIO_HEALTH_SUMMARY_SQL,
    "city_volume": CITY_VOLUME_SQL,
    "city_default_rates": CITY_DEFAULT_RATES_SQL,
    "city_exposure": CITY_EXPOSURE_SQL,
    "city_risk_tiers": CITY_RISK_TIERS_SQL,
    "city_risk_dashboard": CITY_RISK_DASHBOARD_SQL,
    "customer_loan_summary": CUSTOMER_LOAN_SUMMARY_SQL,
    "customer_defaulters": CUSTOMER_DEFAULTERS_SQL,
    "customer_high_exposure": CUSTOMER_HIGH_EXPOSURE_SQL,
    "segment_default_rates": SEGMENT_DEFAULT_RATES_SQL,
    "collection_priority": COLLECTION_PRIORITY_SQL,
    "institution_volume": INSTITUTION_VOLUME_SQL,
    "institution_default_rates": INSTITUTION_DEFAULT_RATES_SQL,
    "institution_loss_contribution": INSTITUTION_LOSS_CONTRIBUTION_SQL,
    "institution_partner_status": INSTITUTION_PARTNER_STATUS_SQL,
    "institution_scorecard": INSTITUTION_SCORECARD_SQL,
}

RUN_ALL_RISK_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in _RISK_REPORT_SQL.items()
)

# Partner status movement between the 2026-01-01 book and the latest book

_BOOK_AS_OF = """
old_book AS (
    SELECT * FROM (SELECT DISTINCT * FROM loans WHERE loan_id IS NULL
                   AND updated_at <= TIMESTAMP '2026-01-01 00:00:00')
    UNION ALL
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC) AS rn
        FROM loans WHERE loan_id IS NOT NULL AND updated_at <= TIMESTAMP '2026-01-01 00:00:00') WHERE rn = 1
)
"""


def _partner_status(book: str) -> str:
    return f"""
    SELECT p.institution_name, {_pct(_D, "COUNT(loan_id)")} AS rate,
           CASE WHEN {_D} * 100 > 15 * COUNT(loan_id) THEN 'BLACKLIST CANDIDATE'
                WHEN {_D} * 100 >= 5 * COUNT(loan_id) THEN 'PROBATION' ELSE 'PREFERRED PARTNER' END AS status
    FROM {book} l JOIN partners p ON l.institution_id = p.institution_id
    WHERE l.disbursement_date IS NOT NULL
    GROUP BY p.institution_name HAVING COUNT(loan_id) >= 50
    """


PARTNER_STATUS_CHANGES_SQL = f"""
WITH {BOOK}, {_BOOK_AS_OF},
o AS ({_partner_status("old_book")}),
n AS ({_partner_status("book")})
SELECT CASE WHEN o.status IS NOT NULL THEN o.institution_name ELSE n.institution_name END AS institution_name,
       o.status AS old_status, n.status AS new_status, o.rate AS old_rate_pct, n.rate AS new_rate_pct
FROM o FULL OUTER JOIN n ON o.institution_name IS NOT DISTINCT FROM n.institution_name
WHERE o.status IS DISTINCT FROM n.status
"""

# Column profile of the six raw tables, with column names as stored in the files

_STORED_COLUMNS = {
    "loans": ["loan_id", "customer_id", "institution_id", "loan_amount", "loan_status", "disbursement_date",
              "updated_at"],
    "customers": ["customer_id", "full_name", "city_id", "employemnet_type", "annual_income", "cibil_score",
                  "updated_at"],
    "institutions": ["institution_id", "institution_name"],
    "loan_status_events": ["event_id", "loan_id", "loan_status", "event_time", "received_at", "channel"],
    "dim_city": ["city_id", "city_name", "state_id", "tier_classification"],
    "dim_state": ["state_id", "state_name", "region"],
}

LOAN_DATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distinct_count "
    f"FROM {t}"
    for t, cols in _STORED_COLUMNS.items()
    for c in cols
)

# Portfolio at risk per place and per partner

_PAR_COLS = f"""CAST(COUNT(*) AS BIGINT) AS total_loans,
       CAST(SUM(CASE WHEN loan_status IN ('Defaulted', 'Overdue') THEN 1 ELSE 0 END) AS BIGINT) AS at_risk_loans,
       {_pct("SUM(CASE WHEN loan_status IN ('Defaulted', 'Overdue') THEN 1 ELSE 0 END)", "COUNT(*)")} AS par_count_pct,
       {_pct("COALESCE(SUM(CASE WHEN loan_status IN ('Defaulted', 'Overdue') THEN loan_amount END), 0)",
             "SUM(loan_amount)")} AS par_value_pct"""

CITY_PORTFOLIO_AT_RISK_SQL = f"""
WITH {BOOK}, {_CITY_ROWS}
SELECT city_name, {_PAR_COLS} FROM city_rows GROUP BY city_name
"""

INSTITUTION_PORTFOLIO_AT_RISK_SQL = f"""
WITH {BOOK}, {_PARTNER_ROWS}
SELECT institution_name, {_PAR_COLS} FROM partner_rows GROUP BY institution_name
"""

# Roll-forward rates, vintage loss curve and partner city concentration

ROLL_RATE_BY_MONTH_SQL = f"""
WITH {_ORDERED},
flagged AS (
    SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, loan_status AS from_status,
           CASE WHEN (loan_status = 'Active' AND next_status = 'Overdue')
                  OR (loan_status = 'Overdue' AND next_status = 'Defaulted') THEN 1 ELSE 0 END AS rolled
    FROM ordered WHERE loan_status IN ('Active', 'Overdue')
)
SELECT month, from_status, CAST(COUNT(*) AS BIGINT) AS events, CAST(SUM(rolled) AS BIGINT) AS rolled_forward,
       {_pct("SUM(rolled)", "COUNT(*)")} AS roll_rate_pct
FROM flagged GROUP BY 1, 2
"""


def _months(start: str, end: str) -> str:
    """Whole months between two dates, -1 for an earlier ``end``."""
    return f"""greatest(-1, (year({end}) - year({start})) * 12 + month({end}) - month({start})
                        - CASE WHEN day({end}) < day({start}) THEN 1 ELSE 0 END)"""


VINTAGE_LOSS_CURVE_SQL = f"""
WITH {_CURRENT},
f AS (SELECT loan_id, CAST(MIN(event_time) AS DATE) AS first_default FROM loan_status_events
      WHERE loan_status = 'Defaulted' GROUP BY loan_id),
feed AS (SELECT CAST(MIN(event_time) AS DATE) AS lo, CAST(MAX(event_time) AS DATE) AS hi FROM loan_status_events),
l AS (SELECT year(disbursement_date) AS vintage, disbursement_date, {_months("disbursement_date", "hi")} AS age,
             CASE WHEN first_default IS NOT NULL THEN {_months("disbursement_date", "first_default")} END AS default_age
      FROM cur LEFT JOIN f ON cur.loan_id = f.loan_id CROSS JOIN feed WHERE disbursement_date IS NOT NULL),
v AS (SELECT vintage, MAX(age) AS oldest_age, MIN(disbursement_date) < MIN(lo) AS starts_before_feed
      FROM l CROSS JOIN feed GROUP BY vintage),
m AS (SELECT vintage, starts_before_feed, unnest(range(-1, oldest_age + 1)) AS month FROM v),
c AS (SELECT m.vintage, month, starts_before_feed, COUNT(*) AS observed,
             COUNT(CASE WHEN default_age = month THEN 1 END) AS fresh, COUNT(CASE WHEN default_age <= month THEN 1 END) AS cum
      FROM m JOIN l ON l.vintage = m.vintage AND l.age >= m.month GROUP BY ALL)
SELECT CAST(vintage AS INTEGER) AS vintage, CAST(month AS INTEGER) AS months_since_disbursement,
       CAST(observed AS BIGINT) AS loans_observed, CAST(fresh AS BIGINT) AS new_defaults,
       CAST(cum AS BIGINT) AS cumulative_defaults, {_pct("cum", "observed")} AS cumulative_default_rate_pct,
       starts_before_feed
FROM c
"""

PARTNER_CITY_CONCENTRATION_SQL = f"""
WITH {BOOK}, {_CITY_ROWS},
pc AS (
    SELECT p.institution_name, r.city_name, SUM(r.loan_amount) AS amount
    FROM city_rows r JOIN partners p ON r.institution_id = p.institution_id
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, COUNT(*) OVER (PARTITION BY institution_name) AS cities,
           SUM(amount) OVER (PARTITION BY institution_name) AS total,
           row_number() OVER (PARTITION BY institution_name
                              ORDER BY amount DESC NULLS LAST, city_name ASC NULLS LAST) AS pick
    FROM pc
)
SELECT institution_name, CAST(cities AS BIGINT) AS borrower_cities, {_lakhs("total")} AS portfolio_lakhs,
       city_name AS top_city, {_lakhs("amount")} AS top_city_lakhs, {_pct("amount", "total")} AS top_city_share_pct
FROM ranked WHERE pick = 1
"""

PARTNER_OVERDUE_OUTCOMES_SQL = f"""
WITH {_CURRENT}, {_ORDERED},
partners AS (SELECT DISTINCT institution_id, institution_name FROM institutions),
o AS (
    SELECT p.institution_name,
           CASE WHEN e.next_status = 'Active' THEN 1 ELSE 0 END AS cured,
           CASE WHEN e.next_status = 'Defaulted' THEN 1 ELSE 0 END AS rolled
    FROM ordered e JOIN cur c ON e.loan_id = c.loan_id JOIN partners p ON c.institution_id = p.institution_id
    WHERE e.loan_status = 'Overdue'
)
SELECT institution_name, CAST(COUNT(*) AS BIGINT) AS overdue_events, CAST(SUM(cured) AS BIGINT) AS cured,
       CAST(SUM(rolled) AS BIGINT) AS rolled_to_default, {_pct("SUM(cured)", "COUNT(*)")} AS cure_rate_pct,
       {_pct("SUM(rolled)", "COUNT(*)")} AS default_roll_rate_pct
FROM o GROUP BY institution_name
"""

# The book month by month, partners in context, and the mart

MONTH_END_RISK_TREND_SQL = f"""
WITH span AS (SELECT date_trunc('month', MIN(updated_at)) AS lo, date_trunc('month', MAX(updated_at)) AS hi FROM loans),
months AS (SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS month FROM span),
r AS (SELECT m.month, l.*, row_number() OVER (PARTITION BY m.month, l.loan_id ORDER BY l.updated_at DESC) AS rn
      FROM months m JOIN (SELECT DISTINCT * FROM loans) l ON l.updated_at < m.month + INTERVAL 1 MONTH),
d AS (SELECT * FROM r WHERE (loan_id IS NULL OR rn = 1) AND disbursement_date IS NOT NULL),
overdue AS (SELECT month, COUNT(*) AS n FROM d WHERE loan_status = 'Overdue' GROUP BY month),
s AS (SELECT m.month, COUNT(d.month) AS n, {_D} AS bad, COALESCE(MAX(o.n), 0) AS late,
             COALESCE(SUM(loan_amount), 0) AS amount, {_LOSS} AS loss
      FROM months m LEFT JOIN d ON m.month = d.month LEFT JOIN overdue o ON m.month = o.month GROUP BY m.month)
SELECT last_day(CAST(month AS DATE)) AS month_end, CAST(n AS BIGINT) AS loans, CAST(bad AS BIGINT) AS defaulted_loans,
       CAST(late AS BIGINT) AS overdue_loans, {_pct("bad", "n")} AS default_rate_pct,
       {_pct("bad + late", "n")} AS portfolio_at_risk_pct, {_crores("amount")} AS portfolio_crores,
       {_crores("loss")} AS losses_crores
FROM s
"""

PARTNER_VINTAGE_DEFAULT_RATES_SQL = f"""
WITH {BOOK}, {_PARTNER_ROWS}
SELECT institution_name, CAST(year(disbursement_date) AS INTEGER) AS vintage_year,
       CAST(COUNT(loan_id) AS BIGINT) AS total_loans, CAST({_D} AS BIGINT) AS defaulted_loans,
       {_pct(_D, "COUNT(loan_id)")} AS default_rate_pct
FROM partner_rows GROUP BY 1, 2
"""

PARTNER_DEFAULTS_ADJUSTED_FOR_BORROWERS_SQL = f"""
WITH {BOOK},
s AS (SELECT d.institution_id, CASE WHEN d.loan_status = 'Defaulted' THEN 1 ELSE 0 END AS bad,
             floor(b.cibil_score / 50.0) AS band,
             CASE WHEN b.annual_income < 500000 THEN 1 WHEN b.annual_income <= 1500000 THEN 2 ELSE 3 END AS bracket
      FROM disb d JOIN borrowers b ON d.customer_id = b.customer_id WHERE d.loan_id IS NOT NULL),
r AS (SELECT institution_id, bad, AVG(CAST(bad AS DOUBLE)) OVER (PARTITION BY band, bracket) AS rate FROM s)
SELECT institution_name, CAST(COUNT(*) AS BIGINT) AS loans, CAST(SUM(bad) AS BIGINT) AS defaults,
       SUM(rate) AS expected_defaults, CAST(SUM(bad) AS DOUBLE) / NULLIF(SUM(rate), 0) AS default_ratio
FROM r JOIN partners p ON r.institution_id = p.institution_id GROUP BY institution_name HAVING COUNT(*) >= 50
"""

HALT_AND_BLACKLIST_IMPACT_SQL = f"""
WITH {BOOK},
halt AS (SELECT city_name FROM ({TOP3_CITIES_TO_HALT_SQL})),
black AS (SELECT institution_name FROM ({TOP5_INSTITUTIONS_TO_BLACKLIST_SQL})),
homes AS (SELECT customer_id FROM borrowers b JOIN dim_city c ON b.city_id = c.city_id
          WHERE city_name IN (SELECT city_name FROM halt)),
listed AS (SELECT institution_id FROM partners p JOIN black b ON p.institution_name IS NOT DISTINCT FROM b.institution_name),
f AS (SELECT customer_id IN (SELECT customer_id FROM homes) AS halted_city,
             institution_id IN (SELECT institution_id FROM listed) AS blacklisted_partner, loan_status, loan_amount FROM disb),
s AS (SELECT halted_city, blacklisted_partner, COUNT(*) AS n, {_D} AS bad, COALESCE(SUM(loan_amount), 0) AS amount,
             {_LOSS} AS loss FROM f GROUP BY 1, 2)
SELECT halted_city, blacklisted_partner, CAST(n AS BIGINT) AS loans, CAST(bad AS BIGINT) AS defaulted_loans,
       {_crores("amount")} AS portfolio_crores, {_crores("loss")} AS losses_crores,
       {_pct("loss", "(SELECT SUM(loss) FROM s)")} AS loss_share_pct
FROM s
"""

RECONCILE_FEED_WITH_SNAPSHOT_SQL = f"""
WITH {_CURRENT}, {_FIRST},
j AS (SELECT e.loan_id, e.loan_status AS feed_status, e.event_time AS feed_time, c.loan_status AS snapshot_status,
             c.updated_at AS snapshot_time,
             row_number() OVER (PARTITION BY e.loan_id ORDER BY e.event_time DESC, e.event_id DESC) AS pick
      FROM firsts e LEFT JOIN cur c ON e.loan_id = c.loan_id
      WHERE e.event_time IS NOT NULL AND (c.loan_id IS NULL OR e.event_time <= c.updated_at))
SELECT loan_id, CASE WHEN snapshot_time IS NULL THEN 'not in snapshot' ELSE 'status differs' END AS issue,
       snapshot_status, snapshot_time, feed_status, feed_time
FROM j WHERE pick = 1
  AND (snapshot_time IS NULL OR lower(trim(snapshot_status)) IS DISTINCT FROM lower(trim(feed_status)))
"""

PUBLISH_LOAN_RISK_MART_SQL = f"""
WITH {BOOK},
names AS (SELECT institution_id, MIN(institution_name) AS institution_name FROM institutions GROUP BY 1)
SELECT l.loan_id, l.customer_id, l.institution_id, l.loan_amount, l.loan_status, l.disbursement_date, l.updated_at,
       b.employment_type, b.annual_income, b.cibil_score, b.city_id, c.city_name, c.tier_classification,
       s.state_name, s.region, n.institution_name
FROM book l LEFT JOIN borrowers b ON l.customer_id = b.customer_id LEFT JOIN dim_city c ON b.city_id = c.city_id
LEFT JOIN dim_state s ON c.state_id = s.state_id LEFT JOIN names n ON l.institution_id = n.institution_id
WHERE l.loan_id IS NOT NULL
"""

REFRESH_PARTNER_TOTALS_SQL = """
WITH known AS (
    SELECT *, 1 AS late FROM loans WHERE loan_id IS NOT NULL
    UNION ALL
    SELECT *, 0 FROM loans WHERE loan_id IS NOT NULL AND updated_at <= TIMESTAMP '2026-01-01'
),
book AS (
    SELECT * FROM known
    QUALIFY row_number() OVER (PARTITION BY late, loan_id ORDER BY updated_at DESC) = 1
)
SELECT institution_id, loan_status,
       COUNT(*) FILTER (late = 0) AS loans_before,
       CAST(COALESCE(SUM(loan_amount) FILTER (late = 0), 0) AS DECIMAL(28,2)) AS amount_before,
       COUNT(*) FILTER (late = 1) AS loans_after,
       CAST(COALESCE(SUM(loan_amount) FILTER (late = 1), 0) AS DECIMAL(28,2)) AS amount_after
FROM book WHERE disbursement_date IS NOT NULL
GROUP BY institution_id, loan_status
"""

_TIMED_EVENTS = """
first_sent AS (
    SELECT * FROM loan_status_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
timed AS (SELECT * FROM first_sent WHERE event_time IS NOT NULL)
"""

OVERDUE_DAYS_BY_MONTH_SQL = f"""
WITH {_TIMED_EVENTS},
days AS (
    SELECT loan_id, CAST(event_time AS DATE) AS day, arg_max(loan_status, (event_time, event_id)) AS status
    FROM timed GROUP BY ALL
),
held AS (
    SELECT *, COALESCE(lead(day) OVER (PARTITION BY loan_id ORDER BY day) - 1,
                       (SELECT CAST(MAX(event_time) AS DATE) FROM timed)) AS last_day
    FROM days
),
single AS (
    SELECT loan_id, CAST(unnest(generate_series(day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM held WHERE status = 'Overdue'
)
SELECT loan_id, CAST(date_trunc('month', day) AS DATE) AS month, CAST(COUNT(*) AS INT) AS overdue_days
FROM single GROUP BY ALL
"""

STATUS_FORECAST_SQL = f"""
WITH RECURSIVE {_TIMED_EVENTS},
month_ends AS (
    SELECT CAST(unnest(generate_series(DATE '2023-12-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
),
standing AS (
    SELECT month, loan_id, arg_max(lower(trim(loan_status)), (event_time, event_id)) AS status_key
    FROM month_ends JOIN timed ON event_time < month + INTERVAL 1 MONTH
    GROUP BY ALL
),
moves AS (
    SELECT a.status_key, b.status_key AS next_key, COUNT(*) AS loans
    FROM standing a JOIN standing b ON a.loan_id = b.loan_id AND b.month = a.month + INTERVAL 1 MONTH
    WHERE a.month <= DATE '2025-11-01' GROUP BY ALL
),
keys AS (SELECT DISTINCT lower(trim(loan_status)) AS status_key FROM loan_status_events),
rates AS (
    SELECT status_key, next_key, loans / SUM(loans) OVER (PARTITION BY status_key) AS rate FROM moves
    UNION ALL
    SELECT status_key, status_key, 1 FROM keys WHERE status_key NOT IN (SELECT status_key FROM moves)
),
ahead AS (
    SELECT 0 AS step, status_key,
           CAST((SELECT COUNT(*) FROM standing s WHERE s.month = DATE '2025-12-01' AND s.status_key = k.status_key) AS DOUBLE) AS loans
    FROM keys k
    UNION ALL
    SELECT step + 1, k.status_key, COALESCE(SUM(a.loans * r.rate) FILTER (r.next_key = k.status_key), 0)
    FROM ahead a JOIN rates r ON r.status_key = a.status_key CROSS JOIN keys k
    WHERE step < 12 GROUP BY step, k.status_key
)
SELECT last_day(DATE '2025-12-01' + to_months(CAST(step AS INT))) AS month_end, a.status_key, a.loans AS forecast_loans,
       (SELECT COUNT(*) FROM standing s
        WHERE s.month = DATE '2025-12-01' + to_months(CAST(a.step AS INT)) AND s.status_key = a.status_key
          AND s.loan_id IN (SELECT loan_id FROM standing WHERE month = DATE '2025-12-01')) AS actual_loans
FROM ahead a WHERE step > 0
"""

PARTNER_CHANGE_POINTS_SQL = """
WITH RECURSIVE current_loans AS (
    SELECT *, CAST(date_trunc('month', disbursement_date) AS DATE) AS month, CAST(loan_status = 'Defaulted' AS INT) AS bad
    FROM (SELECT * FROM loans WHERE loan_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC) = 1)
    WHERE disbursement_date IS NOT NULL
),
book AS (SELECT month, COALESCE(SUM(bad), 0) / COUNT(*) AS rate FROM current_loans GROUP BY month),
named AS (
    SELECT institution_name, month, COUNT(*) AS loans, COALESCE(SUM(bad), 0) AS d, COUNT(*) * any_value(rate) AS b
    FROM current_loans JOIN (SELECT DISTINCT institution_id, institution_name FROM institutions) USING (institution_id)
    JOIN book USING (month) GROUP BY ALL
),
numbered AS (
    SELECT dense_rank() OVER (ORDER BY institution_name) AS p, *,
           row_number() OVER (PARTITION BY institution_name ORDER BY month) AS n,
           COALESCE(b * (SUM(d) OVER w / NULLIF(SUM(b) OVER w, 0)), 0) AS e
    FROM named WINDOW w AS (PARTITION BY institution_name)
    QUALIFY SUM(loans) OVER w >= 50
),
scores AS (
    SELECT p, CAST(0 AS BIGINT) AS n, CAST(0 AS DOUBLE) AS s FROM numbered WHERE n = 1
    UNION ALL
    SELECT x.p, x.n, greatest(0, s + x.d * ln(1.5) - 0.5 * x.e) FROM scores JOIN numbered x ON x.p = scores.p AND x.n = scores.n + 1
),
alarms AS (SELECT p, MAX(s) AS peak, MIN(n) FILTER (s >= 4) AS alarm FROM scores GROUP BY p),
shifts AS (
    SELECT a.p, peak, alarm, 1 + MAX(n) FILTER (s = 0 AND n < alarm) AS shift
    FROM alarms a JOIN scores USING (p) GROUP BY ALL
)
SELECT f.institution_name, peak AS peak_score, x.month AS alarm_month, y.month AS shift_month
FROM shifts JOIN numbered f ON f.p = shifts.p AND f.n = 1
LEFT JOIN numbered x ON x.p = shifts.p AND x.n = alarm
LEFT JOIN numbered y ON y.p = shifts.p AND y.n = shift
"""

STALLED_OVERDUE_ALERTS_SQL = """
WITH firsts AS (
    SELECT * FROM loan_status_events
    QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), timed AS (
    SELECT *, LEAD(event_time) OVER (PARTITION BY loan_id ORDER BY event_time, event_id) AS next_time
    FROM firsts WHERE event_time IS NOT NULL
)
SELECT event_id, loan_id, event_time AS overdue_since, event_time + INTERVAL 30 DAY AS alert_time
FROM timed
WHERE loan_status = 'Overdue' AND (next_time IS NULL OR next_time > event_time + INTERVAL 30 DAY)
  AND event_time + INTERVAL 30 DAY <= (SELECT MAX(event_time) FROM timed)
"""

# Effects as quotients of whole numbers, with r0 = d0 / n0 or, without old rows, R0.
DEFAULT_RATE_CHANGE_DRIVERS_SQL = """
WITH rows AS (
    SELECT DISTINCT *, FALSE AS is_new FROM loans WHERE updated_at <= TIMESTAMP '2026-01-01 00:00:00'
    UNION ALL SELECT DISTINCT *, TRUE FROM loans
), books AS (
    SELECT * FROM rows
    QUALIFY loan_id IS NULL OR ROW_NUMBER() OVER (PARTITION BY is_new, loan_id ORDER BY updated_at DESC) = 1
), counts AS (
    SELECT institution_id,
           COUNT(*) FILTER (NOT is_new)::HUGEINT AS n0, COUNT(*) FILTER (is_new)::HUGEINT AS n1,
           COUNT(*) FILTER (NOT is_new AND loan_status = 'Defaulted')::HUGEINT AS d0,
           COUNT(*) FILTER (is_new AND loan_status = 'Defaulted')::HUGEINT AS d1
    FROM books WHERE disbursement_date IS NOT NULL GROUP BY institution_id
), totals AS (
    SELECT *, (SUM(n0) OVER ())::HUGEINT AS a0, (SUM(n1) OVER ())::HUGEINT AS a1, (SUM(d0) OVER ())::HUGEINT AS b0
    FROM counts
), rates AS (
    SELECT *, CASE WHEN n0 = 0 THEN b0 ELSE d0 END AS top, CASE WHEN n0 = 0 THEN a0 ELSE n0 END AS bottom FROM totals
), quotients AS (
    SELECT *, (n1 * a0 - n0 * a1) * (top * a0 - b0 * bottom) AS mix, a0 * a1 * bottom * a0 AS mix_by,
           d1 * bottom - n1 * top AS rate, a1 * bottom AS rate_by
    FROM rates
)
SELECT institution_id, n0::BIGINT AS old_loans, n1::BIGINT AS new_loans,
       (SIGN(mix) * ((200000000 * ABS(mix) + mix_by) // NULLIF(2 * mix_by, 0)))::DECIMAL(18,0) * 0.000001 AS mix_effect_pct,
       CASE WHEN a0 > 0 THEN
       (SIGN(rate) * ((200000000 * ABS(rate) + rate_by) // NULLIF(2 * rate_by, 0)))::DECIMAL(18,0) * 0.000001 END AS rate_effect_pct
FROM quotients
"""
