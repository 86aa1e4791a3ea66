"""Reference SQL (DuckDB dialect) stating what the catalog analyses return.

Tests run each statement over the raw parquet tables registered as views under
their own names and compare the rows with the Spark result.  The statements
are written independently of the Spark code: plain window functions and
joins with no concern for scale.
"""

from __future__ import annotations

# Cleaned customers, cleaned transactions, inferred currencies and final
# transactions, shared by all statements below.
CLEANED_CTES = r"""
WITH RECURSIVE
cust_norm AS (
  SELECT customer_id, upper(country) AS country,
         CASE WHEN regexp_full_match(signup_date, '\d{4}-\d{1,2}-\d{1,2}')
              THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS signup_date,
         signup_date AS signup_text, lower(email) AS email, source_file, line_no
  FROM customer_master),
clean_c AS (
  SELECT customer_id, country, signup_date, email FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_file, line_no) AS rn
    FROM cust_norm WHERE customer_id IS NOT NULL AND country IN ('DK', 'FI', 'NO', 'SE')) WHERE rn = 1),
txn_norm AS (
  SELECT transaction_id, customer_id, amount,
         CASE WHEN currency IS NULL OR currency = '' THEN 'NA' ELSE upper(currency) END AS currency,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
              THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS "timestamp",
         CASE WHEN category IS NULL OR category = '' THEN 'NA' ELSE lower(category) END AS category,
         "timestamp" AS ts_text, ingested_at, source_file, line_no
  FROM txn_log),
clean_t AS (
  SELECT transaction_id, customer_id, amount, currency, "timestamp", category FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, source_file, line_no) AS rn
    FROM txn_norm
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL AND amount > 0)
  WHERE rn = 1),
inferred AS (
  SELECT t.transaction_id, t.customer_id, t.amount,
         CASE WHEN t.currency = 'NA'
              THEN coalesce(CASE c.country WHEN 'DK' THEN 'DKK' WHEN 'SE' THEN 'SEK'
                                           WHEN 'NO' THEN 'NOK' WHEN 'FI' THEN 'EUR' END, 'NA')
              ELSE t.currency END AS currency,
         t."timestamp", t.category
  FROM clean_t t LEFT JOIN clean_c c ON t.customer_id = c.customer_id),
final AS (
  SELECT i.*,
         round(i.amount * CASE i.currency WHEN 'EUR' THEN 1.0::DOUBLE WHEN 'DKK' THEN 0.134::DOUBLE
                                          WHEN 'SEK' THEN 0.094::DOUBLE WHEN 'NOK' THEN 0.087::DOUBLE END
               * 100) / 100 AS amount_in_eur
  FROM inferred i WHERE i.customer_id IN (SELECT customer_id FROM clean_c)),
final_no_inference AS (
  SELECT t.*,
         round(t.amount * CASE t.currency WHEN 'EUR' THEN 1.0::DOUBLE WHEN 'DKK' THEN 0.134::DOUBLE
                                          WHEN 'SEK' THEN 0.094::DOUBLE WHEN 'NOK' THEN 0.087::DOUBLE END
               * 100) / 100 AS amount_in_eur
  FROM clean_t t WHERE t.customer_id IN (SELECT customer_id FROM clean_c)),
gaps AS (
  SELECT transaction_id, customer_id, "timestamp",
         date_sub('day', lag("timestamp") OVER (PARTITION BY customer_id ORDER BY "timestamp", transaction_id),
                  "timestamp") AS gap_days
  FROM final WHERE "timestamp" IS NOT NULL),
pref_cat AS (
  SELECT customer_id, category AS preferred_category FROM (
    SELECT customer_id, category,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) AS rn
    FROM final GROUP BY customer_id, category) WHERE rn = 1),
pref_cur AS (
  SELECT customer_id, currency AS preferred_currency FROM (
    SELECT customer_id, currency,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, currency) AS rn
    FROM final GROUP BY customer_id, currency) WHERE rn = 1),
rfm AS (
  SELECT a.customer_id,
         round(coalesce(sum(amount_in_eur), 0) * 100) / 100 AS total_spend,
         round(sum(CAST(round(amount_in_eur * 100) AS BIGINT)) / count(amount_in_eur)) / 100
           AS avg_transaction_amount,
         round(stddev_samp(amount_in_eur) * 100) / 100 AS std_transaction_amount,
         min(amount_in_eur) AS min_transaction_amount,
         max(amount_in_eur) AS max_transaction_amount,
         CAST(count(*) AS BIGINT) AS transaction_count,
         min("timestamp") AS first_transaction_date,
         max("timestamp") AS last_transaction_date,
         CAST(date_diff('day', CAST(max("timestamp") AS DATE),
                        (SELECT CAST(max("timestamp") AS DATE) FROM final)) AS BIGINT) AS days_since_last_transaction,
         CAST(date_diff('day', CAST(min("timestamp") AS DATE), CAST(max("timestamp") AS DATE)) AS BIGINT)
           AS customer_tenure_days
  FROM final a GROUP BY a.customer_id),
rfm_full AS (
  SELECT r.*, g.mean_interevent_days, g.std_interevent_days, pc.preferred_category, pu.preferred_currency
  FROM rfm r
  LEFT JOIN (SELECT customer_id, avg(gap_days) AS mean_interevent_days,
                    stddev_samp(gap_days) AS std_interevent_days
             FROM gaps GROUP BY customer_id) g ON r.customer_id = g.customer_id
  LEFT JOIN pref_cat pc ON r.customer_id = pc.customer_id
  LEFT JOIN pref_cur pu ON r.customer_id = pu.customer_id),
threshold AS (
  SELECT (SELECT count(*) FROM rfm) AS n,
         (SELECT total_spend FROM rfm ORDER BY total_spend
          LIMIT 1 OFFSET (SELECT CAST(floor((count(*) - 1) * 0.8 + 0.5) AS BIGINT) FROM rfm)) AS t),
flags AS (
  SELECT customer_id,
         total_spend >= (SELECT t FROM threshold) AS is_high_value,
         days_since_last_transaction >= 50 AS is_churning,
         days_since_last_transaction > mean_interevent_days + 2 * std_interevent_days AS is_churning_2,
         transaction_count = 1 AS has_single_transaction
  FROM rfm_full)
"""

CLEAN_CUSTOMERS_SQL = "SELECT * FROM clean_c"
CLEAN_TRANSACTIONS_SQL = "SELECT * FROM clean_t"
CURRENCY_INFERENCE_SQL = "SELECT * FROM inferred"
FINAL_TRANSACTIONS_SQL = "SELECT * FROM final"
FINAL_WITHOUT_INFERENCE_SQL = "SELECT * FROM final_no_inference"
INTEREVENT_GAPS_SQL = "SELECT transaction_id, customer_id, \"timestamp\", CAST(gap_days AS BIGINT) AS gap_days FROM gaps"
CUSTOMER_RFM_SQL = """
SELECT customer_id, total_spend, avg_transaction_amount, std_transaction_amount, min_transaction_amount,
       max_transaction_amount, transaction_count, first_transaction_date, last_transaction_date,
       days_since_last_transaction, customer_tenure_days, mean_interevent_days, std_interevent_days,
       preferred_category, preferred_currency
FROM rfm_full"""
SPEND_THRESHOLD_SQL = "SELECT CAST(n AS BIGINT) AS customers, 0.8::DOUBLE AS quantile, t AS threshold FROM threshold"
CUSTOMER_FLAGS_SQL = "SELECT * FROM flags"
CUSTOMER_FEATURES_SQL = """
SELECT r.customer_id, c.email, c.country, c.signup_date, r.total_spend, r.avg_transaction_amount,
       r.std_transaction_amount, r.min_transaction_amount, r.max_transaction_amount, r.transaction_count,
       r.first_transaction_date, r.last_transaction_date, r.days_since_last_transaction, r.customer_tenure_days,
       r.mean_interevent_days, r.std_interevent_days, r.preferred_category, r.preferred_currency,
       f.is_high_value, f.is_churning, f.is_churning_2, f.has_single_transaction
FROM rfm_full r JOIN flags f ON r.customer_id = f.customer_id
LEFT JOIN clean_c c ON r.customer_id = c.customer_id"""
CUSTOMER_AUDIT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) - count(DISTINCT customer_id) - (CASE WHEN count(*) > count(customer_id) THEN 1 ELSE 0 END)
            AS BIGINT) AS duplicate_ids,
       CAST((SELECT count(*) FROM clean_c) AS BIGINT) AS clean_rows,
       CAST(count(*) - (SELECT count(*) FROM clean_c) AS BIGINT) AS removed_rows,
       round(100.0 * (count(*) - (SELECT count(*) FROM clean_c)) / count(*), 1) AS removed_pct
FROM customer_master"""
TRANSACTION_AUDIT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) - count(DISTINCT transaction_id)
            - (CASE WHEN count(*) > count(transaction_id) THEN 1 ELSE 0 END) AS BIGINT) AS duplicate_ids,
       CAST((SELECT count(*) FROM clean_t) AS BIGINT) AS clean_rows,
       CAST(count(*) - (SELECT count(*) FROM clean_t) AS BIGINT) AS removed_rows,
       round(100.0 * (count(*) - (SELECT count(*) FROM clean_t)) / count(*), 1) AS removed_pct
FROM txn_log"""
COUNTRY_DISTRIBUTION_SQL = "SELECT country, CAST(count(*) AS BIGINT) AS len FROM clean_c GROUP BY country"
CATEGORY_DISTRIBUTION_SQL = "SELECT category, CAST(count(*) AS BIGINT) AS len FROM clean_t GROUP BY category"
CURRENCY_DISTRIBUTION_SQL = """
SELECT 'before_inference' AS stage, currency, CAST(count(*) AS BIGINT) AS len FROM clean_t GROUP BY currency
UNION ALL
SELECT 'after_inference' AS stage, currency, CAST(count(*) AS BIGINT) AS len FROM inferred GROUP BY currency"""
INFERENCE_AUDIT_SQL = """
SELECT CAST((SELECT count(*) FROM clean_t WHERE currency = 'NA') AS BIGINT) AS na_before,
       CAST((SELECT count(*) FROM inferred WHERE currency = 'NA') AS BIGINT) AS na_after,
       CAST((SELECT count(*) FROM clean_t WHERE currency = 'NA')
            - (SELECT count(*) FROM inferred WHERE currency = 'NA') AS BIGINT) AS inferred"""
ORPHAN_AUDIT_SQL = """
SELECT CAST((SELECT count(*) FROM inferred WHERE customer_id NOT IN (SELECT customer_id FROM clean_c)) AS BIGINT)
         AS orphan_rows,
       CAST((SELECT count(*) FROM final) AS BIGINT) AS final_rows,
       CAST((SELECT count(*) FROM txn_log) - (SELECT count(*) FROM final) AS BIGINT) AS total_removed"""
AMOUNT_STATS_SQL = """
SELECT round(min(amount) * 100) / 100 AS amount_min, round(max(amount) * 100) / 100 AS amount_max,
       round(avg(amount) * 100) / 100 AS amount_mean, round(median(amount) * 100) / 100 AS amount_median
FROM clean_t"""
STRICT_PARSE_CHECK_SQL = """
SELECT 'customer_master' AS table_name, 'signup_date' AS column_name,
       CAST(count(*) FILTER (WHERE signup_text IS NOT NULL AND signup_date IS NULL) AS BIGINT) AS bad_values,
       count(*) FILTER (WHERE signup_text IS NOT NULL AND signup_date IS NULL) > 0 AS strict_fails
FROM cust_norm
UNION ALL
SELECT 'txn_log', 'timestamp',
       CAST(count(*) FILTER (WHERE ts_text IS NOT NULL AND "timestamp" IS NULL) AS BIGINT),
       count(*) FILTER (WHERE ts_text IS NOT NULL AND "timestamp" IS NULL) > 0
FROM txn_norm"""

# Customers' countries joined to final rows, cents of euro amounts.
FINAL_WITH_COUNTRY = "(SELECT f.*, c.country, CAST(round(f.amount_in_eur * 100) AS BIGINT) AS c_eur FROM final f JOIN clean_c c ON f.customer_id = c.customer_id)"

CUSTOMER_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_customers, list_sort(list_distinct(list(country))) AS countries,
       min(signup_date) AS signup_min, max(signup_date) AS signup_max,
       CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_emails,
       CAST(count(*) - count(DISTINCT email) - (CASE WHEN count(*) > count(email) THEN 1 ELSE 0 END) AS BIGINT)
         AS duplicate_emails
FROM clean_c"""
TRANSACTION_PROFILE_SQL = """
SELECT 'before_inference' AS stage, CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       list_sort(list_distinct(list(currency))) AS currencies, list_sort(list_distinct(list(category))) AS categories,
       min("timestamp") AS timestamp_min, max("timestamp") AS timestamp_max,
       CAST(count(*) FILTER (WHERE currency = 'NA') AS BIGINT) AS na_currency_count,
       CAST(count(*) FILTER (WHERE category = 'NA') AS BIGINT) AS na_category_count
FROM clean_t
UNION ALL
SELECT 'after_inference', CAST(count(*) AS BIGINT), CAST(count(DISTINCT customer_id) AS BIGINT),
       list_sort(list_distinct(list(currency))), list_sort(list_distinct(list(category))),
       min("timestamp"), max("timestamp"),
       CAST(count(*) FILTER (WHERE currency = 'NA') AS BIGINT), CAST(count(*) FILTER (WHERE category = 'NA') AS BIGINT)
FROM inferred"""
FEATURE_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_customers,
       CAST(count(*) FILTER (WHERE f.is_high_value) AS BIGINT) AS high_value_customers,
       CAST(count(*) FILTER (WHERE f.is_churning) AS BIGINT) AS churning_customers,
       CAST(count(*) FILTER (WHERE f.is_churning_2) AS BIGINT) AS churning_customers_z,
       CAST(count(*) FILTER (WHERE f.has_single_transaction) AS BIGINT) AS single_transaction_customers,
       round(min(total_spend) * 100) / 100 AS spend_min, round(max(total_spend) * 100) / 100 AS spend_max,
       round(avg(total_spend) * 100) / 100 AS spend_mean, round(median(total_spend) * 100) / 100 AS spend_median,
       min(transaction_count) AS count_min, max(transaction_count) AS count_max,
       round(avg(transaction_count) * 100) / 100 AS count_mean,
       CAST(median(transaction_count) AS DOUBLE) AS count_median,
       round(avg(days_since_last_transaction) * 10) / 10 AS avg_days_since_last
FROM rfm_full r JOIN flags f ON r.customer_id = f.customer_id"""
RFM_QUINTILE_SCORES_SQL = """
SELECT customer_id,
       CAST(CASE WHEN days_since_last_transaction IS NOT NULL THEN 1 + floor(5 * (
         SELECT count(*) FROM rfm b WHERE b.days_since_last_transaction > a.days_since_last_transaction)
         / (SELECT count(days_since_last_transaction) FROM rfm)) END AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM rfm b WHERE b.transaction_count < a.transaction_count)
         / (SELECT count(*) FROM rfm)) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM rfm b WHERE b.total_spend < a.total_spend)
         / (SELECT count(*) FROM rfm)) AS INTEGER) AS m_score
FROM rfm a"""
RFM_QUINTILE_SCORES_SQL = "SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_cell FROM (" + RFM_QUINTILE_SCORES_SQL + ")"
SPEND_CONCENTRATION_SQL = """
, ranked AS (SELECT total_spend, row_number() OVER (ORDER BY total_spend DESC) AS pos FROM rfm),
pcts AS (SELECT p, CAST(ceil((SELECT count(*) FROM rfm) * p / 100.0) AS BIGINT) AS k
         FROM (VALUES (1), (5), (10), (20), (50)) t(p))
SELECT CAST(p AS INTEGER) AS top_pct, k AS customers,
       (SELECT sum(total_spend) FROM ranked WHERE pos <= k) / nullif((SELECT sum(total_spend) FROM rfm), 0)
         AS spend_share
FROM pcts"""
INTERPURCHASE_HISTOGRAM_SQL = """
SELECT CAST(gap_days AS BIGINT) AS gap_days, CAST(count(*) AS BIGINT) AS gaps,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM gaps WHERE gap_days IS NOT NULL GROUP BY gap_days"""
AMOUNT_OUTLIERS_SQL = """
SELECT transaction_id, customer_id, amount_in_eur, z_score FROM (
  SELECT f.transaction_id, f.customer_id, f.amount_in_eur, (f.amount_in_eur - s.m) / s.s AS z_score
  FROM final f JOIN (SELECT customer_id, avg(amount_in_eur) AS m, stddev_samp(amount_in_eur) AS s,
                            count(amount_in_eur) AS n
                     FROM final GROUP BY customer_id) s ON f.customer_id = s.customer_id
  WHERE s.n >= 3 AND s.s > 0 AND f.amount_in_eur IS NOT NULL)
WHERE abs(z_score) > 3"""
CURRENCY_COUNTRY_MISMATCH_SQL = f"""
SELECT country, currency, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, coalesce(sum(c_eur), 0) / 100.0 AS spend_eur
FROM {FINAL_WITH_COUNTRY} x
WHERE currency IS DISTINCT FROM (CASE country WHEN 'DK' THEN 'DKK' WHEN 'SE' THEN 'SEK'
                                              WHEN 'NO' THEN 'NOK' WHEN 'FI' THEN 'EUR' END)
GROUP BY country, currency"""
CATEGORY_AFFINITY_PAIRS_SQL = """
, holds AS (SELECT DISTINCT customer_id, category FROM final),
n AS (SELECT count(DISTINCT customer_id) AS n FROM final),
sup AS (SELECT category, count(*) AS holders FROM holds GROUP BY category
        HAVING count(*) >= 0.01 * (SELECT n FROM n)),
kept AS (SELECT h.* FROM holds h JOIN sup USING (category))
SELECT a.category AS category_a, b.category AS category_b, CAST(count(*) AS BIGINT) AS customers_both,
       CAST(any_value(sa.holders) AS BIGINT) AS customers_a, CAST(any_value(sb.holders) AS BIGINT) AS customers_b,
       count(*) * (SELECT n FROM n) / (any_value(sa.holders) * any_value(sb.holders)) AS lift
FROM kept a JOIN kept b ON a.customer_id = b.customer_id AND a.category < b.category
JOIN sup sa ON sa.category = a.category JOIN sup sb ON sb.category = b.category
GROUP BY a.category, b.category"""
MONTHLY_SPEND_ROLLUP_SQL = f"""
SELECT CASE WHEN grouping(country, month) = 0 THEN 'country_month'
            WHEN grouping(country, month) = 1 THEN 'country' ELSE 'all' END AS level,
       country, month, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, coalesce(sum(c_eur), 0) / 100.0 AS spend_eur
FROM (SELECT *, CAST(date_trunc('month', "timestamp") AS DATE) AS month FROM {FINAL_WITH_COUNTRY} x
      WHERE "timestamp" IS NOT NULL)
GROUP BY ROLLUP (country, month)"""
QUARTERLY_SPEND_PIVOT_SQL = """
SELECT customer_id,
""" + ",\n".join(
    f"       coalesce(sum(CAST(round(amount_in_eur * 100) AS BIGINT)) FILTER (WHERE year(\"timestamp\") = {y} "
    f"AND quarter(\"timestamp\") = {q}), 0) / 100.0 AS spend_{y}q{q}"
    for y in (2023, 2024) for q in (1, 2, 3, 4)) + """
FROM final WHERE "timestamp" IS NOT NULL GROUP BY customer_id"""
TOP_CUSTOMERS_PER_COUNTRY_SQL = """
SELECT * FROM (
  SELECT c.country, r.customer_id, r.total_spend,
         CAST(rank() OVER (PARTITION BY c.country ORDER BY r.total_spend DESC) AS BIGINT) AS rank
  FROM rfm r JOIN clean_c c ON r.customer_id = c.customer_id) WHERE rank <= 10"""
RUNNING_SPEND_SQL = """
SELECT transaction_id, customer_id, "timestamp",
       CAST(row_number() OVER w AS BIGINT) AS running_count,
       coalesce(sum(CAST(round(amount_in_eur * 100) AS BIGINT)) OVER w, 0) / 100.0 AS running_spend_eur
FROM final WHERE "timestamp" IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY "timestamp", transaction_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
ROLLING_30D_SPEND_SQL = """
, timed AS (SELECT * FROM final WHERE "timestamp" IS NOT NULL)
SELECT a.transaction_id, a.customer_id, CAST(count(*) AS BIGINT) AS txns_30d,
       coalesce(sum(CAST(round(b.amount_in_eur * 100) AS BIGINT)), 0) / 100.0 AS spend_30d_eur
FROM timed a JOIN timed b ON a.customer_id = b.customer_id
 AND b."timestamp" <= a."timestamp" AND b."timestamp" > a."timestamp" - INTERVAL 720 HOURS
GROUP BY a.transaction_id, a.customer_id"""
COHORT_RETENTION_SQL = """
, act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month
          FROM final WHERE "timestamp" IS NOT NULL),
coh AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY customer_id),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       CAST(any_value(s.cohort_size) AS BIGINT) AS cohort_size, CAST(count(*) AS BIGINT) AS active_customers,
       count(*) / any_value(s.cohort_size) AS retention
FROM act a JOIN coh c USING (customer_id) JOIN size s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, a.month"""
TIME_TO_NEXT_PURCHASE_SQL = """
, w AS (SELECT min("timestamp") OVER (PARTITION BY customer_id) AS began, "timestamp" AS t,
               lead("timestamp") OVER (PARTITION BY customer_id ORDER BY "timestamp", transaction_id) AS next,
               max("timestamp") OVER () AS latest FROM final WHERE "timestamp" IS NOT NULL),
l AS (SELECT CAST(date_trunc('month', began) AS DATE) AS cohort_month, date_sub('day', t, coalesce(next, latest)) AS days,
             count(*) AS n, count(next) AS ended FROM w GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY cohort_month ORDER BY days DESC) AS waiting FROM l)
SELECT cohort_month, days, CAST(waiting AS BIGINT) AS waiting, ended,
       product(1 - ended / waiting) OVER (PARTITION BY cohort_month ORDER BY days) AS still_waiting
FROM r WHERE ended > 0"""
MONTHLY_SPEND_BRIDGE_SQL = """
, s AS (SELECT customer_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month,
               coalesce(sum(CAST(round(amount_in_eur * 100) AS BIGINT)), 0) AS c
        FROM final WHERE "timestamp" IS NOT NULL GROUP BY ALL),
shifted AS (SELECT customer_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, c FROM s
            WHERE month < (SELECT max(month) FROM s)),
began AS (SELECT customer_id, min(month) AS first FROM s GROUP BY customer_id),
k AS (SELECT month, coalesce(s.c, 0) - coalesce(p.c, 0) AS d,
             CASE WHEN s.c IS NULL THEN 'lost' WHEN month = first THEN 'new' WHEN p.c IS NULL THEN 'returned'
                  WHEN s.c > p.c THEN 'more' WHEN s.c < p.c THEN 'less' ELSE 'same' END AS kind
      FROM s FULL JOIN shifted p USING (customer_id, month) JOIN began USING (customer_id))
SELECT month, kind, count(*) AS customers, sum(d) / 100.0 AS change_eur FROM k GROUP BY ALL"""
DAILY_ACTIVE_CUSTOMERS_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(*) AS BIGINT) AS transactions,
       coalesce(sum(CAST(round(amount_in_eur * 100) AS BIGINT)), 0) / 100.0 AS spend_eur
FROM final WHERE "timestamp" IS NOT NULL GROUP BY 1"""
ORPHAN_TRANSACTION_LIST_SQL = """
SELECT i.transaction_id, i.customer_id, i.amount, i.currency,
       i.customer_id IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL) AS known_customer
FROM inferred i WHERE i.customer_id NOT IN (SELECT customer_id FROM clean_c)"""
TXN_QUARANTINE_SQL = """
, flagged AS (
  SELECT *, transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL AND amount > 0 AS ok
  FROM txn_log),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, source_file, line_no) AS pos
  FROM flagged WHERE ok)
SELECT source_file, line_no, ingested_at, transaction_id, customer_id,
       CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id'
            WHEN customer_id IS NULL THEN 'missing_customer_id'
            WHEN amount IS NULL THEN 'missing_amount' ELSE 'non_positive_amount' END AS reason
FROM flagged WHERE NOT ok
UNION ALL
SELECT source_file, line_no, ingested_at, transaction_id, customer_id,
       CASE WHEN pos > 1 THEN 'duplicate' ELSE 'orphan' END
FROM ranked WHERE pos > 1 OR customer_id NOT IN (SELECT customer_id FROM clean_c)"""
CUSTOMER_QUARANTINE_SQL = """
, flagged AS (SELECT *, customer_id IS NOT NULL AND upper(country) IN ('DK', 'FI', 'NO', 'SE') AS ok
              FROM customer_master),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_file, line_no) AS pos
           FROM flagged WHERE ok)
SELECT source_file, line_no, customer_id, country,
       CASE WHEN customer_id IS NULL THEN 'missing_customer_id' ELSE 'invalid_country' END AS reason
FROM flagged WHERE NOT coalesce(ok, false)
UNION ALL
SELECT source_file, line_no, customer_id, country, 'duplicate' FROM ranked WHERE pos > 1"""
DATED_FX_CONVERSION_SQL = """
, eff AS (SELECT currency, rate_date, rate_to_eur FROM (
            SELECT *, row_number() OVER (PARTITION BY currency, rate_date ORDER BY published_at DESC) AS pos
            FROM fx_rates WHERE rate_to_eur IS NOT NULL) WHERE pos = 1),
pick AS (
  SELECT f.transaction_id, f.currency, f.amount,
         (SELECT max(e.rate_date) FROM eff e WHERE e.currency = f.currency
            AND e.rate_date <= CAST(f."timestamp" AS DATE)) AS rate_date
  FROM final f)
SELECT p.transaction_id, p.currency, p.rate_date, e.rate_to_eur,
       round(p.amount * e.rate_to_eur * 100) / 100 AS amount_in_eur_dated
FROM pick p LEFT JOIN eff e ON e.currency = p.currency AND e.rate_date = p.rate_date"""
EVENTS_CTE = r"""
, ev AS (
  SELECT DISTINCT ON (change_id) change_id, customer_id, op, upper(country) AS country,
         CASE WHEN regexp_full_match(signup_date, '\d{4}-\d{1,2}-\d{1,2}')
              THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS signup_date,
         lower(email) AS email, changed_at
  FROM customer_updates WHERE customer_id IS NOT NULL),
events AS (SELECT * FROM ev WHERE op = 'delete' OR (op = 'upsert' AND country IN ('DK', 'FI', 'NO', 'SE'))),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS INTEGER) AS version,
         lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS valid_to
  FROM events),
hist AS (
  SELECT c.customer_id, 0 AS version, c.country, c.signup_date, c.email, CAST(NULL AS TIMESTAMP) AS valid_from,
         (SELECT min(changed_at) FROM events e WHERE e.customer_id = c.customer_id) AS valid_to
  FROM clean_c c
  UNION ALL
  SELECT customer_id, version, country, signup_date, email, changed_at, valid_to FROM numbered WHERE op = 'upsert')
"""
CUSTOMER_SCD2_HISTORY_SQL = EVENTS_CTE + """
SELECT customer_id, CAST(version AS INTEGER) AS version, country, signup_date, email, valid_from, valid_to,
       valid_to IS NULL AS is_current FROM hist"""
TRANSACTIONS_WITH_CUSTOMER_VERSION_SQL = EVENTS_CTE + """
SELECT f.transaction_id, f.customer_id, f."timestamp", f.amount_in_eur, CAST(h.version AS INTEGER) AS version,
       h.country, h.signup_date, h.email
FROM final f LEFT JOIN hist h ON h.customer_id = f.customer_id AND f."timestamp" IS NOT NULL
  AND (h.valid_from IS NULL OR h.valid_from <= f."timestamp") AND (h.valid_to IS NULL OR h.valid_to > f."timestamp")"""
CUSTOMER_STATE_AS_OF_SQL = EVENTS_CTE + """
SELECT customer_id, country, signup_date, email, CAST(version AS INTEGER) AS version FROM hist
WHERE (valid_from IS NULL OR valid_from <= TIMESTAMP '2024-01-01 00:00:00')
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-01-01 00:00:00')"""
CUSTOMER_UPSERT_MERGE_SQL = EVENTS_CTE + """
, latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                                          ORDER BY changed_at DESC, change_id DESC) AS pos
                            FROM events) WHERE pos = 1)
SELECT coalesce(l.customer_id, c.customer_id) AS customer_id,
       CASE WHEN l.customer_id IS NULL THEN c.country ELSE l.country END AS country,
       CASE WHEN l.customer_id IS NULL THEN c.signup_date ELSE l.signup_date END AS signup_date,
       CASE WHEN l.customer_id IS NULL THEN c.email ELSE l.email END AS email,
       l.change_id AS last_change_id
FROM clean_c c FULL JOIN latest l ON c.customer_id = l.customer_id
WHERE l.customer_id IS NULL OR l.op = 'upsert'"""
SHARED_EMAIL_GROUPS_SQL = """
SELECT email, CAST(count(*) AS BIGINT) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM clean_c WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2"""
CONFLICTING_TRANSACTION_COPIES_SQL = """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (customer_id, amount, currency, "timestamp", category)) AS BIGINT) AS versions,
       arg_min(source_file, (ingested_at, source_file, line_no)) AS first_file,
       arg_max(source_file, (ingested_at, source_file, line_no)) AS last_file
FROM txn_log WHERE transaction_id IS NOT NULL GROUP BY transaction_id
HAVING count(DISTINCT (customer_id, amount, currency, "timestamp", category)) >= 2"""
LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(date_sub('day', "timestamp", ingested_at) AS BIGINT) AS days_late, CAST(count(*) AS BIGINT) AS rows
FROM txn_norm WHERE "timestamp" IS NOT NULL GROUP BY 1"""
INACTIVE_CUSTOMERS_SQL = """
SELECT c.customer_id, c.country, c.signup_date,
       CAST((SELECT count(*) FROM txn_log t WHERE t.customer_id = c.customer_id) AS BIGINT) AS raw_transactions
FROM clean_c c WHERE c.customer_id NOT IN (SELECT customer_id FROM final)"""
LATEST_WINS_TRANSACTIONS_SQL = """
, last_t AS (
  SELECT transaction_id, customer_id, amount, currency, "timestamp", category FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, source_file DESC,
                                                                   line_no DESC) AS rn
    FROM txn_norm
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL AND amount > 0)
  WHERE rn = 1),
last_i AS (
  SELECT t.transaction_id, t.customer_id, t.amount,
         CASE WHEN t.currency = 'NA'
              THEN coalesce(CASE c.country WHEN 'DK' THEN 'DKK' WHEN 'SE' THEN 'SEK'
                                           WHEN 'NO' THEN 'NOK' WHEN 'FI' THEN 'EUR' END, 'NA')
              ELSE t.currency END AS currency, t."timestamp", t.category
  FROM last_t t JOIN clean_c c ON t.customer_id = c.customer_id)
SELECT *, round(amount * CASE currency WHEN 'EUR' THEN 1.0::DOUBLE WHEN 'DKK' THEN 0.134::DOUBLE
                                       WHEN 'SEK' THEN 0.094::DOUBLE WHEN 'NOK' THEN 0.087::DOUBLE END * 100) / 100
         AS amount_in_eur
FROM last_i"""
FEATURES_AS_OF_DATES_CTE = """
, cut AS (SELECT * FROM (VALUES (DATE '2023-06-30'), (DATE '2023-12-31'), (DATE '2024-06-30'),
                                (DATE '2024-12-31')) t(cutoff)),
pit AS (
  SELECT cut.cutoff, f.customer_id,
         coalesce(sum(CAST(round(f.amount_in_eur * 100) AS BIGINT)), 0) / 100.0 AS total_spend,
         CAST(count(*) AS BIGINT) AS transaction_count,
         CAST(date_diff('day', CAST(max(f."timestamp") AS DATE), cut.cutoff) AS BIGINT) AS days_since_last_transaction
  FROM final f JOIN cut ON f."timestamp" < cut.cutoff + INTERVAL 1 DAY
  GROUP BY cut.cutoff, f.customer_id)
"""
FEATURES_AS_OF_DATES_SQL = FEATURES_AS_OF_DATES_CTE + """
SELECT *, days_since_last_transaction >= 50 AS is_churning FROM pit"""
CHURN_TRANSITIONS_SQL = FEATURES_AS_OF_DATES_CTE + """
, pairs AS (SELECT cutoff AS from_cutoff, lead(cutoff) OVER (ORDER BY cutoff) AS to_cutoff FROM cut),
ids AS (SELECT DISTINCT customer_id FROM pit),
st AS (
  SELECT p.from_cutoff, p.to_cutoff, i.customer_id,
         coalesce((SELECT CASE WHEN a.days_since_last_transaction >= 50 THEN 'churning' ELSE 'active' END
                   FROM pit a WHERE a.customer_id = i.customer_id AND a.cutoff = p.from_cutoff), 'absent') AS from_state,
         coalesce((SELECT CASE WHEN a.days_since_last_transaction >= 50 THEN 'churning' ELSE 'active' END
                   FROM pit a WHERE a.customer_id = i.customer_id AND a.cutoff = p.to_cutoff), 'absent') AS to_state
  FROM pairs p CROSS JOIN ids i WHERE p.to_cutoff IS NOT NULL)
SELECT from_cutoff, to_cutoff, from_state, to_state, CAST(count(*) AS BIGINT) AS customers
FROM st WHERE NOT (from_state = 'absent' AND to_state = 'absent')
GROUP BY ALL"""
REFUNDS_BY_CUSTOMER_SQL = """
, r AS (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, source_file, line_no) AS pos
          FROM txn_log WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount < 0) WHERE pos = 1)
SELECT customer_id, CASE WHEN currency IS NULL OR currency = '' THEN 'NA' ELSE upper(currency) END AS currency,
       CAST(count(*) AS BIGINT) AS refunds, round(sum(-amount) * 100) / 100 AS refund_amount,
       customer_id IN (SELECT customer_id FROM clean_c) AS valid_customer
FROM r GROUP BY 1, 2"""
FX_RATE_GAPS_SQL = """
, span AS (SELECT currency, min(rate_date) AS s, max(rate_date) AS e FROM fx_rates GROUP BY currency),
days AS (SELECT currency, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
ok AS (SELECT DISTINCT currency, rate_date FROM fx_rates WHERE rate_to_eur IS NOT NULL)
SELECT d.currency, d.day,
       CAST(date_diff('day', (SELECT max(o.rate_date) FROM ok o WHERE o.currency = d.currency AND o.rate_date < d.day),
                      d.day) AS INTEGER) AS days_since_rate
FROM days d WHERE isodow(d.day) <= 5
  AND NOT EXISTS (SELECT 1 FROM ok o WHERE o.currency = d.currency AND o.rate_date = d.day)"""
SIGNUP_TO_FIRST_PURCHASE_SQL = """
SELECT c.customer_id, c.signup_date, min(f."timestamp") AS first_purchase,
       CAST(date_diff('day', c.signup_date, CAST(min(f."timestamp") AS DATE)) AS BIGINT) AS days_to_first
FROM clean_c c JOIN final f ON f.customer_id = c.customer_id
WHERE c.signup_date IS NOT NULL AND f."timestamp" IS NOT NULL GROUP BY c.customer_id, c.signup_date"""
AT_RISK_HIGH_VALUE_SQL = """
SELECT r.customer_id, c.email, c.country, r.total_spend, r.days_since_last_transaction, f.is_churning_2 AS churn_z
FROM rfm_full r JOIN flags f ON r.customer_id = f.customer_id LEFT JOIN clean_c c ON c.customer_id = r.customer_id
WHERE f.is_high_value AND f.is_churning"""
CATEGORY_TREND_YOY_SQL = """
SELECT category, s23 AS spend_2023, s24 AS spend_2024, CASE WHEN s23 <> 0 THEN s24 / s23 - 1 END AS growth FROM (
  SELECT category,
         coalesce(sum(CAST(round(amount_in_eur * 100) AS BIGINT)) FILTER (WHERE year("timestamp") = 2023), 0) / 100.0 AS s23,
         coalesce(sum(CAST(round(amount_in_eur * 100) AS BIGINT)) FILTER (WHERE year("timestamp") = 2024), 0) / 100.0 AS s24
  FROM final WHERE year("timestamp") IN (2023, 2024) GROUP BY category)"""
DAILY_DISTINCT_EXACT_SQL = DAILY_ACTIVE_CUSTOMERS_SQL
IDENTITY_CLUSTERS_SQL = """
, links AS (
  SELECT DISTINCT customer_id, lower(trim(email)) AS email FROM (
    SELECT customer_id, email FROM clean_c
    UNION ALL SELECT customer_id, email FROM customer_updates WHERE op = 'upsert' AND customer_id IS NOT NULL)
  WHERE email IS NOT NULL AND trim(email) <> ''),
edges AS (SELECT DISTINCT a.customer_id AS x, b.customer_id AS y FROM links a JOIN links b ON a.email = b.email),
reach AS (SELECT x, y FROM edges UNION SELECT r.x, e.y FROM reach r JOIN edges e ON r.y = e.x),
comp AS (SELECT x AS customer_id, min(y) AS cluster_id, count(DISTINCT y) AS cluster_size FROM reach GROUP BY x)
SELECT customer_id, cluster_id, CAST(cluster_size AS BIGINT) AS cluster_size FROM comp WHERE cluster_size >= 2"""

STREAM_RUNNING_RFM_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS transaction_count,
       coalesce(sum(CAST(round(amount_in_eur * 100) AS BIGINT)), 0) / 100.0 AS total_spend,
       min("timestamp") AS first_transaction_date, max("timestamp") AS last_transaction_date
FROM final GROUP BY customer_id"""
STREAM_DAILY_COUNTRY_SPEND_SQL = f"""
SELECT date_trunc('day', "timestamp") AS window_start, country, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, coalesce(sum(c_eur), 0) / 100.0 AS spend_eur
FROM {FINAL_WITH_COUNTRY} x WHERE "timestamp" IS NOT NULL GROUP BY 1, 2"""
STREAM_SESSIONS_SQL = """
, t AS (SELECT customer_id, "timestamp", CAST(round(amount_in_eur * 100) AS BIGINT) AS c_eur,
               lag("timestamp") OVER (PARTITION BY customer_id ORDER BY "timestamp", transaction_id) AS prev
        FROM final WHERE "timestamp" IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR "timestamp" >= prev + INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
               OVER (PARTITION BY customer_id ORDER BY "timestamp", prev ROWS UNBOUNDED PRECEDING) AS sid FROM t)
SELECT customer_id, min("timestamp") AS session_start, max("timestamp") AS session_end,
       CAST(count(*) AS BIGINT) AS transactions, coalesce(sum(c_eur), 0) / 100.0 AS spend_eur
FROM s GROUP BY customer_id, sid"""

DATED_FX_CUSTOMER_SPEND_SQL = DATED_FX_CONVERSION_SQL.replace(
    "SELECT p.transaction_id, p.currency, p.rate_date, e.rate_to_eur,", ", dated AS (SELECT p.transaction_id, p.currency, p.rate_date, e.rate_to_eur,", 1
) + """),
j AS (SELECT f.customer_id, f.amount_in_eur, d.amount_in_eur_dated FROM final f JOIN dated d USING (transaction_id))
SELECT customer_id, CAST(count(*) AS BIGINT) AS transactions,
       coalesce(sum(CAST(round(amount_in_eur * 100) AS BIGINT)), 0) / 100.0 AS spend_fixed_eur,
       coalesce(sum(CAST(round(amount_in_eur_dated * 100) AS BIGINT)), 0) / 100.0 AS spend_dated_eur,
       round((coalesce(sum(CAST(round(amount_in_eur_dated * 100) AS BIGINT)), 0)
              - coalesce(sum(CAST(round(amount_in_eur * 100) AS BIGINT)), 0))) / 100.0 AS difference_eur
FROM j GROUP BY customer_id"""

RFM_QUINTILE_SCORES_DATED_SQL = DATED_FX_CUSTOMER_SPEND_SQL.replace("\nSELECT customer_id,", "\n, spend AS (SELECT customer_id,", 1) + """),
scores AS (
  SELECT r.customer_id, r.days_since_last_transaction AS d,
         1 + 5 * (rank() OVER (ORDER BY r.transaction_count) - 1) // count(*) OVER () AS f_score,
         1 + 5 * (rank() OVER (ORDER BY s.spend_dated_eur) - 1) // count(*) OVER () AS m_score
  FROM rfm r JOIN spend s USING (customer_id)),
recent AS (
  SELECT customer_id, 1 + 5 * (rank() OVER (ORDER BY d DESC) - 1) // count(*) OVER () AS r_score
  FROM scores WHERE d IS NOT NULL)
SELECT customer_id, CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score,
       CAST(m_score AS INTEGER) AS m_score, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_cell
FROM scores LEFT JOIN recent USING (customer_id)"""
ETL_WITH_EXTRA_COLUMNS_SQL = """
SELECT f.transaction_id, f.customer_id, f.amount, f.currency, f."timestamp", f.category, f.amount_in_eur,
       k.source_file, k.line_no, k.ingested_at
FROM final f JOIN (
  SELECT transaction_id, source_file, line_no, ingested_at,
         row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, source_file, line_no) AS rn
  FROM txn_norm WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount > 0) k
ON k.transaction_id = f.transaction_id AND k.rn = 1"""

QUALITY_SCORECARD_SQL = """
, cm AS (SELECT n.*, count(*) OVER (PARTITION BY n.customer_id) AS k FROM cust_norm n),
tl AS (SELECT t.*, upper(t.currency) AS up, count(*) OVER (PARTITION BY t.transaction_id) AS k,
              ("timestamp" IS NOT NULL AND NOT regexp_full_match("timestamp", '\\d{4}-\\d{1,2}-\\d{1,2} \\d{1,2}:\\d{1,2}:\\d{1,2}'))
              OR ("timestamp" IS NOT NULL AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NULL) AS bad_ts
       FROM txn_log t),
c AS (
  SELECT 'missing_customer_id' AS check_name, count(*) FILTER (WHERE customer_id IS NULL) AS f, count(*) AS n FROM cm
  UNION ALL SELECT 'invalid_country', count(*) FILTER (WHERE NOT coalesce(country IN ('DK', 'FI', 'NO', 'SE'), false)), count(*) FROM cm
  UNION ALL SELECT 'bad_signup_date', count(*) FILTER (WHERE signup_text IS NOT NULL AND signup_date IS NULL), count(*) FROM cm
  UNION ALL SELECT 'missing_email', count(*) FILTER (WHERE email IS NULL), count(*) FROM cm
  UNION ALL SELECT 'repeated_customer_id', count(*) FILTER (WHERE customer_id IS NOT NULL AND k > 1), count(*) FROM cm),
t AS (
  SELECT 'missing_transaction_id' AS check_name, count(*) FILTER (WHERE transaction_id IS NULL) AS f, count(*) AS n FROM tl
  UNION ALL SELECT 'missing_customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM tl
  UNION ALL SELECT 'missing_amount', count(*) FILTER (WHERE amount IS NULL), count(*) FROM tl
  UNION ALL SELECT 'non_positive_amount', count(*) FILTER (WHERE amount <= 0), count(*) FROM tl
  UNION ALL SELECT 'missing_timestamp', count(*) FILTER (WHERE "timestamp" IS NULL), count(*) FROM tl
  UNION ALL SELECT 'bad_timestamp', count(*) FILTER (WHERE bad_ts), count(*) FROM tl
  UNION ALL SELECT 'missing_currency', count(*) FILTER (WHERE currency IS NULL OR currency = '' OR up = 'NA'), count(*) FROM tl
  UNION ALL SELECT 'unknown_currency', count(*) FILTER (WHERE NOT (currency IS NULL OR currency = '' OR up = 'NA')
                                                        AND up NOT IN ('EUR', 'DKK', 'SEK', 'NOK')), count(*) FROM tl
  UNION ALL SELECT 'repeated_transaction_id', count(*) FILTER (WHERE transaction_id IS NOT NULL AND k > 1), count(*) FROM tl
  UNION ALL SELECT 'orphan_customer_id', count(*) FILTER (WHERE customer_id IS NOT NULL
                                                          AND customer_id NOT IN (SELECT customer_id FROM clean_c)), count(*) FROM tl)
SELECT 'customer_master' AS table_name, check_name, CAST(f AS BIGINT) AS failing_rows, CAST(n AS BIGINT) AS total_rows FROM c
UNION ALL
SELECT 'txn_log', check_name, CAST(f AS BIGINT), CAST(n AS BIGINT) FROM t"""

_COMPARED = ("total_spend", "transaction_count", "is_high_value", "is_churning")
FEATURE_CHANGES_SQL = f""",
earlier AS (
{CLEANED_CTES.replace("FROM txn_log)", "FROM txn_log WHERE ingested_at < TIMESTAMP '2024-10-01 00:00:00')")}
{CUSTOMER_FEATURES_SQL}),
later AS ({CUSTOMER_FEATURES_SQL})
SELECT a.customer_id, CASE WHEN b.customer_id IS NULL THEN 'new' ELSE 'changed' END AS change,
       {", ".join(f"b.{c} AS {c}_before, a.{c} AS {c}_after" for c in _COMPARED)}
FROM later a LEFT JOIN earlier b ON a.customer_id = b.customer_id
WHERE b.customer_id IS NULL OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _COMPARED)}"""

CHURN_RULE_BACKTEST_SQL = """,
cuts AS (SELECT unnest([DATE '2023-06-30', DATE '2023-12-31', DATE '2024-06-30']) AS cutoff),
seen AS (
  SELECT cutoff, customer_id, "timestamp",
         date_sub('day', lag("timestamp") OVER (PARTITION BY cutoff, customer_id ORDER BY "timestamp", transaction_id), "timestamp") AS gap
  FROM final JOIN cuts ON "timestamp" < cutoff + INTERVAL 1 DAY),
latest AS (
  SELECT cutoff, customer_id, date_diff('day', CAST(max("timestamp") AS DATE), cutoff) AS quiet, avg(gap) AS mean, stddev_samp(gap) AS dev
  FROM seen GROUP BY cutoff, customer_id),
told AS (
  SELECT a.*, NOT EXISTS (SELECT 1 FROM final f WHERE f.customer_id = a.customer_id
                          AND CAST(f."timestamp" AS DATE) BETWEEN cutoff + 1 AND cutoff + 90) AS away FROM latest a),
ruled AS (
  SELECT cutoff, 'is_churning' AS rule, quiet >= 50 AS flag, away FROM told
  UNION ALL SELECT cutoff, 'is_churning_2', quiet > mean + 2 * dev, away FROM told)
SELECT cutoff, rule, count(flag) AS customers, count(*) FILTER (flag) AS flagged, count(*) FILTER (flag IS NOT NULL AND away) AS stayed_away,
       count(*) FILTER (flag AND away) AS flagged_stayed_away,
       count(*) FILTER (flag AND away) / nullif(count(*) FILTER (flag), 0) AS precision,
       count(*) FILTER (flag AND away) / nullif(count(*) FILTER (flag IS NOT NULL AND away), 0) AS recall
FROM ruled GROUP BY cutoff, rule"""
CUSTOMER_ERASURE_SQL = EVENTS_CTE + f"""
, gone AS (SELECT customer_id, changed_at AS deleted_at FROM (
             SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) AS pos FROM events)
           WHERE pos = 1 AND op = 'delete'),
held_back AS (
  SELECT customer_id FROM ({CLEANED_CTES} {TXN_QUARANTINE_SQL})
  UNION ALL SELECT customer_id FROM ({CLEANED_CTES} {CUSTOMER_QUARANTINE_SQL}))
SELECT g.customer_id, g.deleted_at,
       (SELECT count(*) FROM clean_c x WHERE x.customer_id = g.customer_id) AS customer_rows,
       (SELECT count(*) FROM final x WHERE x.customer_id = g.customer_id) AS transaction_rows,
       (SELECT count(*) FROM rfm x WHERE x.customer_id = g.customer_id) AS feature_rows,
       (SELECT count(*) FROM held_back x WHERE x.customer_id = g.customer_id) AS quarantine_rows
FROM gone g"""

# Query name -> statement over the shared CTEs.
STATEMENTS = {
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_transactions": CLEAN_TRANSACTIONS_SQL,
    "currency_inference": CURRENCY_INFERENCE_SQL,
    "etl_job": FINAL_TRANSACTIONS_SQL,
    "etl_without_inference": FINAL_WITHOUT_INFERENCE_SQL,
    "interevent_gaps": INTEREVENT_GAPS_SQL,
    "customer_rfm": CUSTOMER_RFM_SQL,
    "spend_threshold": SPEND_THRESHOLD_SQL,
    "customer_flags": CUSTOMER_FLAGS_SQL,
    "feature_job": CUSTOMER_FEATURES_SQL,
    "full_job": CUSTOMER_FEATURES_SQL,
    "incremental_feature_refresh": CUSTOMER_FEATURES_SQL,
    "customer_erasure": CUSTOMER_ERASURE_SQL,
    "churn_rule_backtest": CHURN_RULE_BACKTEST_SQL,
    "feature_changes_between_runs": FEATURE_CHANGES_SQL,
    "cleaned_reload_features": CUSTOMER_FEATURES_SQL,
    "etl_rerun_after_stop": FINAL_TRANSACTIONS_SQL,
    "incremental_txn_load": FINAL_TRANSACTIONS_SQL,
    "incremental_load_restart": FINAL_TRANSACTIONS_SQL,
    "customer_audit": CUSTOMER_AUDIT_SQL,
    "transaction_audit": TRANSACTION_AUDIT_SQL,
    "country_distribution": COUNTRY_DISTRIBUTION_SQL,
    "category_distribution": CATEGORY_DISTRIBUTION_SQL,
    "currency_distribution": CURRENCY_DISTRIBUTION_SQL,
    "inference_audit": INFERENCE_AUDIT_SQL,
    "orphan_audit": ORPHAN_AUDIT_SQL,
    "amount_stats": AMOUNT_STATS_SQL,
    "strict_parse_check": STRICT_PARSE_CHECK_SQL,
    "customer_profile": CUSTOMER_PROFILE_SQL,
    "transaction_profile": TRANSACTION_PROFILE_SQL,
    "feature_summary": FEATURE_SUMMARY_SQL,
    "spend_concentration": SPEND_CONCENTRATION_SQL,
    "rfm_quintile_scores_dated": RFM_QUINTILE_SCORES_DATED_SQL,
    "etl_with_extra_columns": ETL_WITH_EXTRA_COLUMNS_SQL,
    "transactions_with_customer_version": TRANSACTIONS_WITH_CUSTOMER_VERSION_SQL,
    "rfm_quintile_scores": RFM_QUINTILE_SCORES_SQL,
    "interpurchase_histogram": INTERPURCHASE_HISTOGRAM_SQL,
    "amount_outliers": AMOUNT_OUTLIERS_SQL,
    "currency_country_mismatch": CURRENCY_COUNTRY_MISMATCH_SQL,
    "category_affinity_pairs": CATEGORY_AFFINITY_PAIRS_SQL,
    "monthly_spend_rollup": MONTHLY_SPEND_ROLLUP_SQL,
    "quarterly_spend_pivot": QUARTERLY_SPEND_PIVOT_SQL,
    "top_customers_per_country": TOP_CUSTOMERS_PER_COUNTRY_SQL,
    "running_spend": RUNNING_SPEND_SQL,
    "rolling_30d_spend": ROLLING_30D_SPEND_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "time_to_next_purchase": TIME_TO_NEXT_PURCHASE_SQL,
    "monthly_spend_bridge": MONTHLY_SPEND_BRIDGE_SQL,
    "daily_active_customers": DAILY_ACTIVE_CUSTOMERS_SQL,
    "orphan_transaction_list": ORPHAN_TRANSACTION_LIST_SQL,
    "txn_quarantine": TXN_QUARANTINE_SQL,
    "customer_quarantine": CUSTOMER_QUARANTINE_SQL,
    "dated_fx_conversion": DATED_FX_CONVERSION_SQL,
    "customer_scd2_history": CUSTOMER_SCD2_HISTORY_SQL,
    "customer_state_as_of": CUSTOMER_STATE_AS_OF_SQL,
    "customer_upsert_merge": CUSTOMER_UPSERT_MERGE_SQL,
    "shared_email_groups": SHARED_EMAIL_GROUPS_SQL,
    "conflicting_transaction_copies": CONFLICTING_TRANSACTION_COPIES_SQL,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
    "inactive_customers": INACTIVE_CUSTOMERS_SQL,
    "latest_wins_transactions": LATEST_WINS_TRANSACTIONS_SQL,
    "features_as_of_dates": FEATURES_AS_OF_DATES_SQL,
    "churn_transitions": CHURN_TRANSITIONS_SQL,
    "refunds_by_customer": REFUNDS_BY_CUSTOMER_SQL,
    "fx_rate_gaps": FX_RATE_GAPS_SQL,
    "dated_fx_customer_spend": DATED_FX_CUSTOMER_SPEND_SQL,
    "signup_to_first_purchase": SIGNUP_TO_FIRST_PURCHASE_SQL,
    "at_risk_high_value": AT_RISK_HIGH_VALUE_SQL,
    "category_trend_yoy": CATEGORY_TREND_YOY_SQL,
    "identity_clusters": IDENTITY_CLUSTERS_SQL,
    "quality_scorecard": QUALITY_SCORECARD_SQL,
    "customer_sessions": STREAM_SESSIONS_SQL,
    "stream_customer_changes": CUSTOMER_UPSERT_MERGE_SQL,
}


def statement(name: str) -> str:
    """The complete statement for one analysis (a leading comma extends the shared CTEs)."""
    return CLEANED_CTES + STATEMENTS[name]


def all_sql() -> dict[str, str]:
    return {name: statement(name) for name in STATEMENTS}
