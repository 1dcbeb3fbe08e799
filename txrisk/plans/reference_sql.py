"""Reference SQL (DuckDB dialect) stating what several queries return.

Each statement reads the source tables registered as views under their own
names (txn_batches, scored_txn, merchant_registry, ...). The test suite runs
them next to the Spark queries and compares the results.
"""

# The latest record per transaction_id: latest received_at, then largest
# source_file, then smallest remaining columns (NULLs first).
LATEST_TRANSACTIONS_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY received_at DESC, source_file DESC,
               "timestamp" ASC NULLS FIRST, amount ASC NULLS FIRST, merchant_id ASC NULLS FIRST,
               merchant_category ASC NULLS FIRST, user_id ASC NULLS FIRST, card_number_hash ASC NULLS FIRST,
               location_lat ASC NULLS FIRST, location_lon ASC NULLS FIRST, device_id ASC NULLS FIRST,
               ip_address ASC NULLS FIRST, is_fraud ASC NULLS FIRST) AS rn
    FROM txn_batches) WHERE rn = 1)
"""

DEDUP_LATEST_TRANSACTIONS_SQL = "WITH " + LATEST_TRANSACTIONS_CTE + """
SELECT transaction_id, "timestamp", amount, merchant_id, merchant_category, user_id, card_number_hash,
       location_lat, location_lon, device_id, ip_address, is_fraud, source_file, received_at
FROM latest
"""

CLASS_DISTRIBUTION_SQL = "WITH " + LATEST_TRANSACTIONS_CTE + """
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS fraud,
       count(*) FILTER (WHERE is_fraud = 0)::BIGINT AS legitimate,
       (count(*) - count(*) FILTER (WHERE is_fraud = 1) - count(*) FILTER (WHERE is_fraud = 0))::BIGINT AS unlabelled,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE is_fraud = 1) / count(*) END::DOUBLE AS fraud_pct
FROM latest
"""

MERCHANT_FRAUD_RATES_SQL = "WITH " + LATEST_TRANSACTIONS_CTE + """
SELECT coalesce(merchant_id, 'UNKNOWN') AS merchant_id, count(*)::BIGINT AS tx_count,
       count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS fraud_count, count(is_fraud)::BIGINT AS labelled,
       (count(*) FILTER (WHERE is_fraud = 1) / count(*))::DOUBLE AS fraud_rate
FROM latest GROUP BY 1
"""

CATEGORY_FRAUD_RATES_SQL = "WITH " + LATEST_TRANSACTIONS_CTE + """
SELECT coalesce(merchant_category, 'UNCATEGORIZED') AS merchant_category, count(*)::BIGINT AS tx_count,
       count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS fraud_count, (count(*) FILTER (WHERE is_fraud = 1) / count(*))::DOUBLE AS fraud_rate
FROM latest GROUP BY 1
"""

DAILY_FRAUD_KPIS_SQL = "WITH " + LATEST_TRANSACTIONS_CTE + """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
       coalesce(lower(trim(merchant_category)), 'uncategorized') AS category,
       count(*)::BIGINT AS tx_count, count(is_fraud)::BIGINT AS labelled,
       count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS fraud_count,
       CASE WHEN count(is_fraud) = 0 THEN NULL ELSE count(*) FILTER (WHERE is_fraud = 1) / count(is_fraud) END::DOUBLE
         AS fraud_rate,
       coalesce(sum(amount) FILTER (WHERE amount > 0 AND NOT isnan(amount)), 0)::DOUBLE AS amount_total,
       coalesce(sum(amount) FILTER (WHERE amount > 0 AND NOT isnan(amount) AND is_fraud = 1), 0)::DOUBLE
         AS fraud_amount
FROM latest WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

QUALITY_RULE_PASS_RATES_SQL = "WITH " + LATEST_TRANSACTIONS_CTE + """
, r AS (
  SELECT amount IS NOT NULL AS amount_present, "timestamp" IS NOT NULL AS time_present,
         coalesce(amount > 0, false) AS amount_positive,
         coalesce("timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
                  AND "timestamp" < TIMESTAMPTZ '2024-04-01 00:00:00+00', false) AS time_in_range,
         coalesce(location_lat BETWEEN -90 AND 90 AND location_lon BETWEEN -180 AND 180, false)
           AS location_in_bounds
  FROM latest)
SELECT rule, passed::BIGINT AS passed, total::BIGINT AS total, (passed / total)::DOUBLE AS pass_rate FROM (
  SELECT 'amount_present' AS rule, count(*) FILTER (WHERE amount_present) AS passed, count(*) AS total FROM r
  UNION ALL SELECT 'time_present', count(*) FILTER (WHERE time_present), count(*) FROM r
  UNION ALL SELECT 'amount_positive', count(*) FILTER (WHERE amount_positive), count(*) FROM r
  UNION ALL SELECT 'time_in_range', count(*) FILTER (WHERE time_in_range), count(*) FROM r
  UNION ALL SELECT 'location_in_bounds', count(*) FILTER (WHERE location_in_bounds), count(*) FROM r)
"""

TIME_SINCE_LAST_TRANSACTION_SQL = "WITH " + LATEST_TRANSACTIONS_CTE + """
, s AS (SELECT transaction_id, user_id, floor(epoch("timestamp"))::BIGINT AS unix_timestamp FROM latest)
, g AS (SELECT *, lag(unix_timestamp) OVER (PARTITION BY user_id
          ORDER BY unix_timestamp ASC NULLS FIRST, transaction_id ASC NULLS FIRST) AS prev_tx_timestamp FROM s)
SELECT transaction_id, user_id, unix_timestamp, prev_tx_timestamp,
       coalesce(unix_timestamp - prev_tx_timestamp, 999999)::BIGINT AS time_since_last_tx,
       CASE WHEN coalesce(unix_timestamp - prev_tx_timestamp, 999999) < 60 THEN 10.0
            WHEN coalesce(unix_timestamp - prev_tx_timestamp, 999999) < 300 THEN 5.0
            WHEN coalesce(unix_timestamp - prev_tx_timestamp, 999999) < 3600 THEN 2.0
            ELSE 0.0 END::DOUBLE AS velocity_score
FROM g
"""

USER_ROLLING_WINDOWS_SQL = "WITH " + LATEST_TRANSACTIONS_CTE + """
, s AS (SELECT transaction_id, user_id, floor(epoch("timestamp"))::BIGINT AS t, amount FROM latest)
SELECT transaction_id, user_id, t AS unix_timestamp,
  count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)::BIGINT
    AS count_24h,
  avg(amount) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)::DOUBLE
    AS avg_24h,
  count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 604800 PRECEDING AND CURRENT ROW)::BIGINT
    AS count_7d,
  avg(amount) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 604800 PRECEDING AND CURRENT ROW)::DOUBLE
    AS avg_7d,
  coalesce(stddev_samp(amount) OVER (PARTITION BY user_id ORDER BY t
    RANGE BETWEEN 604800 PRECEDING AND CURRENT ROW), 0)::DOUBLE AS std_7d,
  max(amount) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 604800 PRECEDING AND CURRENT ROW)::DOUBLE
    AS max_7d,
  count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 2592000 PRECEDING AND CURRENT ROW)::BIGINT
    AS count_30d
FROM s
"""

FIRST_MERCHANT_VISIT_SQL = "WITH " + LATEST_TRANSACTIONS_CTE + """
, v AS (SELECT transaction_id, user_id, coalesce(merchant_id, 'UNKNOWN') AS merchant_id, "timestamp" FROM latest)
SELECT transaction_id, user_id, merchant_id,
       CASE WHEN rn = 1 THEN 1 ELSE 0 END AS is_new_merchant, (rn - 1)::BIGINT AS prior_visits
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, merchant_id
        ORDER BY "timestamp" ASC NULLS FIRST, transaction_id ASC NULLS FIRST) AS rn FROM v)
"""

CHECK_MERCHANT_CATEGORY_SQL = "WITH " + LATEST_TRANSACTIONS_CTE + """
, j AS (SELECT l.transaction_id, l.merchant_id, l.merchant_category, r.merchant_category AS registered_category,
               r.merchant_id IS NULL AS unregistered
        FROM latest l LEFT JOIN merchant_registry r ON l.merchant_id = r.merchant_id
        WHERE l.merchant_id IS NOT NULL)
SELECT transaction_id, merchant_id, merchant_category, registered_category, issue FROM (
  SELECT *, CASE WHEN unregistered THEN 'unregistered'
                 WHEN merchant_category IS NULL THEN 'mismatch'
                 WHEN merchant_category = registered_category THEN NULL
                 WHEN lower(trim(merchant_category)) = lower(trim(registered_category)) THEN 'case_or_space'
                 ELSE 'mismatch' END AS issue FROM j)
WHERE issue IS NOT NULL
"""

CORRECTION_AUDIT_SQL = """
WITH b AS (SELECT * FROM txn_batches WHERE transaction_id IS NOT NULL)
, f AS (SELECT transaction_id,
          count(DISTINCT received_at)::BIGINT AS versions,
          arg_min(struct_pack(amount := amount, is_fraud := is_fraud, merchant_id := merchant_id),
                  struct_pack(r := received_at, s := source_file)) AS first_rec,
          arg_max(struct_pack(amount := amount, is_fraud := is_fraud, merchant_id := merchant_id),
                  struct_pack(r := received_at, s := source_file)) AS latest_rec
        FROM b GROUP BY transaction_id)
SELECT transaction_id, versions, first_rec.amount AS first_amount, latest_rec.amount AS latest_amount,
       first_rec.is_fraud AS first_is_fraud, latest_rec.is_fraud AS latest_is_fraud,
       first_rec.merchant_id AS first_merchant_id, latest_rec.merchant_id AS latest_merchant_id
FROM f
WHERE first_rec.amount IS DISTINCT FROM latest_rec.amount
   OR first_rec.is_fraud IS DISTINCT FROM latest_rec.is_fraud
   OR first_rec.merchant_id IS DISTINCT FROM latest_rec.merchant_id
"""

BINARY_METRICS_SQL = """
WITH c AS (
  SELECT model_version,
         count(*) FILTER (WHERE score > 0.5 AND is_fraud = 1)::BIGINT AS tp, count(*) FILTER (WHERE score > 0.5 AND is_fraud = 0)::BIGINT AS fp,
         count(*) FILTER (WHERE score <= 0.5 AND is_fraud = 1)::BIGINT AS fn, count(*) FILTER (WHERE score <= 0.5 AND is_fraud = 0)::BIGINT AS tn
  FROM scored_txn WHERE is_fraud IN (0, 1) GROUP BY model_version)
, m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p,
                  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r FROM c)
SELECT model_version, tp, fp, fn, tn, p::DOUBLE AS precision, r::DOUBLE AS recall,
       (CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END)::DOUBLE AS f1,
       (CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END)::DOUBLE AS accuracy
FROM m
"""

CONFUSION_MATRIX_SQL = """
WITH l AS (SELECT model_version, is_fraud AS actual, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS predicted
           FROM scored_txn WHERE is_fraud IN (0, 1))
, cells AS (SELECT v.model_version, a.actual, p.predicted
            FROM (SELECT DISTINCT model_version FROM l) v, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT c.model_version, c.actual::INTEGER AS actual, c.predicted::INTEGER AS predicted,
       count(l.actual)::BIGINT AS rows
FROM cells c LEFT JOIN l ON l.model_version = c.model_version AND l.actual = c.actual AND l.predicted = c.predicted
GROUP BY 1, 2, 3
"""

ROC_AUC_SQL = """
WITH l AS (SELECT model_version, is_fraud, score FROM scored_txn WHERE is_fraud IN (0, 1))
, n AS (SELECT model_version, count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS positives, count(*) FILTER (WHERE is_fraud = 0)::BIGINT AS negatives
        FROM l GROUP BY 1)
, w AS (SELECT p.model_version,
               sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) AS wins
        FROM l p JOIN l q ON p.model_version = q.model_version AND p.is_fraud = 1 AND q.is_fraud = 0
        GROUP BY 1)
SELECT n.model_version, positives, negatives,
       CASE WHEN positives = 0 OR negatives = 0 THEN NULL ELSE wins / (positives * negatives) END::DOUBLE AS auc
FROM n LEFT JOIN w USING (model_version)
"""

THRESHOLD_SWEEP_SQL = """
WITH l AS (SELECT model_version, is_fraud, score FROM scored_txn WHERE is_fraud IN (0, 1))
, t AS (SELECT range / 10.0 AS threshold FROM range(1, 10))
SELECT l.model_version, t.threshold::DOUBLE AS threshold,
       count(*) FILTER (WHERE score > t.threshold)::BIGINT AS flagged,
       count(*) FILTER (WHERE score > t.threshold AND is_fraud = 1)::BIGINT AS tp,
       (CASE WHEN count(*) FILTER (WHERE score > t.threshold) = 0 THEN 0.0
             ELSE count(*) FILTER (WHERE score > t.threshold AND is_fraud = 1) / count(*) FILTER (WHERE score > t.threshold) END)::DOUBLE
         AS precision,
       (CASE WHEN count(*) FILTER (WHERE is_fraud = 1) = 0 THEN 0.0
             ELSE count(*) FILTER (WHERE score > t.threshold AND is_fraud = 1) / count(*) FILTER (WHERE is_fraud = 1) END)::DOUBLE AS recall
FROM l, t GROUP BY 1, 2
"""

SHARED_IDENTIFIER_DAILY_TEMPLATE = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, {col},
       count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS tx_count,
       count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS fraud_count
FROM latest
WHERE {col} IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT user_id) >= 2
"""

SHARED_DEVICES_DAILY_SQL = "WITH " + LATEST_TRANSACTIONS_CTE + SHARED_IDENTIFIER_DAILY_TEMPLATE.format(col="device_id")

FRAUD_BURSTS_SQL = "WITH " + LATEST_TRANSACTIONS_CTE + """
, f AS (SELECT transaction_id, user_id, "timestamp", amount, floor(epoch("timestamp"))::BIGINT AS t
        FROM latest WHERE is_fraud = 1 AND "timestamp" IS NOT NULL AND user_id IS NOT NULL)
, g AS (SELECT *, lag(t) OVER (PARTITION BY user_id ORDER BY t, transaction_id) AS prev FROM f)
, s AS (SELECT *, sum(CASE WHEN prev IS NULL OR t - prev > 600 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY t, transaction_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst FROM g)
SELECT user_id, arg_min("timestamp", struct_pack(t := t, id := transaction_id)) AS burst_start,
       max("timestamp") AS burst_end, count(*)::BIGINT AS frauds,
       coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0)::DOUBLE AS fraud_amount
FROM s GROUP BY user_id, burst HAVING count(*) >= 2
"""

MERCHANT_RISK_DRIFT_SQL = "WITH " + LATEST_TRANSACTIONS_CTE + """
, w AS (SELECT merchant_id, CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week_start,
               count(*)::BIGINT AS labelled, count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS fraud_count
        FROM latest WHERE merchant_id IS NOT NULL AND "timestamp" IS NOT NULL AND is_fraud IS NOT NULL
        GROUP BY 1, 2)
, p AS (SELECT *, (week_start - DATE '1970-01-01') AS d,
               coalesce(sum(labelled) OVER (PARTITION BY merchant_id ORDER BY (week_start - DATE '1970-01-01')
                        RANGE BETWEEN 56 PRECEDING AND 7 PRECEDING), 0)::BIGINT AS prior_labelled,
               coalesce(sum(fraud_count) OVER (PARTITION BY merchant_id ORDER BY (week_start - DATE '1970-01-01')
                        RANGE BETWEEN 56 PRECEDING AND 7 PRECEDING), 0)::BIGINT AS prior_fraud_count
        FROM w)
SELECT merchant_id, week_start, labelled, fraud_count, (fraud_count / labelled)::DOUBLE AS fraud_rate,
       prior_labelled, prior_fraud_count,
       (CASE WHEN prior_labelled = 0 THEN NULL ELSE prior_fraud_count / prior_labelled END)::DOUBLE
         AS prior_fraud_rate,
       (fraud_count / labelled
        - CASE WHEN prior_labelled = 0 THEN NULL ELSE prior_fraud_count / prior_labelled END)::DOUBLE
         AS rate_change
FROM p
"""

SHARED_IPS_DAILY_SQL = "WITH " + LATEST_TRANSACTIONS_CTE + SHARED_IDENTIFIER_DAILY_TEMPLATE.format(col="ip_address")

# Registered query name -> reference SQL.
REFERENCE_SQL = {
    "dedup_latest_transactions": DEDUP_LATEST_TRANSACTIONS_SQL,
    "class_distribution": CLASS_DISTRIBUTION_SQL,
    "merchant_fraud_rates": MERCHANT_FRAUD_RATES_SQL,
    "category_fraud_rates": CATEGORY_FRAUD_RATES_SQL,
    "daily_fraud_kpis": DAILY_FRAUD_KPIS_SQL,
    "time_since_last_transaction": TIME_SINCE_LAST_TRANSACTION_SQL,
    "user_rolling_windows": USER_ROLLING_WINDOWS_SQL,
    "first_merchant_visit": FIRST_MERCHANT_VISIT_SQL,
    "binary_metrics": BINARY_METRICS_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "roc_auc": ROC_AUC_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "shared_devices_daily": SHARED_DEVICES_DAILY_SQL,
    "fraud_bursts": FRAUD_BURSTS_SQL,
    "merchant_risk_drift": MERCHANT_RISK_DRIFT_SQL,
    "shared_ips_daily": SHARED_IPS_DAILY_SQL,
}
