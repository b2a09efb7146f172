-- Per UTC load day: delivered rows, missing and out-of-range PDs, keys first seen that day.
WITH d AS (
  SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, predicted_pd, facility_id, obs_date, loaded_at
  FROM loan_portfolio
),
counts AS (
  SELECT load_date, COUNT(*) AS n_rows,
         COUNT(*) FILTER (WHERE predicted_pd IS NULL OR isnan(predicted_pd)) AS n_missing_pd,
         COUNT(*) FILTER (WHERE predicted_pd IS NOT NULL AND NOT isnan(predicted_pd)
                          AND (predicted_pd < 0.0003 OR predicted_pd > 1)) AS n_out_of_range_pd
  FROM d GROUP BY load_date
),
first_seen AS (
  SELECT CAST(timezone('UTC', MIN(loaded_at)) AS DATE) AS load_date FROM d GROUP BY facility_id, obs_date
),
new_keys AS (SELECT load_date, COUNT(*) AS n_new_keys FROM first_seen GROUP BY load_date)
SELECT c.load_date, c.n_rows, c.n_missing_pd, c.n_out_of_range_pd, COALESCE(n.n_new_keys, 0) AS n_new_keys
FROM counts c LEFT JOIN new_keys n ON c.load_date = n.load_date
