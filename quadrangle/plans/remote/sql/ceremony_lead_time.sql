-- uses: ceremony_dates
WITH records AS (
    SELECT strftime(created_at, '%Y-%m') AS created_month,
           u_data_colacao_digital IS NOT DISTINCT FROM '' AS is_pending,
           CASE WHEN ceremony_on >= created_at::DATE THEN ceremony_on - created_at::DATE END AS lead_days
    FROM ceremony_dates
    WHERE created_at IS NOT NULL
)
SELECT created_month, count(*) AS n_records, count(*) FILTER (is_pending) AS n_pending, count(lead_days) AS n_dated,
       count(*) FILTER (NOT is_pending AND lead_days IS NULL) AS n_unusable,
       quantile_cont(lead_days, 0.5) AS median_days, quantile_cont(lead_days, 0.9) AS p90_days
FROM records
GROUP BY created_month
