-- Each lease row against the latest valid date of all earlier deliveries.
WITH dated AS (
    SELECT batch_no, lease_id, load_date,
        CASE WHEN regexp_full_match(load_date, '[0-9]{8}') AND load_date >= '0001'
             THEN try_strptime(load_date, '%Y%m%d')::DATE END AS day
    FROM bronze_leases
), marked AS (
    SELECT *, (SELECT max(day) FROM dated e WHERE e.batch_no < d.batch_no) AS watermark FROM dated d
)
SELECT batch_no,
    CASE WHEN load_date IS NULL THEN 'undated' WHEN day IS NULL THEN 'malformed'
         WHEN watermark IS NULL OR day > watermark THEN 'taken' WHEN day = watermark THEN 'same_day'
         ELSE 'late' END AS outcome,
    watermark, count(*) AS row_count, count(DISTINCT lease_id) AS leases,
    max(watermark - day) FILTER (day < watermark) AS max_days_late
FROM marked GROUP BY ALL
