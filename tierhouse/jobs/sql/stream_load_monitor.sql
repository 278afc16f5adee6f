-- Runs, failures and inserted rows per kind of load and hour.
SELECT process_name, date_trunc('hour', end_time) AS hour_start, count(*) AS runs,
    count(*) FILTER (status = 'Failure') AS failures, failures / runs AS failure_rate,
    coalesce(sum(insert_count) FILTER (status = 'Success'), 0)::BIGINT AS rows_inserted
FROM (SELECT DISTINCT * FROM load_log) GROUP BY process_name, hour_start
