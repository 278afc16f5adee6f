-- Outcomes and moved rows per workspace and kind of load.
SELECT workspace_id, process_name, count(*) AS runs,
    count(*) FILTER (status = 'Success') AS successes, count(*) FILTER (status = 'Failure') AS failures,
    runs - successes - failures AS others, successes / runs AS success_rate,
    coalesce(sum(insert_count) FILTER (status = 'Success'), 0)::BIGINT AS rows_inserted,
    coalesce(sum(close_count) FILTER (status = 'Success'), 0)::BIGINT AS rows_closed,
    max(end_time) FILTER (status = 'Success') AS last_success
FROM (SELECT DISTINCT * FROM load_log) GROUP BY workspace_id, process_name
