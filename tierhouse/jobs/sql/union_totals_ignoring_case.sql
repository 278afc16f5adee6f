-- Each ledger entry's latest line, totalled by lower-cased payee.
WITH objects AS (
    SELECT * FROM landed_lines
    WHERE feed IN ('erp_east__ledger', 'erp_west__ledger', 'erp_north__ledger')
        AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), lines AS (
    SELECT line_id, feed, load_date,
        max(line ->> name) FILTER (lower(name) = 'id') AS id,
        max(line ->> name) FILTER (lower(name) = 'payee') AS payee,
        max(line ->> name) FILTER (lower(name) = 'amount' AND json_type(line -> name) = 'VARCHAR') AS amount
    FROM (SELECT *, unnest(json_keys(line)) AS name FROM objects)
    WHERE lower(name) IN ('id', 'payee', 'amount') GROUP BY ALL
), entries AS (
    SELECT * FROM lines WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY load_date DESC, line_id DESC) = 1
)
SELECT lower(payee) AS payee, count(*) AS entries, count(DISTINCT feed) AS source_systems,
    sum(if(regexp_full_match(amount, '-?[0-9]{1,12}\.[0-9]{2}'), amount, '0')::DECIMAL(18, 2)) AS total_amount
FROM entries GROUP BY lower(payee)
