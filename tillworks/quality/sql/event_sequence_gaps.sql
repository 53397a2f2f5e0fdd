WITH numbers AS (
    SELECT DISTINCT event_id[5:]::BIGINT AS number FROM sale_events WHERE regexp_full_match(event_id, 'EVT-\d{1,18}')
), steps AS (
    SELECT number + 1 AS first_missing, lead(number) OVER (ORDER BY number) - 1 AS last_missing FROM numbers
)
SELECT *, last_missing - first_missing + 1 AS missing_events FROM steps WHERE first_missing <= last_missing
