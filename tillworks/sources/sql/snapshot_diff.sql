-- uses: csv_scan, landed_extracts
WITH records AS (
    SELECT DISTINCT * EXCLUDE file_name
    FROM csv_scan JOIN landed_extracts USING (file_name)
    WHERE from_newest <= 2 AND transaction_id IS NOT NULL
), old AS (
    SELECT * EXCLUDE from_newest FROM records WHERE from_newest = 2
), new AS (
    SELECT * EXCLUDE from_newest FROM records WHERE from_newest = 1
), sizes AS (
    SELECT
        transaction_id,
        count(*) FILTER (from_newest = 2) AS old_records, count(*) FILTER (from_newest = 1) AS new_records
    FROM records
    WHERE transaction_id IN (
        SELECT transaction_id FROM ((FROM old EXCEPT FROM new) UNION ALL (FROM new EXCEPT FROM old)))
    GROUP BY transaction_id
)
SELECT
    transaction_id,
    CASE 0 WHEN old_records THEN 'added' WHEN new_records THEN 'removed' ELSE 'changed' END AS change_type,
    old_records, new_records
FROM sizes
