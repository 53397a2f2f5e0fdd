-- uses: checked_payloads
SELECT * EXCLUDE repair_id FROM checked_payloads WHERE repair_id IS NULL
