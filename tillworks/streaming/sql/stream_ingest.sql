-- uses: valid_payloads
SELECT * EXCLUDE repair_id FROM valid_payloads WHERE repair_id IS NULL
