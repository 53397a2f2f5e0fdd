-- uses: loadable_rows
SELECT * EXCLUDE batch_date FROM loadable_rows WHERE batch_date IS NOT NULL
