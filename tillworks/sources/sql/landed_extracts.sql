SELECT file_name, row_number() OVER (ORDER BY file_name DESC) AS from_newest
FROM (SELECT DISTINCT file_name FROM extract_lines WHERE file_name GLOB 'sales_raw_*.csv')
