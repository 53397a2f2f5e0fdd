-- uses: csv_scan, landed_extracts
SELECT csv_scan.* FROM csv_scan JOIN landed_extracts USING (file_name) WHERE from_newest = 1
