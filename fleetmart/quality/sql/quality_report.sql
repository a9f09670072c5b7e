-- uses: quality_report_silver quality_report_gold
FROM quality_report_silver UNION ALL FROM quality_report_gold
