-- uses: leasing_summary
FROM leasing_summary
