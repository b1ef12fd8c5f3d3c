-- uses: operations_summary
FROM operations_summary
