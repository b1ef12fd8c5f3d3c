-- uses: ledger_drillthrough
SELECT gl_entry_id, row_number() OVER (ORDER BY -abs(actual_amount), property_name, gl_entry_id) AS entry_rank,
       posting_date, property_id, property_name, journal_id, account_code, account_name, account_type,
       actual_amount, entry_description, source_system, source_record_id
FROM (FROM ledger_drillthrough QUALIFY performance_month = max(performance_month) OVER ())
QUALIFY entry_rank <= 250
