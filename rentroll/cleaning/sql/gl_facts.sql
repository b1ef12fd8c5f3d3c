SELECT gl_entry_id, journal_id, property_id, posting_date, upper(trim(account_code)) AS account_code,
       trim(account_name) AS account_name, lower(trim(account_type)) AS account_type, debit_amount, credit_amount,
       description AS entry_description, source_system, source_record_id, source_loaded_at
FROM gl_entries
WHERE journal_id NOT IN ('DQ-J-INACTIVE-001', 'JR-VOID-1') AND posting_date IS NOT NULL
  AND debit_amount >= 0 AND credit_amount >= 0
