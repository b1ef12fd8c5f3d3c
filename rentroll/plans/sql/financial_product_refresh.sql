-- uses: financial_summary, financial_review_queue, financial_controls
SELECT *, (SELECT count() FROM financial_review_queue WHERE review_priority = 'high') AS high_priority_reviews,
       (SELECT count() FROM financial_controls WHERE check_status = 'fail') AS failed_controls
FROM financial_summary
