SELECT response_id, 24 * (end_date - start_date + 1) AS expected_hours,
    len(flatten(lists)) - list_count(flatten(lists)) AS null_values, verdict
FROM judged_responses
