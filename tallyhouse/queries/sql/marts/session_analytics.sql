SELECT project, id, user_id, sum_in_usd, in_any.created_at AS first_successful_transaction,
       in_usd.created_at AS first_successful_transaction_in_usd
FROM (${sum_of_transactions_in_session})
LEFT JOIN (${first_successful_transaction}) AS in_any USING (project, user_id, id)
LEFT JOIN (${first_successful_transaction_in_usd}) AS in_usd USING (project, user_id, id)
