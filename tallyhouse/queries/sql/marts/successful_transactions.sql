SELECT * FROM user_transactions WHERE success
