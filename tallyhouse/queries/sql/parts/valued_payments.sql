SELECT * FROM (${valued_transactions}) WHERE success AND usd NOTNULL
