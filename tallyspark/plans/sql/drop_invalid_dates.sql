SELECT transaction_id, transaction_date FROM valid_dates
