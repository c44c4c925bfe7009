SELECT transaction_id, quantity FROM positive
