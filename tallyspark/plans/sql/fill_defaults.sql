SELECT transaction_id, quantity, discount FROM filled
