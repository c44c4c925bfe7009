SELECT transaction_id, product_id, filled_price AS price, price_was_missing AS was_missing FROM priced
