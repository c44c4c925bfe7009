SELECT min(transaction_date) AS min_date, max(transaction_date) AS max_date,
    min(quantity) AS min_quantity, max(quantity) AS max_quantity FROM curated
