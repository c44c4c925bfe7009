SELECT transaction_id, revenue FROM curated
