SELECT transaction_id, year_month, year, month, month_name, quarter FROM curated
