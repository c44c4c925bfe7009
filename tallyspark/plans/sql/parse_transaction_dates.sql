SELECT source, record_no, transaction_date AS transaction_date_text,
    {parse_date(transaction_date)} AS transaction_date
FROM stacked
