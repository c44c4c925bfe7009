SELECT source, record_no,
    {title(product_name)} AS product_name,
    {title(category)} AS category,
    {title(city)} AS city,
    {title(payment_method)} AS payment_method,
    lower({title(purchase_location)}) AS purchase_location,
    {title(payment_status)} AS payment_status
FROM stacked
