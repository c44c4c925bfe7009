SELECT source, record_no, '****@****.***' AS email_masked, '**********' AS phone_masked FROM stacked
