SELECT transaction_id, source, record_no FROM keyed
