SELECT source, 'price' AS column_name, count(price) AS count,
        CAST(sum(CAST(price AS DECIMAL(30,10))) AS DOUBLE) / count(price) AS mean,
        stddev_samp(price) AS std, min(price) AS min,
        quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50, quantile_cont(price, 0.75) AS q75,
        max(price) AS max
    FROM stacked GROUP BY source
UNION ALL SELECT source, 'quantity' AS column_name, count(quantity) AS count,
        CAST(sum(CAST(quantity AS DECIMAL(30,10))) AS DOUBLE) / count(quantity) AS mean,
        stddev_samp(quantity) AS std, min(quantity) AS min,
        quantile_cont(quantity, 0.25) AS q25, quantile_cont(quantity, 0.5) AS q50, quantile_cont(quantity, 0.75) AS q75,
        max(quantity) AS max
    FROM stacked GROUP BY source
UNION ALL SELECT source, 'discount' AS column_name, count(discount) AS count,
        CAST(sum(CAST(discount AS DECIMAL(30,10))) AS DOUBLE) / count(discount) AS mean,
        stddev_samp(discount) AS std, min(discount) AS min,
        quantile_cont(discount, 0.25) AS q25, quantile_cont(discount, 0.5) AS q50, quantile_cont(discount, 0.75) AS q75,
        max(discount) AS max
    FROM stacked GROUP BY source
