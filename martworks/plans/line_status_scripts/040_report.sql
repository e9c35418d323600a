SELECT
    returnflag AS return_flag,
    linestatus AS line_status,
    count(*) AS line_count,
    CAST(sum(quantity) AS DOUBLE) AS total_quantity,
    CAST(sum(extendedprice * (1 - discount)) AS DOUBLE) AS net_revenue
FROM IDENTIFIER(:schema || '.lines')
GROUP BY returnflag, linestatus;
