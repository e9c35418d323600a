-- The raw lines, read where they lie
CREATE TABLE IF NOT EXISTS IDENTIFIER(:schema || '.raw_lines')
USING parquet
LOCATION :source_location;

CREATE TABLE IF NOT EXISTS IDENTIFIER(:schema || '.lines') (
    orderkey BIGINT,
    linenumber INT,
    partkey BIGINT,
    suppkey BIGINT,
    quantity DECIMAL(12,2),
    extendedprice DECIMAL(12,2),
    discount DECIMAL(4,2),
    tax DECIMAL(4,2),
    returnflag STRING,
    linestatus STRING,
    shipdate DATE,
    commitdate DATE,
    receiptdate DATE,
    shipinstruct STRING,
    shipmode STRING,
    comment STRING
)
USING parquet;
