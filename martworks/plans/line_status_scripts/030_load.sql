-- Overwriting makes a restart from the top safe
INSERT OVERWRITE TABLE IDENTIFIER(:schema || '.lines')
SELECT
    orderkey, linenumber, partkey, suppkey, quantity, extendedprice, discount, tax, returnflag,
    linestatus, shipdate, commitdate, receiptdate, shipinstruct, shipmode, comment
FROM IDENTIFIER(:schema || '.raw_lines');
