"""Declared schemas of the raw tables. All TIMESTAMP_NTZ values are in UTC."""

SCHEMAS = {
    # Warehouse sources. Keys are unique, except in partsupp and lineitem.
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "src_supplier": """
        suppkey BIGINT, name STRING, address STRING, nationkey INT, phone STRING,
        acctbal DECIMAL(12,2), comment STRING
    """,
    "src_customer": """
        custkey BIGINT, name STRING, address STRING, nationkey INT, phone STRING,
        acctbal DECIMAL(12,2), mktsegment STRING, comment STRING
    """,
    "src_part": """
        partkey BIGINT, name STRING, mfgr STRING, brand STRING, type STRING, size INT,
        container STRING, retailprice DECIMAL(12,2), comment STRING
    """,
    "src_partsupp": """
        partkey BIGINT, suppkey BIGINT, availqty INT, supplycost DECIMAL(12,2), comment STRING
    """,
    "src_orders": """
        orderkey BIGINT, custkey BIGINT, orderstatus STRING, totalprice DECIMAL(12,2),
        orderdate DATE, orderpriority STRING, clerk STRING, shippriority INT, comment STRING
    """,
    "src_lineitem": """
        orderkey BIGINT, linenumber INT, partkey BIGINT, suppkey BIGINT, quantity DECIMAL(12,2),
        extendedprice DECIMAL(12,2), discount DECIMAL(4,2), tax DECIMAL(4,2), returnflag STRING,
        linestatus STRING, shipdate DATE, commitdate DATE, receiptdate DATE, shipinstruct STRING,
        shipmode STRING, comment STRING
    """,
    # The sources, models and tests of all projects; `fqn` is the relation a node reads or writes.
    "manifest_nodes": """
        unique_id STRING, project STRING, kind STRING, materialization STRING, fqn STRING,
        description STRING, tags ARRAY<STRING>, depends_on ARRAY<STRING>,
        column_docs ARRAY<STRUCT<name: STRING, description: STRING>>
    """,
    # One row per upload of a task's JSON result file; later uploads have a higher `upload_id`.
    "run_shards": """
        upload_id BIGINT, project STRING, run_id STRING, task_id STRING,
        uploaded_at TIMESTAMP_NTZ, body STRING
    """,
    # Snapshot of the data catalog before the crawls, one row per table or view.
    "catalog_entries": """
        fqn STRING, service STRING, kind STRING, description STRING, tags ARRAY<STRING>,
        deleted BOOLEAN,
        column_list ARRAY<STRUCT<name: STRING, data_type: STRING, description: STRING>>
    """,
    # Tables and views discovered in each crawl of a database service.
    "catalog_crawls": """
        listing_id BIGINT, service STRING, crawled_at TIMESTAMP_NTZ, fqn STRING, kind STRING,
        description STRING, column_list ARRAY<STRUCT<name: STRING, data_type: STRING>>
    """,
    # Trigger and status events of catalog ingestion jobs; rows sharing a `record_id` are duplicates.
    "ingestion_events": """
        record_id BIGINT, ingestion STRING, kind STRING, ts_ms BIGINT, state STRING
    """,
    # Raw log events from the collector; a redelivered event has the same `event_id`.
    "log_events": """
        event_id BIGINT, ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, severity STRING,
        logger STRING, message STRING,
        kubernetes STRUCT<
            pod_name: STRING, container_name: STRING, project: STRING, run_id: STRING,
            task_id: STRING
        >
    """,
}
