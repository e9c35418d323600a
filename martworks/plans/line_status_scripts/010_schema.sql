CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema) LOCATION :schema_location;
