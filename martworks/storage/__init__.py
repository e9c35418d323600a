"""Storage layer: scratch space, versioned tables and metastore schemas."""
