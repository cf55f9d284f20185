"""Query execution utilities: lineage truncation, caching, materialization and concurrent actions."""
