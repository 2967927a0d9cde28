"""Readers and writers for the raw zone, day-partitioned stores, unpartitioned tables and the catalog."""
