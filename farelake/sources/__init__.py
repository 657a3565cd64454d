"""Readers and writers for landing files, zone lookups and the lake's month-partitioned tables."""
