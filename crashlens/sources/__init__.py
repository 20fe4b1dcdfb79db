"""Readers and writers: crash tables, CSV, zipped deliveries and result sinks."""
