"""Batch jobs that read and write tables and topics at given locations."""
