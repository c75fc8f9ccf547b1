"""Readers, decoders and writers for the logs, stored tables and submissions."""
