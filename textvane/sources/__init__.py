"""Readers, writers and stores for any file system that Spark can access."""
