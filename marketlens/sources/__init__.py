"""Readers and writers: input tables, bucket objects and stored datasets."""
