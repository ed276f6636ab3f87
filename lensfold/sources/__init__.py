"""Readers for the workflow's tables, topics and file stores."""
