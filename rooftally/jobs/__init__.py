"""Batch jobs that transform captures into listings tables."""
