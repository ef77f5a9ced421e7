"""Listing history, derived from the archive of exported rows."""
