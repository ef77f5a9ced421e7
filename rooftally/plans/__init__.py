"""Crawl planning: which areas to search, which pages to request, and which captured pages to process."""
