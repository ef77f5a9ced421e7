"""Data quality checks for the crawl: where and why data was lost, and whether portal payloads have changed."""
