"""Report sources: CSV drop folders and the raw tables ingested from them."""
