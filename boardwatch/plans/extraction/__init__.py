"""Extract typed records from captured pages, scraped text and export files."""
