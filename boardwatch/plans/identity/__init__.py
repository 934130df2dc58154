"""Entity resolution for URLs, postings, employers and job titles."""
