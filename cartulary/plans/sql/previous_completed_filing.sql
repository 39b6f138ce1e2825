FROM previous_filings
