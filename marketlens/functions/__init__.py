"""Column expressions: dates, tickers, NaN handling, validity and measures."""
