"""DataFrame-to-DataFrame operators: filters, reports, reshaping, cleaning, audits."""
