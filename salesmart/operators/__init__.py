"""DataFrame operators: curation, order lines, the customer mart, reports, quality, audits."""
