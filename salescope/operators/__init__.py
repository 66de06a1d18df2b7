"""DataFrame operators: cleaning, filtering, measures, data quality and the ledger job."""
