"""Point-of-sale transactions: enrichment, validation, the staging model, marts and load history."""
