"""Parse a storefront's static CSV export and reconstruct its history from the final records."""
