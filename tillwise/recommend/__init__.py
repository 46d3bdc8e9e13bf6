"""Product affinity analysis and per-customer recommendations."""
