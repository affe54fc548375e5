"""Product affinity analysis based on co-views and co-purchases."""
