"""Customer profiles, lifetime value, segments and cohorts."""
