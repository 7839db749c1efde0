"""Market basket analysis: co-purchases and sequential purchase patterns."""
