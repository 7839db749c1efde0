"""Revenue by invoice, by country and over time. Non-finite amounts are excluded."""
