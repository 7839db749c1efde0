"""The three core reports, their saved totals and run metrics."""
