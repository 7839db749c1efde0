"""Approximate metrics from sketches and samples, each with a stated error bound."""
