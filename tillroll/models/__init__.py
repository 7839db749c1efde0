"""Machine learning jobs trained on invoice lines.

Features are built with Spark and models are fitted with MLlib. Prediction jobs take a `cutoff`
date, train only on earlier data, and return the actual outcomes alongside their predictions.
"""
