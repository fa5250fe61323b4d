"""DataFrame operators for profiling, cleaning and feature engineering, plus shared helpers."""
