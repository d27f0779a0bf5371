"""Model fitting. Spark aggregates the data to fixed-size statistics, which NumPy then fits."""
