"""DataFrame operators: cleaning, features, topic model, sentiment, time series, reports."""
