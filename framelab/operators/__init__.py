"""DataFrame operators: cleaning, numbering, sampling, reshaping, statistics, models and metrics."""
