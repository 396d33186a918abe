"""DataFrame operators: normalisation, warehouse, reports, customers,
recommendations, segmentation, synthetic data and approximate summaries."""
