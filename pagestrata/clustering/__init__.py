"""K-means clustering and evaluation metrics for DataFrames with a ``features`` vector column.

All models in a sweep, restart series or comparison are updated in the same pass over the data.
Centroids are stored in original units; a model's weights scale the features in its distance metric.
"""
