"""DataFrame transformations used to build the batch jobs."""
