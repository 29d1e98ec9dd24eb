"""DataFrame transformations used to build the models, checks and reports."""
