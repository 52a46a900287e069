"""DataFrame -> DataFrame steps of the corpus pipelines."""
