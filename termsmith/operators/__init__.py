"""DataFrame-to-DataFrame building blocks of the indexing and search jobs."""
