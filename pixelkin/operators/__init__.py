"""DataFrame transformations used to build the jobs, streams and plans."""
