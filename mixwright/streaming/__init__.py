"""Incremental maintenance of point-of-sale state from arriving batches or a stream."""
