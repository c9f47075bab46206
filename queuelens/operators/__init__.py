"""DataFrame-to-DataFrame transformations, one module per subject area. They are independent of storage paths."""
