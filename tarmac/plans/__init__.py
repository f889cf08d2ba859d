"""DataFrame transformations for flight data. Reading and publishing are handled by `tarmac.jobs`."""
