"""DataFrame transformations that implement the market logic, independent of storage paths and scheduling."""
