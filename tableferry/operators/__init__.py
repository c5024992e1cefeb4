"""DataFrame transformations for planning, validation and reporting. None modifies a table."""
