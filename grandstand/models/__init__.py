"""Star schema models, implemented as DataFrame transformations."""
