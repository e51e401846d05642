"""Storage-agnostic DataFrame transformations and estimators."""
