"""DataFrame transformations: load pipeline steps and skew-safe building blocks for reports."""
