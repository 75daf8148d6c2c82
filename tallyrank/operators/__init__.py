"""DataFrame-to-DataFrame transformations.

Operators pass unused columns through unless documented otherwise. Names that begin with two
underscores are reserved for temporary columns. Null keys are treated as a single group.
"""
