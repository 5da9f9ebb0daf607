"""Analytical DataFrame transformations. Results are unsorted unless ordering is part of the operator's contract."""
