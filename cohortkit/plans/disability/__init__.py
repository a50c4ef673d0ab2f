"""Functional difficulty records and spells from five sources, harmonized to a common scale.

The levels are suitable for age-adjusted comparisons between groups. They should not be used to
count disabled people: most people were asked once or never, and a limitation may have been
temporary.
"""
