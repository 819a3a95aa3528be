"""Column-level helpers used inside the operators.

``labels`` holds the domain vocabularies and banding expressions,
``numeric`` the rounding rules, ratios and p-values, ``timefn`` time helpers.
"""
