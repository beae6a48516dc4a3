"""DataFrame-to-DataFrame transformations.

Operators accept tables as stored, including duplicate rows, and deduplicate wherever duplicates
would affect the result. Operators documented as row-preserving keep duplicates.
"""
