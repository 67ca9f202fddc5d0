"""Analytics on swaps, facts and feed events, implemented as DataFrame transformations.

By convention, a ``facts`` parameter takes the stored fact table, or any DataFrame with the fact
columns that the function uses. A ``swaps`` parameter takes raw swaps.
"""
