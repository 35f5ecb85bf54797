"""DataFrame-to-DataFrame transformations.

Data may be heavily skewed towards a single symbol, account or server. ``joins``, ``timeline`` and ``ranking``
provide generic skew-resistant primitives; the other modules build domain-specific operators on top of them.
"""
