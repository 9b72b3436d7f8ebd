"""DataFrame transformations: cleaning, data quality checks, KPIs and analyses.

Monetary values stay exact decimals throughout; `functions.numbers.cast_decimals_to_double`
converts final results.
"""
