"""Building blocks that keep exact computations distributed under heavy key skew."""
