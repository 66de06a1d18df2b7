"""Analytics plans over clean sales: each function takes and returns a DataFrame."""
