"""Models built on the fact tables: moveset similarity, roles, forecasts, partners and outliers."""
