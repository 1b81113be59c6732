"""Models that predict a product's rating from its price, risk, type and brand."""
