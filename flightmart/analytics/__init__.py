"""Planning analytics: route network, delay propagation, delay percentiles, delay risk and demand forecasting."""
