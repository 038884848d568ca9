"""Feature building, linear and neural regression, persisted scoring models."""
