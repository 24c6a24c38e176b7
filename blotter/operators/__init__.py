"""DataFrame-to-DataFrame operators for dimensional modelling and record upkeep."""
