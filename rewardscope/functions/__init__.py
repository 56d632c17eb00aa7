"""Column helpers and the constants of the validator-economics model."""
