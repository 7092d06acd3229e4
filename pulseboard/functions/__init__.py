"""Column expressions: normalisation, periods, salted hashes and statistical tests."""
