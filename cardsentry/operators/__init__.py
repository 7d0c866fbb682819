"""DataFrame operators: ordered lags, terminal history, integrity checks, rules."""
