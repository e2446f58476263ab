"""Column expressions: scores, risk bands, flags, time literals, JSON records and log lines."""
