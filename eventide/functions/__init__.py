"""Column expressions: parsing, strict casts, tokens, IPv4 literals, money and time buckets."""

