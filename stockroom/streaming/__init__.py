"""Structured Streaming jobs: balances, in-transit stock and daily sales kept current as rows arrive,
and the refresh job triggered by each arriving source extract."""
