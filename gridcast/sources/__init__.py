"""Inputs and outputs: Parquet tables, API envelopes, scoring payloads, API fetching and JDBC."""
