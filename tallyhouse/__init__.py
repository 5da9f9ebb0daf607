"""Retail-bank ledger analytics on Apache Spark: balances, fraud, segments, credit risk and cash flow."""
