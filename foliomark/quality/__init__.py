"""Data quality: table constraints, declarative rule suites, scored checks and price history audits."""
