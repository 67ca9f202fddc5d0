"""Data quality: pass/fail checks for a store, and audits that list individual issues."""
