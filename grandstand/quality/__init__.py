"""Data quality: declarative key checks, and audits for issues those checks do not cover."""
