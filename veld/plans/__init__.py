"""Batch jobs per domain: retail, profiles, text, telecom, usage API, forex, CRM and the expense ledger."""
