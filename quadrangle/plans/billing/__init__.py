"""Billing analysis across all due months: amounts, arrears and payment status transitions."""
