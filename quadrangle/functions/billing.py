"""Billing rules for instalment validity, payment flags and enrolment payment status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from quadrangle.functions.numeric import fill_missing, flag

# Billing system codes for non-cash lines, sponsor shares and payment timings that count as paid.
NON_CASH = "NÃO"
SPONSOR_SHARE = "CONVMENS"
PAID_TIMINGS = ("Pago até o vencimento", "Pago mes", "Isento")

# Payment statuses: paid up, in arrears, partly in arrears and not billed.
PAID_UP = "Adimplente"
IN_ARREARS = "Inadimplente"
PARTLY_IN_ARREARS = "Parcialmente inadimplente"
NOT_BILLED = "Sem cobrança"
STATUSES = (PAID_UP, IN_ARREARS, PARTLY_IN_ARREARS, NOT_BILLED)


def valid_instalment(cash: Column, base: Column) -> Column:
    """Return 1 for a valid instalment, else 0. Only non-cash lines that are not sponsor shares are invalid."""
    return flag(~cash.eqNullSafe(NON_CASH) | (base == SPONSOR_SHARE))


def paid_flag(valid: Column, timing: Column) -> Column:
    """Return 1 for a valid line that was waived or paid within its month, else 0."""
    return valid * flag(timing.isin(*PAID_TIMINGS))


def unpaid_flag(valid: Column, paid: Column) -> Column:
    """Return 1 for a valid line not flagged as paid, including one with unknown payment timing, else 0."""
    return valid - paid


def valid_amount(valid: Column, amount: Column) -> Column:
    """Return the amount of a valid line, or 0 if the line is invalid or the amount is missing."""
    return fill_missing(when(valid == 1, amount))


def instalment_columns() -> dict[str, Column]:
    """Return the flag and amount columns to add to billing lines before aggregation."""
    valid = valid_instalment(col("caixa"), col("base"))
    paid = paid_flag(valid, col("tempo_pagamento"))
    unpaid = unpaid_flag(valid, paid)
    return {
        "valid": valid,
        "paid": paid,
        "unpaid": unpaid,
        "billed_amount": valid_amount(valid, col("valor_mens")),
        "unpaid_amount": valid_amount(unpaid, col("valor_mens")),
    }


def financial_status(
    n_paid: Column, n_valid: Column, unbilled: str = PARTLY_IN_ARREARS
) -> Column:
    """Derive the payment status from paid and valid line counts. Return ``unbilled`` if there are no valid lines."""
    return (
        when(n_valid == 0, unbilled)
        .when(n_paid == n_valid, PAID_UP)
        .when(n_paid == 0, IN_ARREARS)
        .otherwise(PARTLY_IN_ARREARS)
    )
