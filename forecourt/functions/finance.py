"""Loan calculations."""

# A financing scenario can be quoted only if its terms are non-null and within valid ranges.
HAS_VALID_LOAN_TERMS = "down_payment >= 0 AND term_months >= 1 AND annual_rate >= 0 AND annual_rate < double('inf')"


def principal(price: str, down_payment: str) -> str:
    """Compute the loan principal, which is zero if the down payment covers the price."""
    return f"greatest({price} - {down_payment}, 0)"


def monthly_payment(loan_amount: str, annual_rate: str, months: str) -> str:
    """Compute the fixed payment amortizing `loan_amount` over `months`, rounded half up to cents.

    The annuity factor uses log1p and expm1 for numerical stability at rates near zero.
    """
    monthly_rate = f"({annual_rate} / 12)"
    annuity_payment = (
        f"{loan_amount} * {monthly_rate} / -expm1(-{months} * log1p({monthly_rate}))"
    )
    return (
        f"round(if({monthly_rate} = 0, {loan_amount} / {months}, {annuity_payment}), 2)"
    )
