"""Exact money arithmetic."""

MONEY_TYPE = "DECIMAL(18, 2)"


def round_money(value: str) -> str:
    """Round `value` to kopecks, half away from zero."""
    return f"CAST({value} AS {MONEY_TYPE})"


def divide_money(amount: str, divisor: str) -> str:
    """Return `amount / divisor`, rounded once to kopecks.

    Decimal division would cause double rounding: first of the quotient, then to kopecks. Integer division in
    half-kopeck units preserves exactly the precision that the final rounding needs.
    """
    return round_money(f"((({amount}) * 200) DIV ({divisor})) * 0.005")


def pro_rata(amount: str, part: str, total: str) -> str:
    """Return the exact share `part / total` of `amount`, rounded to kopecks. The share is 0 if `total` is zero."""
    return (
        f"CASE WHEN ({total}) = 0 THEN {round_money(f'({amount}) * 0')} WHEN ({part}) = ({total}) THEN {round_money(amount)} "
        f"ELSE {divide_money(f'({amount}) * ({part})', total)} END"
    )
