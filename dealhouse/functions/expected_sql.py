"""Exact decimal arithmetic in DuckDB SQL, whose built-in decimal division uses floating point."""

WEIGHTED_AMOUNT = "(amount::DECIMAL(19,2) * probability * 0.01)::DECIMAL(19,4)"


def ratio(numerator: str, denominator: str, on_zero: str = "NULL") -> str:
    """Build SQL that divides using integer arithmetic and rounds to two decimals, half away from zero."""
    dividend, divisor = (
        f"(({operand})::DECIMAL(30,2) * 100)::HUGEINT"
        for operand in (numerator, denominator)
    )
    hundredths = f"sign({dividend}) * sign({divisor}) * ((200 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    return f"(CASE WHEN {divisor} = 0 THEN {on_zero} ELSE ({hundredths})::DECIMAL(30,0) * 0.01 END)::DECIMAL(20,2)"


def percent(numerator: str, denominator: str, on_zero: str = "NULL") -> str:
    return ratio(f"100 * ({numerator})::DECIMAL(27,2)", denominator, on_zero)
