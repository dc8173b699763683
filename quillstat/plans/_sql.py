"""Shared fragments for the reference SQL kept beside each analysis (DuckDB dialect)."""


def whole_number_sql(col: str) -> str:
    """Text to BIGINT: optional sign and digits after trimming blanks, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match(trim({col}, ' '), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim({col}, ' ') AS BIGINT) END)"
    )


def ratio_sql(num: str, den: str, scale: str = "") -> str:
    """num / den (times scale); a zero or null divisor gives NULL."""
    body = f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0))"
    return f"({body} * {scale})" if scale else body


def exact_decimal_ratio_sql(num: str, den: str, scale: int = 19, precision: int = 37) -> str:
    """num / den as DECIMAL(precision, scale), rounded half away from zero, computed exactly
    with 128-bit integers (a plain DECIMAL division would pass through a double)."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    unit = f"CAST('1{'0' * scale}' AS HUGEINT)"
    q = f"((abs({n}) * {unit} * 2 + abs({d})) // (2 * abs({d})))"
    digits = f"lpad(CAST({q} AS VARCHAR), {scale + 1}, '0')"
    sign = f"(CASE WHEN sign({n}) * sign({d}) < 0 THEN '-' ELSE '' END)"
    text = f"{sign} || left({digits}, length({digits}) - {scale}) || '.' || right({digits}, {scale})"
    return f"(CASE WHEN {den} <> 0 AND {num} IS NOT NULL THEN CAST({text} AS DECIMAL({precision},{scale})) END)"
