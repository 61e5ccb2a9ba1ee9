"""Column expressions for the registry's reading rules.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and push through the optimizer like any other column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastral.catalog import MAX_DATE, MIN_DATE, NULL_TOKENS

# A capital value, after ',' became '.', must be a plain decimal number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
DATE_PATTERN = r"^[0-9]{8}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True when the raw text equals a null token (exact match, no trimming)."""
    return _col(c).isin(*tokens)


def null_if_token(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL for null tokens, the text unchanged otherwise.

    Written as CASE WHEN NOT token THEN c, so an equality filter on the result
    simplifies to a pushable filter on the raw column.
    """
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def lenient_date(c: Column | str) -> Column:
    """Date from yyyyMMdd text; anything that is not a real day in range is NULL."""
    c = _col(c)
    parsed = F.try_to_date(c, "yyyyMMdd")
    return F.when(
        c.rlike(DATE_PATTERN)
        & (parsed >= F.lit(MIN_DATE).cast("date"))
        & (parsed <= F.lit(MAX_DATE).cast("date")),
        parsed,
    )


def decimal_comma_text(c: Column | str) -> Column:
    """Text with every ',' turned into '.'."""
    return F.translate(_col(c), ",", ".")


def is_valid_decimal(c: Column | str) -> Column:
    """True when decimal-comma text reads as a plain decimal number."""
    return decimal_comma_text(c).rlike(DECIMAL_PATTERN)


def lenient_capital(c: Column | str) -> Column:
    """Capital as double, NULL when NULL, a null token or not a plain number."""
    c = null_if_token(c)
    return F.when(is_valid_decimal(c), decimal_comma_text(c).cast("double"))


def strict_capital(c: Column | str, what: str = "capital_social_da_empresa") -> Column:
    """Capital as double; a non-NULL value that does not read fails the job."""
    c = null_if_token(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(is_valid_decimal(c), decimal_comma_text(c).cast("double"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{what}: not a decimal number: "), c)).cast("double")
        )
    )


def decode(c: Column | str, labels: Iterable[tuple[str, str]]) -> Column:
    """Exact-text code to label; unknown codes (and NULL) give NULL."""
    c = _col(c)
    out = None
    for code, label in labels:
        out = F.when(c == F.lit(code), F.lit(label)) if out is None else out.when(
            c == F.lit(code), F.lit(label)
        )
    return out


def company_size(c: Column | str) -> Column:
    from cadastral.catalog import COMPANY_SIZE_LABELS

    return decode(c, COMPANY_SIZE_LABELS)


def registration_status(c: Column | str) -> Column:
    from cadastral.catalog import REGISTRATION_STATUS_LABELS

    return decode(c, REGISTRATION_STATUS_LABELS)


def concat_text(*parts: Column | str) -> Column:
    """Concatenation that reads NULL as empty text; literal parts always stay."""
    return F.concat_ws("", *[_col(p) for p in parts])


def full_identifier(basico="cnpj_basico", ordem="cnpj_ordem", dv="cnpj_dv") -> Column:
    """The 14-character establishment identifier, no separators or padding."""
    return concat_text(basico, ordem, dv)


def address_line(logradouro="logradouro", numero="numero", complemento="complemento") -> Column:
    """Street, number and complement separated by single spaces that always stay."""
    return concat_text(logradouro, F.lit(" "), numero, F.lit(" "), complemento)


def first_phone(ddd="ddd_1", telefone="telefone_1") -> Column:
    """Area code and first phone number separated by a space that always stays."""
    return concat_text(ddd, F.lit(" "), telefone)


def normalized_name(c: Column | str) -> Column:
    """Name compared case-insensitively with white-space runs collapsed and trimmed."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))
