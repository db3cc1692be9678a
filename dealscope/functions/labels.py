"""Outcome codes and the labels derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcome codes that mean the deal was won.
WON_CODES = ("aceita", "on_contrato_base", "registropreco")
# Outcome codes that mean the deal was lost.
LOST_CODES = ("cancelada", "desistiu", "nao_participamos", "orcamento", "recusada")
# Outcome code of a contract's final instalment, which is not a sale decision.
INSTALMENT_CODE = "on_ultima_parcela_contrato"
KNOWN_CODES = WON_CODES + LOST_CODES + (INSTALMENT_CODE,)

# Every character that Python's str.isspace() accepts, as a Java regex class:
# ASCII blanks, the information separators, NEL, no-break space and the Unicode
# space separators.  Trailing runs of these are removed from outcome codes.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
TRAILING_WHITESPACE = WHITESPACE_CLASS + r"+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rtrim_whitespace(c: str | Column) -> Column:
    """Remove trailing whitespace of any kind; null stays null."""
    return F.regexp_replace(col(c), TRAILING_WHITESPACE, "")


def won_flag(outcome: str | Column = "outcome", trim: bool = True) -> Column:
    """1 when the (trailing-trimmed) outcome is exactly a won code, else 0."""
    code = rtrim_whitespace(outcome) if trim else col(outcome)
    return F.when(code.isin(*WON_CODES), F.lit(1)).otherwise(F.lit(0))


def stand_in_prediction(probability: str | Column = "seller_probability",
                        threshold: float = 0.7) -> Column:
    """Rule-based prediction from the seller's own estimate; null and NaN give 0."""
    p = col(probability)
    return F.when(~F.isnan(p) & (p >= F.lit(threshold)), F.lit(1)).otherwise(F.lit(0))


def probability_stage(probability: str | Column = "seller_probability",
                      eps: float = 0.7) -> Column:
    """'Final' when the probability reaches ``eps``, else 'Comeco' (null, NaN included)."""
    p = col(probability)
    return F.when(~F.isnan(p) & (p >= F.lit(eps)), F.lit("Final")).otherwise(F.lit("Comeco"))
